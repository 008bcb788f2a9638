"""Test that segment-wise encoding exactly matches the tokenizer libraries on whole texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from linkloom.llm import queries, vocabulary
from linkloom.llm.memo import SegmentCache
from linkloom.llm.runtime import split_batches_by_bytes
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.vocabulary import load_vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    library_encoder,
    generate_prose,
    read_sample_rows,
)

TOKENIZERS = [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER, queries.PIECE_TOKENIZER]
FRAGMENTS = [*"   \n\n\t\r.,'!-1aZéΣ梦▁\x00\x1c\x85\xa0́ ᠎   　"]
FRAGMENTS += ["the", "ing", "'s", "'ll", "<|endoftext|>", "\U0001f600", "e.g."]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_tokens_do_not_cross_segment_boundaries(name, texts):
    vocab = load_vocabulary(resolve_tokenizer_path(name))
    column = pa.array(["skipped", *texts])[1:]
    expected = [library_encoder(name)(text) for text in texts]
    ids = vocab.encode(column)
    assert [ids[row].tolist() for row in range(len(texts))] == expected
    assert vocab.count(column).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_unicode_words_match_whole_text_encoding(name):
    rng = random.Random(0)
    letters = [chr(n) for n in range(0x600) if chr(n).isalpha()]
    text = " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(20_000)
    )
    ids = load_vocabulary(resolve_tokenizer_path(name)).encode(
        pa.array([f"{text} ΟΔΟΣ aB"])
    )
    assert ids[0].tolist() == library_encoder(name)(f"{text} ΟΔΟΣ aB")


def test_encodes_text_that_spans_batches_and_overflows_cache(monkeypatch):
    vocab = load_vocabulary(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    monkeypatch.setattr(vocabulary, "BATCH_BYTES", 100)
    monkeypatch.setattr(vocab, "_memo", SegmentCache(vocab.dtype, slot_bits=7))
    similar_words = " ".join(
        "x" * size + suffix for size in range(20, 27) for suffix in ("", "a", "b", "\0")
    )
    text = f"{generate_prose(1, 3000)} {similar_words} {similar_words}"
    ids = vocab.encode(pa.array([text]))
    assert ids[0].tolist() == library_encoder(queries.BYTE_TOKENIZER)(text)


def test_unsplittable_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    texts = [generate_prose(1, 50), "", generate_prose(2, 50)]
    counts = load_vocabulary(str(tmp_path / "spaced.json")).count(pa.array(texts))
    assert counts.tolist() == [len(tokenizer.encode(text)) for text in texts]


def test_batches_are_balanced_by_bytes():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (4, 4, 4, 30, 1, 1, 0, 9)]}
    )
    assert [len(part) for part in split_batches_by_bytes(iter([batch]), 10)] == [
        3,
        1,
        4,
    ]


def test_token_counts_on_edge_case_rows(odd_documents, no_documents):
    encode = library_encoder(queries.PIECE_TOKENIZER)
    path = resolve_tokenizer_path(queries.PIECE_TOKENIZER)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_multiset(count_tokens(odd_documents, path)) == Counter(expected)
    assert count_tokens(no_documents, path).isEmpty()


def test_token_counts_on_sample_corpus(spark, small_site):
    encode = library_encoder(queries.BYTE_TOKENIZER)
    doc_sizes = (
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_sample_rows(small_site)
    )
    expected = Counter((*row, row[2] > 1024) for row in doc_sizes)
    assert collect_multiset(queries.token_counts(spark, small_site)) == expected
