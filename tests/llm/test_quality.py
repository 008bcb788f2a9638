"""Test quality metrics against a pure-Python reference, and filter decisions against labels."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.quality import evaluate_quality, filter_by_quality, measure_quality
from linkloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    library_encoder,
    generate_prose,
    read_sample_rows,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture
def tokenizers():
    return [resolve_tokenizer_path(name) for name in queries.FERTILITY_TOKENIZERS]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_on_edge_case_rows(spark, tokenizers):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a a a a"),
        (21, "a a a"),
        (22, "a#\n \n \na#\na# \n<a>"),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows), tokenizers)
    expected = Counter((doc_id, *expected_counts(text)) for doc_id, text in rows)
    assert collect_multiset(quality_df.select("doc_id", *COUNT_COLUMNS)) == expected


def test_fertility_metrics(spark):
    texts = [
        generate_prose(1, 200),
        "\U00013000 \U00013001 ok",
        "Привет, мир",
        "12 34",
        "",
    ]
    documents_df = make_documents_df(spark, list(enumerate(texts))).drop("lang")
    rows = sorted(
        measure_quality(
            documents_df, [resolve_tokenizer_path(queries.PIECE_TOKENIZER)]
        ).collect()
    )
    ids = library_encoder(queries.PIECE_TOKENIZER)(texts[0])
    starts = (min(start, len(ids) - 64) for start in range(0, len(ids), 64))
    windows = (Counter(ids[start : start + 64]).values() for start in starts)
    entropy = np.mean(
        [-sum(n / 64 * math.log2(n / 64) for n in window) for window in windows]
    )
    assert rows[0].token_entropy == pytest.approx(entropy)
    assert rows[0].chars_per_token == pytest.approx(len(texts[0]) / len(ids))
    assert [row.byte_fallback_share for row in rows] == pytest.approx(
        [0, 8 / 11, 0, 0, 0]
    )
    assert [row.script for row in rows] == ["latin", "latin", "cyrillic", None, None]


def test_thresholds_are_per_language_with_script_fallback(spark, tokenizers):
    # Synthetic prose in two scripts, mixed with deliberately corrupted texts.
    to_greek = str.maketrans("abcdefghiklmnopqrstuvw", "αβψδεφγηικλμνοπϙρστθως")
    rows = [(n, generate_prose(n, 300), "en") for n in range(30)]
    rows += [
        (n, generate_prose(n, 300).translate(to_greek), "el") for n in range(30, 60)
    ]
    rows += [
        (60, generate_prose(60, 300).translate(to_greek), None),
        (61, generate_prose(61, 300), "rare"),
    ]
    low_quality_rows = [
        (70, generate_prose(70, 300).translate(to_greek), "en"),
        (71, " | ".join(split_words(generate_prose(71, 300))), "en"),
        (72, base64.encodebytes(random.Random(0).randbytes(6000)).decode(), None),
        (0, "Too short.", "en"),
    ]
    documents_df = make_documents_df(spark, rows + low_quality_rows + rows[:1] * 40)
    filtered_df = filter_by_quality(documents_df, tokenizers)
    assert filtered_df.columns == documents_df.columns
    assert collect_multiset(filtered_df.select("doc_id", "text", "lang")) == Counter(
        rows + rows[:1] * 40
    )


def test_empty_input_returns_no_rows(no_documents, tokenizers):
    assert filter_by_quality(no_documents, tokenizers).isEmpty()


def test_filter_decisions_agree_with_held_out_labels(spark, medium_site):
    results = {
        row.doc_id: row for row in queries.quality_results(spark, medium_site).collect()
    }
    for doc_id, text in read_sample_rows(medium_site):
        assert tuple(
            results[doc_id][name] for name in COUNT_COLUMNS
        ) == expected_counts(text)
    assert not any(row.kept and row.base_failed for row in results.values())
    kept_by_label = {0: [], 1: []}
    for doc_id, label in read_sample_rows(medium_site, "labels", ["doc_id", "quality"]):
        if not results[doc_id].base_failed:
            kept_by_label[label].append(results[doc_id].kept)
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.2
