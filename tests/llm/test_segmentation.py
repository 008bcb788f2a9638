"""Test sampled segmentations against exhaustive enumeration."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from linkloom.llm import queries
from linkloom.llm.lattice import Lattice, load_piece_model
from linkloom.llm.segmentation import (
    decode_pieces,
    sample_from_lattice,
    sample_segmentations,
)
from linkloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    unpack_token_ids,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_rows

ALPHA = 0.2


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_TOKENIZER)


def segmentation_probabilities(path, text):
    """Return the probability of each segmentation. Every character must be a vocabulary piece."""
    processor = SentencePieceProcessor(model_file=path)
    log_probs = load_piece_model(path).log_probs

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    segmentations = enumerate_segmentations(f" {text}".replace(" ", "▁"))
    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def draw_segmentations(path, text, rows, samples):
    lattice = Lattice(load_piece_model(path), pa.array([text] * rows), ALPHA)
    return sample_from_lattice(lattice, list(range(rows)), samples)


def test_oversized_sample_returns_each_segmentation_once(path):
    exact_probs = segmentation_probabilities(path, "1 é to, be")
    (samples,) = draw_segmentations(
        path, "1 é to, be", rows=1, samples=len(exact_probs) + 5
    )
    assert len(samples) == len(exact_probs)
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        exact_probs
    )
    scores = [sample.perturbed_score for sample in samples]
    assert scores == sorted(scores, reverse=True)
    assert all(sample.log_inclusion == 0 for sample in samples)


def test_distribution_matches_sampling_without_replacement(path):
    exact_probs = segmentation_probabilities(path, "to a")
    num_rows = 6000
    first_freqs, second_freqs, weights = (
        dict.fromkeys(exact_probs, 0) for _ in range(3)
    )
    for first, second in draw_segmentations(path, "to a", num_rows, samples=2):
        first_freqs[tuple(first.ids)] += 1 / num_rows
        second_freqs[tuple(second.ids)] += 1 / num_rows
        for sample in (first, second):
            weights[tuple(sample.ids)] += (
                math.exp(sample.log_prob - sample.log_inclusion) / num_rows
            )
    second_draw_probs = {
        ids: sum(
            p * exact_probs[ids] / (1 - p)
            for other, p in exact_probs.items()
            if other != ids
        )
        for ids in exact_probs
    }
    assert first_freqs == pytest.approx(exact_probs, abs=0.02)
    assert second_freqs == pytest.approx(second_draw_probs, abs=0.02)
    assert weights == pytest.approx(exact_probs, abs=0.02)


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    path, odd_documents, no_documents
):
    samples_df = sample_segmentations(odd_documents, path)
    decoded = decode_pieces(samples_df, path).collect()
    texts = Counter((row.doc_id, row.text) for row in decoded if row["rank"] == 1)
    assert texts == Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    processor = SentencePieceProcessor(model_file=path)
    assert all(
        row.round_trip and processor.decode(unpack_token_ids(row.ids)) == row.text
        for row in decoded
    )

    baseline = Counter(tuple(row[:-1]) for row in decoded)
    assert (
        collect_multiset(sample_segmentations(odd_documents.coalesce(1), path))
        == baseline
    )
    assert (
        collect_multiset(sample_segmentations(odd_documents.coalesce(1), path, seed=1))
        != baseline
    )
    assert sample_segmentations(no_documents, path).isEmpty()


def test_empty_text_has_single_segmentation_with_probability_one(path):
    ((sample,),) = draw_segmentations(path, "", rows=1, samples=3)
    assert (len(sample.ids), sample.log_prob, sample.log_inclusion) == (0, 0, 0)


def test_decodes_ids_encoded_by_sentencepiece(spark, path):
    ids = SentencePieceProcessor(model_file=path).encode(" Hi \U00013000", add_bos=True)
    ids_df = make_df(spark, [(np.array(ids, "<u4").tobytes(),), (None,)], "ids binary")
    assert collect_sorted_rows(decode_pieces(ids_df, path).select("text")) == [
        (None,),
        (" Hi \U00013000",),
    ]


def test_sample_corpus_has_three_distinct_encodings_per_document(
    spark, small_site, path
):
    encodings = defaultdict(set)
    texts = dict(read_sample_rows(small_site))
    processor = SentencePieceProcessor(model_file=path)
    for row in queries.sampled_segmentations(spark, small_site).collect():
        assert (
            row.round_trip
            and processor.decode(unpack_token_ids(row.ids)) == texts[row.doc_id]
        )
        encodings[row.doc_id].add(bytes(row.ids))
    assert all(
        len(encodings[doc_id]) == 3 for doc_id, text in texts.items() if len(text) > 9
    )
