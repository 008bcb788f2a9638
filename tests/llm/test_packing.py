"""Test that sequence packing keeps every token once, in order, with minimum-cost cuts."""

from itertools import groupby

import numpy as np
import pytest

from linkloom.llm import queries
from linkloom.llm.packing import (
    CutCosts,
    find_optimal_cuts,
    find_cut_candidates,
    pack_documents,
)
from linkloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    token_ids_crc32,
    make_documents_df,
    unpack_token_ids,
    sort_in_corpus_order,
    library_encoder,
    read_sample_rows,
)


def encode(text):
    return [*library_encoder(queries.BYTE_TOKENIZER)(text), 1]


def collect_packed_rows(documents_df, **options):
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER), 1, **options
    )
    return sorted(packed_df.collect())


@pytest.mark.parametrize("window", [1, 7, 40, 150])
def test_optimal_cut_cost_matches_brute_force(window):
    rng = np.random.default_rng(window)
    document_ends = np.cumsum([0, *rng.integers(1, 120, 12)])
    sentence_ends = np.unique(rng.integers(1, document_ends[-1], 40))
    positions, penalties = find_cut_candidates(
        document_ends, sentence_ends, window, CutCosts(5, 20, 9)
    )
    penalty_by_pos = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        predecessors = (start for start in min_cost if end - start <= window)
        min_cost[end] = (
            min(min_cost[start] + window - (end - start) for start in predecessors)
            + penalty_by_pos[end]
        )

    cuts = find_optimal_cuts(positions, penalties, window)
    assert cuts[0] == 0 and np.diff(cuts).max() <= window
    assert (window - np.diff(cuts)).sum() + sum(
        map(penalty_by_pos.get, cuts)
    ) == min_cost[document_ends[-1]]


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    sentence = "One two three four five six."
    rows = [(1, sentence), (2, f"{sentence} {sentence}"), (3, " ".join([sentence] * 4))]
    sequences = collect_packed_rows(make_documents_df(spark, rows), window=16)
    pieces = [[piece[:3] for piece in sequence.pieces] for sequence in sequences]
    assert pieces == [[(1, 0, 8)], [(2, 0, 15)], [(3, 0, 14)], [(3, 14, 15)]]


def test_packs_edge_case_rows_in_order_regardless_of_partitioning(
    odd_documents, no_documents
):
    sequences = collect_packed_rows(odd_documents, window=100, shard_bytes=1500)
    expected = [
        token
        for _, text in sort_in_corpus_order(EDGE_CASE_ROWS)
        for token in encode(text)
    ]
    assert [
        token for sequence in sequences for token in unpack_token_ids(sequence.ids)
    ] == expected
    assert max(sequence.n_tokens for sequence in sequences) <= 100
    assert (
        collect_packed_rows(odd_documents.repartition(5), window=100, shard_bytes=1500)
        == sequences
    )
    assert collect_packed_rows(no_documents) == []


def test_sample_corpus_pieces_have_no_gaps_or_overlaps(spark, small_site):
    pieces = sorted(queries.packed_pieces(spark, small_site).collect())
    tokens_by_doc = {
        doc_id: encode(text) for doc_id, text in read_sample_rows(small_site)
    }
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        start, token_ids = 0, tokens_by_doc.pop(doc_id)
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (start, len(token_ids))
            assert piece.ids_crc32 == token_ids_crc32(
                token_ids[start : start + piece.length]
            )
            start += piece.length
        assert start == len(token_ids)
    assert not tokens_by_doc

    sequence_lengths = {}
    for piece in pieces:
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert (
        list(sequence_lengths) == sorted(sequence_lengths)
        and max(sequence_lengths.values()) <= 2048
    )
    assert np.mean(list(sequence_lengths.values())) > 0.98 * 2048
