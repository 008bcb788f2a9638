"""Test SimHash near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from linkloom.llm import queries
from linkloom.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    fingerprint_documents,
    near_duplicate_groups,
)
from tests import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_multiset,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def expected_close_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_fingerprints_on_edge_case_rows(odd_documents):
    expected = Counter(
        (doc_id, to_signed_int64(simhash(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(fingerprint_documents(odd_documents).drop("digest"))
        == expected
    )


@pytest.mark.parametrize("distance, bucket_limit", [(1, 32), (2, 4), (5, 32)])
def test_finds_all_similar_pairs_in_skewed_buckets(spark, distance, bucket_limit):
    rng, fingerprints = random.Random(distance), set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample([*range(0, 64, 3), 31, 32], rng.randint(0, 4))
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs_df = find_similar_fingerprints(fingerprints_df, distance, bucket_limit)
    assert collect_sorted_rows(pairs_df) == expected_close_pairs(fingerprints, distance)


def test_keeps_one_row_per_near_duplicate_group(spark, no_documents):
    long_text = EDGE_CASE_ROWS[-1][1]
    duplicates = [
        (30, long_text.upper()),
        (31, f"{long_text} more"),
        (None, generate_prose(1, 70)),
    ]
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [-(2**63), 0, 3, 4, 5, 6, 7, 7, None, 8, 9, 30]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)
    assert drop_near_duplicates(no_documents).isEmpty()


def expected_groups(rows):
    fingerprints = {doc_id: simhash(text) for doc_id, text in rows}
    neighbors = brute_force.neighbors_by_page(
        expected_close_pairs(fingerprints.values(), 2)
    )
    for doc_id, fingerprint in fingerprints.items():
        component = brute_force.bfs_distances(neighbors, fingerprint)
        yield doc_id, f"{fingerprint:016x}", min(
            other_id for other_id in fingerprints if fingerprints[other_id] in component
        )


def test_near_duplicate_grouping_is_transitive(spark):
    words = split_words(generate_prose(1, 700))
    rows = [(-start, " ".join(words[start : start + 500])) for start in range(100)]
    expected = list(expected_groups(rows))
    fingerprints = {doc_id: int(value, 16) for doc_id, value, _ in expected}
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, _, component_id in expected
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert collect_multiset(groups_df) == Counter(
        (doc_id, component_id) for doc_id, _, component_id in expected
    )


def test_near_duplicate_groups_on_sample_corpus(spark, small_site):
    expected = Counter(expected_groups(read_sample_rows(small_site)))
    assert collect_multiset(queries.near_duplicates(spark, small_site)) == expected
