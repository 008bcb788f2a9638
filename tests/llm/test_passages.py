"""Test passage deduplication against brute force. Duplicates and their typos are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import anchors as anchoring
from linkloom.llm import partners, queries
from linkloom.llm.alignment import collinear_chains, edit_distance
from linkloom.llm.partners import extract_document_contexts, find_partners
from linkloom.llm.passages import cut_repeated_passages, drop_repeated_passages
from linkloom.llm.seeding import PassageRules, word_codes
from tests.brute_force import levenshtein
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_multiset,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support import shuffled_bytes, task_metrics


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def edit_words(words, positions, suffix="x"):
    return [
        word + suffix if pos in positions else word for pos, word in enumerate(words)
    ]


def collect_passages(spark, texts):
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    deduped_df = cut_repeated_passages(make_documents_df(spark, rows))
    passages = dict(deduped_df.select("row.doc_id", "passages").collect())
    assert_complete_and_sound(rows, passages)
    return [passages[doc_id] for doc_id, _ in rows]


def assert_complete_and_sound(rows, passages):
    """Assert that passages cover all exact 50-word repeats and are similar to their sources."""
    words_by_doc = {
        doc_id: split_words(ascii_lower(text)) for doc_id, text in sorted(rows)
    }
    seen = set()
    for doc_id, words in words_by_doc.items():
        windows = [tuple(words[start : start + 50]) for start in range(len(words) - 49)]
        covered = {
            n for passage in passages[doc_id] for n in range(passage.start, passage.end)
        }
        for start, window in enumerate(windows):
            assert window not in seen or covered.issuperset(range(start, start + 50))
        seen.update(windows)
        for start, end, source_id, source_start, source_end, edits in passages[doc_id]:
            duplicate = words[start:end]
            original = words_by_doc[source_id][source_start:source_end]
            assert source_id < doc_id and len(duplicate) >= 50
            assert edits <= 0.2 * max(len(duplicate), len(original))
            assert duplicate == original or levenshtein(duplicate, original) <= edits


@given(
    st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 2), max_size=12)
)
def test_edit_distance(first, second):
    expected = levenshtein(first, second)
    assert edit_distance(first, second, 5) == (expected if expected <= 5 else None)


@pytest.mark.parametrize("seed", range(5))
def test_best_chain_score_matches_brute_force(seed):
    rng, gap_cost = random.Random(seed), 0.01
    anchors = [(pos, rng.randrange(300)) for pos in sorted(rng.sample(range(300), 80))]
    best_scores = {}
    for x, y in anchors:
        candidate_scores = (
            score - gap_cost * (x - a + y - b)
            for (a, b), score in best_scores.items()
            if b < y
        )
        best_scores[x, y] = 1 + max([0, *candidate_scores])
    chains = collinear_chains(anchors, gap_cost)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a[0] < b[0] and a[1] < b[1]
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )
    score = len(chains[0]) - gap_cost * (sum(chains[0][-1]) - sum(chains[0][0]))
    assert score == pytest.approx(max(best_scores.values()))


def test_removes_exact_fuzzy_and_reordered_passages_at_word_boundaries(spark):
    first = make_numbered_words("p", 200)
    second = make_numbered_words("q", 50)
    fuzzy = [
        *first[:40],
        "typo",
        *first[41:90],
        "two",
        "more",
        *first[90:150],
        *first[153:],
    ]
    texts = [
        ["one", *first, *make_numbered_words("a", 30), *second],
        [*make_numbered_words("b", 70), *fuzzy, "after"],
        [*map(str.upper, second), "between", *first],
        ["short", *first[:49], "enough"],
        [*make_numbered_words("r", 60), *make_numbered_words("r", 60)],
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    deduped_df = (
        cut_repeated_passages(make_documents_df(spark, rows))
        .selectExpr("row.doc_id", "*")
        .drop("row")
    )
    assert [tuple(row) for row in sorted(deduped_df.collect())] == [
        (*rows[0], 0, []),
        (
            1,
            " ".join([*make_numbered_words("b", 70), "after"]),
            199,
            [(70, 269, 0, 1, 201, 6)],
        ),
        (2, "between", 250, [(0, 50, 0, 231, 281, 0), (51, 251, 0, 1, 201, 0)]),
        (*rows[3], 0, []),
        (*rows[4], 0, []),
    ]


def test_earlier_fragments_do_not_mask_exact_duplicates(spark):
    passage = make_numbered_words("p", 120)
    rng = random.Random(0)
    spans = [(start, 40) for start in range(0, 81, 10)]
    spans += [(rng.randrange(70), rng.randint(45, 60)) for _ in range(40)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *make_numbered_words(f"a{doc_id}x", 20),
                    *passage[start : start + size],
                    f"z{doc_id}",
                ]
            ),
        )
        for doc_id, (start, size) in enumerate(spans)
    ]
    rows += [(100 + n, "b " * 10 + "c " + "b " * (45 + 5 * n)) for n in range(3)]
    deduped_df = cut_repeated_passages(make_documents_df(spark, rows))
    passages = dict(deduped_df.select("row.doc_id", "passages").collect())
    assert sum(map(bool, passages.values())) > 10
    assert_complete_and_sound(rows, passages)


def test_finds_all_injected_fuzzy_duplicates(spark):
    rng, texts = random.Random(0), []
    for i in range(200):
        size = rng.randint(50, 100)
        step = rng.choice([0, 6, 7, 10])
        inner_positions = range(5, size - 5)
        typo_positions = (
            inner_positions[::step] if step else rng.sample(inner_positions, size // 5)
        )
        original = make_numbered_words(f"p{i}w", size)
        texts += [original, edit_words(original, typo_positions)]
    spans = [
        [passage[:2] for passage in doc_passages]
        for doc_passages in collect_passages(spark, texts)
    ]
    assert (
        sum(spans[doc_id] == [(0, len(texts[doc_id]))] for doc_id in range(1, 400, 2))
        == 200
    )


def test_passages_span_gaps_up_to_similarity_threshold(spark):
    texts = []
    for i, gaps in enumerate([(0, 13), (13, 0), (13, 13), (0, 22), (0, 23)]):
        head, tail = make_numbered_words(f"h{i}w", 45), make_numbered_words(
            f"t{i}w", 45
        )
        texts += [
            [*head, *make_numbered_words(f"g{i}{n}w", gap), *tail]
            for n, gap in enumerate(gaps)
        ]
    assert collect_passages(spark, texts)[1::2] == [
        [(0, 103, 0, 0, 90, 13)],
        [(0, 90, 2, 0, 103, 13)],
        [(0, 103, 4, 0, 103, 13)],
        [(0, 112, 6, 0, 90, 22)],
        [],
    ]


def test_alignment_extends_far_beyond_seeds(spark):
    original = make_numbered_words("p", 829)
    # Only the middle has five consecutive unedited words.
    duplicate = edit_words(original, {*range(4, 400, 5), *range(429, 829, 5)})
    texts = [
        [*make_numbered_words("a", 30), *original],
        [*duplicate, *make_numbered_words("b", 90)],
    ]
    assert collect_passages(spark, texts) == [[], [(0, 829, 0, 30, 859, 160)]]


def test_earlier_fragments_and_variants_do_not_mask_fuzzy_duplicates(spark):
    first = make_numbered_words("p", 69)
    second = make_numbered_words("q", 69)
    typo_positions = range(6, 69, 7)
    head = make_numbered_words("h", 45)
    tail = make_numbered_words("t", 45)
    earlier_texts = [first[start : start + 6] for start in range(0, 69, 7)] * 3
    for i in range(20):
        variant = edit_words(second, typo_positions, f"v{i} y{i} z{i}")
        earlier_texts += [" ".join(variant).split(), head, tail]
    originals = [first, second, [*head, *tail]]
    duplicates = [
        edit_words(first, typo_positions),
        edit_words(second, typo_positions),
        [*head, *make_numbered_words("g", 13), *tail],
    ]
    first_source_id = len(earlier_texts)
    assert collect_passages(spark, [*earlier_texts, *originals, *duplicates])[-3:] == [
        [(0, 69, first_source_id, 0, 69, 9)],
        [(0, 69, first_source_id + 1, 0, 69, 9)],
        [(0, 103, first_source_id + 2, 0, 90, 13)],
    ]


def test_texts_with_repeated_word_runs_pair_only_with_similar_texts():
    rules = PassageRules()
    texts = [[*["la"] * 35, *make_numbered_words(f"s{n}w", 30)] for n in range(40)]
    texts.append(edit_words(texts[20], range(35, 60, 5)))
    doc_ids = range(len(texts))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "digest": doc_ids, "text": list(map(" ".join, texts))}
    )
    rows = [
        row
        for doc_id, codes in enumerate(word_codes(batch)["codes"].to_pylist())
        for row in extract_document_contexts(
            rules, doc_id, 0, [7] * 31, range(31), [True] * 31, codes
        )
    ]
    columns = ["seed", "doc_id", "digest", "place", "is_open", "words"]
    (candidates,) = find_partners(
        rules, [pa.record_batch(list(zip(*sorted(rows))), names=columns)]
    )
    assert set(
        zip(candidates["doc_id"].to_pylist(), candidates["source_id"].to_pylist())
    ) == {(40, 20)}


def test_texts_sharing_only_a_common_line_avoid_all_pairs_comparison(monkeypatch):
    rules = PassageRules()
    line = make_numbered_words("line", 30)
    lines = [edit_words(line, [pos]) for pos in (10, 15, 20)] + [line] * 400
    texts = [
        [
            *make_numbered_words(f"a{n}w", 20),
            *lines[n],
            *make_numbered_words(f"b{n}w", 20),
        ]
        for n in range(403)
    ]
    texts.append(edit_words(texts[200], [6, 13, 19, 50, 57, 63]))
    doc_ids = range(len(texts))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "digest": doc_ids, "text": list(map(" ".join, texts))}
    )
    rows = [
        row
        for doc_id, codes in enumerate(word_codes(batch)["codes"].to_pylist())
        for row in extract_document_contexts(rules, doc_id, 0, [7], [20], [True], codes)
    ]
    pair_counts, original_ranges = [], partners.ranges

    def ranges_spy(starts, lengths):
        pair_counts.append(lengths.sum())
        return original_ranges(starts, lengths)

    monkeypatch.setattr(partners, "ranges", ranges_spy)
    columns = ["seed", "doc_id", "digest", "place", "is_open", "words"]
    (candidates,) = find_partners(
        rules, [pa.record_batch(list(zip(*rows)), names=columns)]
    )
    assert set(
        zip(candidates["doc_id"].to_pylist(), candidates["source_id"].to_pylist())
    ) == {(403, 200)}
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark, no_documents):
    duplicate_row = (20, f"Own words.\n{generate_prose(3, 90)}\n")
    null_id_row = (None, generate_prose(3, 90))
    documents_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            duplicate_row,
            duplicate_row,
            null_id_row,
            (21, generate_prose(2, 80)),
        ],
    )
    deduped_df = drop_repeated_passages(documents_df)
    assert deduped_df.columns == documents_df.columns
    expected = [*EDGE_CASE_ROWS, null_id_row, *[(20, "Own words.")] * 2]
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(expected)
    assert drop_repeated_passages(no_documents).isEmpty()


def test_repeated_passages_on_sample_corpus(spark, small_site):
    rows = read_sample_rows(small_site)
    results = queries.repeated_passages(spark, small_site).collect()
    assert_complete_and_sound(rows, {row.doc_id: row.passages for row in results})
    texts = dict(rows)
    for row in results:
        assert len(split_words(row.text)) + row.n_removed_words == len(
            split_words(texts[row.doc_id])
        )
        assert row.passages or row.text == texts[row.doc_id]


def test_shuffle_bytes_per_seed_are_bounded(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(f"w{rng.randrange(999)}" for _ in range(2000)))
        for doc_id in range(100)
    ]
    with task_metrics(spark, tmp_path) as tasks:
        cut_repeated_passages(make_documents_df(spark, rows))
    assert 0 < shuffled_bytes(tasks) < 18 * 100 * 2000


def test_skips_chain_search_when_anchors_already_form_one_chain(monkeypatch):
    rules, calls = PassageRules(), []
    pairs = [
        [(n, n + 7) for n in range(300)],
        [(0, 9), (1, 3), (2, 4)],
        [(0, 0), (900, 900)],
    ]
    batch = pa.record_batch(
        {
            **dict.fromkeys(anchoring.PAIR, range(3)),
            **dict.fromkeys(
                anchoring.ANCHOR, [[pos for pos, _ in pair] for pair in pairs]
            ),
            "source_place": [[pos for _, pos in pair] for pair in pairs],
        }
    )

    def chains_spy(anchors, gap_cost):
        calls.append(anchors)
        return collinear_chains(anchors, gap_cost)

    monkeypatch.setattr(anchoring, "collinear_chains", chains_spy)
    (result,) = anchoring.build_anchor_chains(rules, [batch])
    chains = map(zip, result["place"].to_pylist(), result["source_place"].to_pylist())
    expected = [
        chain for pair in pairs for chain in collinear_chains(pair, rules.gap_cost)
    ]
    assert list(map(list, chains)) == expected and calls == pairs[1:]
