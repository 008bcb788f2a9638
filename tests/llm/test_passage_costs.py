"""Test the computational cost of passage search on repetitive texts. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa

from linkloom.llm import alignment, partners
from linkloom.llm.passages import cut_repeated_passages
from linkloom.llm.seeding import CODE_TYPE, PassageRules
from tests.llm.corpus import make_documents_df
from tests.support import shuffled_records, task_metrics


def find_candidate_pairs(texts, positions):
    """Return the candidate pairs among texts that all share one seed at the given positions."""
    rules = PassageRules()
    seeds = [7] * len(positions)
    is_open = [True] * len(positions)
    rows = [
        row
        for doc_id, codes in enumerate(np.array(texts, CODE_TYPE))
        for row in partners.extract_document_contexts(
            rules, doc_id, 0, seeds, positions, is_open, codes.tobytes()
        )
    ]
    columns = ["seed", "doc_id", "digest", "place", "is_open", "words"]
    (candidates,) = partners.find_partners(
        rules, [pa.record_batch(list(zip(*rows)), names=columns)]
    )
    return set(
        zip(candidates["doc_id"].to_pylist(), candidates["source_id"].to_pylist())
    )


def record_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_repetitive_text_is_not_fetched_per_repeat(spark, tmp_path):
    documents_df = make_documents_df(spark, [(0, "la " * 200), (1, "la " * 3000)])
    with task_metrics(spark, tmp_path) as tasks:
        result = cut_repeated_passages(documents_df).filter("row.doc_id = 1").first()
    assert (result.text, result.n_removed_words) == ("", 3000)
    lengths = {start: min(200, 3000 - start) for start in range(2951)}
    assert result.passages == [
        (start, start + size, 0, 0, size, 0) for start, size in lengths.items()
    ]
    records_written = sum(task["Output Metrics"]["Records Written"] for task in tasks)
    assert records_written + shuffled_records(tasks) < 300


def test_common_line_with_same_preceding_word_avoids_all_pairs_comparison(monkeypatch):
    rng = random.Random(0)
    vocabulary = range(300)
    line = range(1000, 1013)
    texts = [
        [
            *rng.choices(vocabulary, k=69),
            2000 + doc_id % 3,
            *line,
            *rng.choices(vocabulary, k=57),
        ]
        for doc_id in range(2000)
    ]
    typo_positions = {*range(4, 68, 6), *range(86, 140, 6)}
    texts.append(
        [3000 if pos in typo_positions else word for pos, word in enumerate(texts[900])]
    )
    calls = record_calls(monkeypatch, partners, "ranges")
    assert find_candidate_pairs(texts, [70]) == {(2000, 900)}
    assert sum(lengths.sum() for _, lengths in calls) < 150 * len(texts)


def test_repeated_word_runs_avoid_all_pairs_comparison(monkeypatch):
    texts = [
        ([code] * 70 + [0] * (30 + code % 20) + [code] * 40)[:140]
        for code in range(1, 401)
    ]
    texts.append([999 if pos % 9 == 5 else word for pos, word in enumerate(texts[200])])
    calls = record_calls(monkeypatch, partners, "ranges")
    assert find_candidate_pairs(texts, [70]) == {(400, 200)}
    assert sum(lengths.sum() for _, lengths in calls) < 10 * len(texts)


def test_identical_contexts_are_aligned_once(monkeypatch):
    line = list(range(30))
    variant = [99 if word in (7, 10, 13, 19, 22, 25, 28) else word for word in line]
    calls = record_calls(monkeypatch, partners, "collinear_chains")
    assert find_candidate_pairs([line * 25, variant * 25], list(range(0, 750, 30))) == {
        (1, 0)
    }
    assert 0 < len(calls) < 10


def test_alignment_prunes_runs_that_cannot_end_a_passage(monkeypatch):
    source = np.arange(3000, dtype=CODE_TYPE)
    words = np.where(source % 10 < 5, source, 9999).astype(CODE_TYPE)
    chain = [(pos, pos) for pos in range(0, 3000, 10)]
    calls = record_calls(monkeypatch, alignment, "Alignment")
    assert not list(alignment.align_chain(words.data, source.data, chain, 50, 0.8))
    assert len(calls) < 20 * len(chain)


def test_could_extend_has_no_false_negatives():
    rng = np.random.default_rng(0)
    run = np.arange(100, 150)
    tails, source_tails = rng.integers(0, 4, (2, 2000, 30)).astype(CODE_TYPE)
    tails[:, 0] = 9
    extendable = alignment.could_extend(
        tails[:, : alignment.GLANCE], source_tails[:, : alignment.GLANCE]
    )
    assert 20 < extendable.sum() < len(extendable) - 20
    for tail_pair in zip(tails[~extendable], source_tails[~extendable]):
        words, source = (
            np.append(run, tail).astype(CODE_TYPE).data for tail in tail_pair
        )
        assert list(alignment.align_chain(words, source, [(0, 0)], 50, 0.8)) == [
            (0, 50, 0, 50, 0)
        ]
