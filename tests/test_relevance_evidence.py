"""Tests for the link-based relevance features of graded pages."""

import math

import pytest

from linkloom.learning.relevance import build_relevance_features
from tests.support import make_uniform_graph, make_df, shuffled_records, task_metrics


def test_link_count_features_are_computed_in_one_pass(
    spark, tmp_path, without_broadcasts
):
    pages, edges = make_uniform_graph(spark, 200, 20_000)
    terms = make_df(
        spark,
        [(term_id, f"Page {100 + term_id}") for term_id in range(3)],
        "search_terms",
    )
    pairs = make_df(
        spark, [(page % 4, page) for page in range(200)], "term_id long, page_id long"
    )
    with task_metrics(spark, tmp_path) as tasks:
        rows = build_relevance_features(pages, edges, terms, pairs).collect()
    links = list(map(tuple, edges.collect()))
    assert len(rows) == 200
    for row in rows:
        roots = {100 + row.term_id} if row.term_id < 3 else set()
        base = roots.union(*(link for link in links if not roots.isdisjoint(link)))
        sources = [src for src, dst in links if dst == row.page_id]
        targets = [dst for src, dst in links if src == row.page_id]
        expected = {"in_links": len(sources), "out_links": len(targets)}
        for name, members in (("roots", roots), ("base", base)):
            expected[f"from_{name}"] = sum(page in members for page in sources)
            expected[f"to_{name}"] = sum(page in members for page in targets)
        actual = {name: math.expm1(row[f"log_{name}"]) for name in expected}
        assert actual == pytest.approx(expected)
        assert row.title_matches == (row.page_id in roots)
    assert shuffled_records(tasks) < 8 * len(links)
