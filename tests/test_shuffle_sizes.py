"""Tests for the shuffle bytes per link of iterative operators on a synthetic graph."""

from pathlib import Path

import pytest

from linkloom.jobs import whole_graph
from linkloom.learning.topics import infer_topics
from linkloom.operators import (
    cohesion,
    walks,
)
from linkloom.plans.limits import GROUP_ROWS
from linkloom.plans.lineage import materialize
from linkloom.plans.link_blocks import AGAINST, Superstep, link_blocks
from linkloom.plans.settings import bind_to_planning_session
from tests.support import (
    edges_of,
    make_df,
    make_pages_df,
    collect_sorted_rows,
    settings,
    shuffled_bytes,
    task_metrics,
)

PAGES, LINKS = 2000, 40_000


@pytest.fixture(scope="module")
def edges(spark):
    endpoint_exprs = (
        f"pmod(xxhash64(id, '{column}'), {PAGES}) AS {column}"
        for column in ("src", "dst")
    )
    return materialize(spark.range(LINKS).selectExpr(*endpoint_exprs))


@pytest.fixture(scope="module")
def pages(spark):
    return make_pages_df(spark, [(page, f"Page {page}") for page in range(PAGES)])


@pytest.fixture
def bytes_per_link(spark, tmp_path):
    def measure(operator, *args):
        with task_metrics(spark, tmp_path) as tasks:
            assert operator(*args).collect()
        return shuffled_bytes(tasks) / LINKS

    return measure


def test_superstep_shuffles_once_and_keeps_isolated_pages(spark, capsys):
    links = [(0, n) for n in range(1, 41)] + [(0, 1), (5, 5), (7, None)]
    values = make_df(
        spark, [(0, 1), (0, 2), (99, 4), (None, 8)], "page_id long, value long"
    )
    forward_step = Superstep(
        lambda pages: {"value": pages["value"]}, lambda _, messages: messages
    )
    with link_blocks(edges_of(spark, links)) as graph:
        steps = [forward_step, forward_step._replace(ways=AGAINST)]
        result = graph.run(values, steps, "page_id long, value long")
        bind_to_planning_session(result).explain()
        assert capsys.readouterr().out.count("Exchange") == 3
        expected = {**dict.fromkeys([*range(41), 99], 0), 0: 39 * 3 + 2 * 6, 5: 3}
        assert collect_sorted_rows(materialize(result)) == list(expected.items())


def count_shuffle_records(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_infer_topics_shuffle_size(spark, edges, bytes_per_link):
    labels = make_df(
        spark, [(n, f"topic {n % 3}") for n in range(0, PAGES, 2)], "page_labels"
    )
    assert bytes_per_link(infer_topics, make_pages_df(spark, []), edges, labels) < 100


def test_core_numbers_shuffle_size(edges, bytes_per_link):
    assert bytes_per_link(cohesion.core_numbers, edges) < 60


def test_large_graph_score_refresh_shuffle_size(
    spark, pages, edges, bytes_per_link, tmp_path
):
    previous_scores = pages.selectExpr("page_id", "1D AS authority", "1D AS hub")
    args = previous_scores, edges, make_df(spark, [], "page_fetches")
    expected = collect_sorted_rows(
        whole_graph.refresh_scores(*args, f"{tmp_path}/rows")
    )
    with settings(spark, {GROUP_ROWS: "10000"}):
        assert (
            bytes_per_link(whole_graph.refresh_scores, *args, f"{tmp_path}/blocks") < 50
        )
    actual = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/blocks"))
    assert actual == [pytest.approx(row, rel=1e-10) for row in expected]


def test_large_graph_scoring_shuffle_size(
    spark, pages, edges, bytes_per_link, tmp_path
):
    args = edges, pages.select("page_id"), f"{tmp_path}/out", 10
    with settings(spark, {GROUP_ROWS: "10000"}):
        assert bytes_per_link(whole_graph.score_whole_graph, *args) < 60


def test_propagate_trust_shuffle_size(pages, edges, bytes_per_link):
    trusted_ids = pages.select("page_id").filter("page_id % 9 = 0")
    assert bytes_per_link(walks.propagate_trust, pages, edges, trusted_ids) < 90


def test_pagerank_shuffle_size(pages, edges, bytes_per_link):
    assert bytes_per_link(walks.pagerank, pages, edges) < 70


def test_topic_pagerank_shuffle_size(pages, edges, bytes_per_link):
    assert bytes_per_link(walks.topic_pagerank, edges, pages.filter("page_id < 5")) < 70


def list_shuffle_files(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for local_dir in manager.localDirsString()
        for file in Path(local_dir).glob("*/shuffle*.data")
    }
