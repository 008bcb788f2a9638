"""Check that ranking evaluation scales its task count with link count, overriding the session."""

from linkloom.operators.evaluation import ranking_quality
from linkloom.plans.limits import GROUP_ROWS, SHUFFLE_PARTITIONS
from tests.support import (
    make_uniform_graph,
    make_df,
    collect_sorted_rows,
    settings,
    task_metrics,
)


def test_shuffle_read_per_task_is_bounded(spark, tmp_path, without_broadcasts):
    terms = make_df(spark, [(1, "Page 1")], "search_terms")
    grades = make_df(spark, [(1, page, 2) for page in range(500)], "relevance_grades")
    conf = {
        GROUP_ROWS: "5000",
        SHUFFLE_PARTITIONS: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf), task_metrics(spark, tmp_path) as tasks:
        actual = collect_sorted_rows(
            ranking_quality(*make_uniform_graph(spark, 500, 20_000), terms, grades)
        )
    assert actual == [(1, "authority_votes", 500, 1.0), (1, "hub_votes", 500, 1.0)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 10_000
    )
