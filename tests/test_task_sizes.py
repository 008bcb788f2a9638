"""Check that large aggregations are partitioned by size, even with few session shuffle partitions."""

import re
from datetime import date

import pytest

from linkloom.operators import audit
from linkloom.plans.limits import GROUP_ROWS
from linkloom.streaming.graph import init_link_log
from tests.support import edges_of, make_pages_df, settings, task_metrics


@pytest.fixture
def edges(spark):
    with settings(spark, {GROUP_ROWS: "50"}):
        yield edges_of(spark, [(n % 200, n // 7) for n in range(1000)])


def get_max_shuffle_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)))


def test_init_link_log_scales_tasks_with_input_size(spark, edges, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        link_log = init_link_log(edges, f"{tmp_path}/log", "src")
    assert (
        sum(task["Shuffle Read Metrics"]["Total Records Read"] > 0 for task in tasks)
        >= 20
    )
    assert link_log.read().count() == 1000


def test_page_degrees_scales_partitions_with_input_size(spark, edges):
    assert (
        get_max_shuffle_partitions(audit.page_degrees(make_pages_df(spark, []), edges))
        == 20
    )
