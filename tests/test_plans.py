"""Tests for checkpointing, skew handling, row numbering and the resulting query plans."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkloom.operators import neighborhood, search
from linkloom.plans import lineage, ordering, skew
from linkloom.plans.iteration import blocks, static_planning
from linkloom.plans.limits import GROUP_ROWS
from linkloom.plans.link_index import index_links
from linkloom.plans.overlap import find_top_overlaps
from linkloom.plans.settings import bind_to_planning_session
from linkloom.sources.tables import read_graph
from tests import brute_force
from tests.support import (
    edges_of,
    make_df,
    make_ids_df,
    random_edges,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in lineage.get_checkpoint_dir(spark)
    assert lineage.new_work_dir(spark, "x").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_records_size_and_is_idempotent(spark):
    materialized_df = lineage.materialize(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    )
    size = lineage.get_materialized_size(materialized_df)
    assert size.rows == 10 and 10_000 < size.bytes < 11_000
    assert lineage.materialize(materialized_df) is materialized_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, tight_limits, plan_of, how):
    edges = edges_of(spark, [(1, 3)] * 30 + random_edges(1))
    lookup_df = make_df(
        spark, [(3, "a"), (3, "b"), (4, "c"), (999, "d")], "dst long, name string"
    )
    salted_df = skew.lookup_join(edges, lookup_df, "dst", how)
    unsalted_df = edges.join(lookup_df, "dst", how)
    assert re.search(r"SortMergeJoin \[dst#\w+, _slice", plan_of(salted_df))
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_chained_lookup_joins_evaluate_input_once_and_split_hot_key(
    spark, tight_limits, plan_of, adaptive
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    df = spark.range(0, 9000, 1, 6).selectExpr(
        "if(id % 3 > 0, 0, id) AS dst", "id AS src"
    )
    df = df.mapInArrow(count_rows, df.schema)
    small_partition_conf = {
        skew.AQE_SKEW_JOIN_SETTINGS[-1]: adaptive,
        GROUP_ROWS: "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_partition_conf):
        for join_key in ("src", "dst"):
            df = skew.lookup_join(df, spark.range(9000), {join_key: "id"}, "semi")
        assert len(df.collect()) == rows_evaluated.value == 9000
    assert ("skew=true" if adaptive == "true" else skew.SALT_COLUMN) in plan_of(df)


def test_salting_distributes_hot_key_with_duplicate_rows(spark):
    df = spark.range(0, 90_000, 1, 30).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {GROUP_ROWS: "3000"}):
        hot_keys = skew.find_hot_keys(df, ["key"])
    assert [row.key for row in hot_keys.table.collect()] == [0]
    salt_counts = hot_keys.scatter(df).groupBy("key", skew.SALT_COLUMN).count()
    assert salt_counts.agg(F.max("count")).first()[0] < 9000


def test_many_to_many_join_emits_each_pair_once(spark, tight_limits):
    left = make_df(spark, [(n // 20, n % 7) for n in range(22)], "key long, a long")
    right = make_df(spark, [(n // 15, n) for n in range(40)], "key long, b long")
    assert collect_sorted_rows(
        skew.join_many_to_many(left, right, "key")
    ) == collect_sorted_rows(left.join(right, "key"))


def test_rows_are_numbered_across_partitions(spark, plan_of):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.number_rows(spark.range(1_000), [F.desc("id")], "place")
    assert "Window" not in plan_of(numbered_df)
    assert [tuple(row) for row in numbered_df.collect()] == [
        (999 - n, n + 1) for n in range(1_000)
    ]


def test_collect_sorted_and_row_numbering_handle_skewed_groups(spark, tight_limits):
    groups = {1: list(range(100)), 2: [5, 7], 3: [4] * 20 + [6]}
    pairs = [
        (key, value) for key, values in groups.items() for value in reversed(values)
    ]
    df = make_df(spark, pairs, "key long, value long")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            dict(
                collect_sorted_rows(ordering.collect_sorted(df, "key", "value", "all"))
            )
            == groups
        )
        assert collect_sorted_rows(
            ordering.number_rows_per_group(df, ["key"], ["value"], "place")
        ) == [
            (key, value, n + 1)
            for key, values in groups.items()
            for n, value in enumerate(values)
        ]


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = ordering.top_per_group(df, ["key"], ["id"], 3)
    assert re.search("WindowGroupLimit .* Partial", plan_of(top_df))


def test_search_filter_is_pushed_down_and_base_set_scans_once(
    spark, small_site, plan_of
):
    pages, edges = read_graph(spark, small_site)
    root = search.root_set(pages, "Bay")
    assert "StringContains(title,Bay)" in plan_of(root)
    plan = plan_of(neighborhood.base_set(edges, root))
    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan


def test_each_iteration_shuffles_once(spark, plan_of):
    with index_links(edges_of(spark, [(1, 2), (2, 1)])) as index:
        values = lineage.materialize(
            index.senders().selectExpr("page_id", "1 AS value")
        )
        for _ in range(3):
            values = index.with_sums(values, {"value": "value"})
        assert plan_of(bind_to_planning_session(values)).count("Exchange") == 3


def test_split_adjacency_list_preserves_total_out_degree(spark, tight_limits):
    with index_links(edges_of(spark, [(0, n) for n in range(1, 41)])) as index:
        values = make_df(spark, [(0, 80.0)], "page_id long, value double")
        result = collect_sorted_rows(
            index.with_sums(values, {"got": "value / fan_out"})
        )
    assert result == [(0, 80.0, 0.0)] + [(n, 0.0, 2.0) for n in range(1, 41)]


def test_link_index_is_usable_after_unpersist(spark):
    with index_links(edges_of(spark, [(1, 2), (2, 3)])) as index:
        initial_df = make_df(spark, [(1, 5)], "page_id long, value long")
        propagated_df = lineage.materialize(index.sums(initial_df, {"value": "value"}))
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        assert cached_rdds[max(cached_rdds)].isCheckpointed()
        cached_rdds[max(cached_rdds)].unpersist(True)
        assert collect_sorted_rows(index.sums(propagated_df, {"value": "value"})) == [
            (3, 5)
        ]


def test_static_planning_settings_are_isolated(spark):
    def count_partitions():
        materialized_df = lineage.materialize(spark.range(99).repartition("id"))
        return materialized_df.rdd.getNumPartitions()

    cores = spark.sparkContext.defaultParallelism
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(cores + 5), GROUP_ROWS: "10"}
    ):
        with pytest.raises(ZeroDivisionError), static_planning(spark.range(3)):
            assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
            with ThreadPoolExecutor(1) as pool:
                assert pool.submit(count_partitions).result() == 1
            with static_planning(spark.range(10_000)):
                assert count_partitions() == cores + 5
            assert count_partitions() == cores
            raise ZeroDivisionError
        assert (
            count_partitions() == 1
            and bind_to_planning_session(spark.range(1)).sparkSession is spark
        )


def test_size_estimates_stay_bounded_across_iterations(spark):
    state = lineage.materialize(spark.range(3))
    for _ in range(10):
        state = lineage.materialize(state.join(state, "id"))
        assert state._jdf.queryExecution().analyzed().stats().sizeInBytes() < 10**302


def test_work_dir_can_differ_from_checkpoint_dir(spark):
    with settings(spark, {lineage.WORK_DIR_SETTING: "/results"}):
        assert lineage.new_work_dir(spark, "x").startswith("/results/x-")


def test_blocks_cover_remaining_iterations():
    assert [list(block) for block in blocks(8, done=3, size=2)] == [[4, 5], [6, 7], [8]]
    with pytest.raises(ValueError):
        list(blocks(0))


@pytest.mark.parametrize(
    "narrow, signature, min_shared, subjects",
    [(0, 99, 2, None), (7, 5, 1, None), (5, 7, 3, range(9))],
)
def test_top_overlaps_are_exact_across_thresholds(
    spark, narrow, signature, min_shared, subjects
):
    pairs = brute_force.simple_edges(random_edges(narrow, links=260))
    pairs |= {(page, feature) for page in range(30) for feature in (100, 101, 102)}
    features = brute_force.targets_by_source(pairs)
    expected = []
    for page in sorted(subjects or features):
        overlap_counts = Counter(
            {p: len(features[page] & features[p]) for p in sorted(features)}
        )
        del overlap_counts[page]
        top_matches = enumerate(overlap_counts.most_common(3), start=1)
        expected += [
            (page, rank, other, n)
            for rank, (other, n) in top_matches
            if n >= min_shared
        ]
    df = make_df(spark, sorted(pairs), "page_id long, feature long")
    ids = subjects and make_ids_df(spark, subjects)
    assert (
        collect_sorted_rows(
            find_top_overlaps(df, 3, min_shared, ids, narrow, signature)
        )
        == expected
    )


@pytest.mark.parametrize("limit, tasks", [("1000", 2), ("20", 5)])
def test_materialize_and_coalesce_sizes_partitions_by_row_count(spark, limit, tasks):
    with settings(spark, {GROUP_ROWS: limit}):
        materialized_df = lineage.materialize_and_coalesce(
            spark.range(100, numPartitions=20), least_tasks=2
        )
    assert materialized_df.select(F.spark_partition_id()).distinct().count() == tasks
    assert collect_sorted_rows(materialized_df) == [(n,) for n in range(100)]
    assert lineage.materialize(materialized_df) is materialized_df
