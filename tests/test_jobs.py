"""Tests for the output that the batch jobs write to disk."""

from datetime import date

import linkloom
from linkloom.jobs import updates
from linkloom.operators.backlinks import paginate_backlinks
from linkloom.queries import dumps
from linkloom.queries.updates import merge_fetched_links, merge_fetched_titles
from linkloom.sources.tables import read_graph, read_table
from tests.odd_site import EDGES, FETCHES, LINK_LINES, PAGES, TABLES, at, write_site
from tests.support import (
    assert_matches_sql,
    edges_of,
    get_file_mtimes,
    collect_sorted_rows,
)


def test_every_line_is_loaded_or_quarantined(spark, odd_site, tmp_path):
    loaded_df = dumps.load_link_dump(spark, odd_site, str(tmp_path))
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert loaded_df.count() + len(quarantined_rows) == len(LINK_LINES)
    assert all(row.line == LINK_LINES[row.line_no // 10] for row in quarantined_rows)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "edges")), dumps.TO_EDGES_SQL, odd_site
    )


def test_cleaning_accounts_for_every_row(spark, odd_site, tmp_path):
    valid_rows = dumps.clean_link_graph(spark, odd_site, str(tmp_path)).collect()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    reason_counts = dict(quarantine_df.groupBy("reason").count().collect())
    assert reason_counts == {
        "no_target": 4,
        "self_link": 2,
        "untitled_source": 1,
        "untitled_target": 1,
    }
    assert sum(row.weight for row in valid_rows) + sum(reason_counts.values()) == len(
        EDGES
    )


def test_graph_export_round_trips(spark, odd_site, tmp_path):
    dumps.export_graph_dump(spark, odd_site, str(tmp_path))
    original_ids = dict(
        spark.read.parquet(str(tmp_path / "ids")).select("new_id", "page_id").collect()
    )
    pages = collect_sorted_rows(linkloom.read_titles(spark, str(tmp_path / "titles")))
    assert [(original_ids[page], title) for page, title in pages] == sorted(PAGES)
    edges_df = linkloom.to_edges(
        linkloom.read_adjacency(spark, str(tmp_path / "links")), False
    )
    expected_edges = sorted(edge for edge in EDGES if set(edge) <= dict(PAGES).keys())
    assert [
        (original_ids[src], original_ids[dst])
        for src, dst in collect_sorted_rows(edges_df)
    ] == expected_edges


def test_merge_is_idempotent(spark, odd_site, tmp_path):
    for merge in (merge_fetched_links, merge_fetched_titles):
        path = str(tmp_path / merge.__name__)
        rows = collect_sorted_rows(merge(spark, odd_site, path))
        mtimes = get_file_mtimes(path)
        assert collect_sorted_rows(merge(spark, odd_site, path)) == rows
        assert get_file_mtimes(path) == mtimes


def test_merges_new_fetches_into_existing_table(spark, odd_site, tmp_path):
    fetch = (999, 3, at(400), at(400), False, "Newer", [8])
    updated_site = write_site(tmp_path, {**TABLES, "page_fetches": [*FETCHES, fetch]})
    expected_rows = {
        merge_fetched_links: (3, 8),
        merge_fetched_titles: (3, "Newer", "renamed"),
    }
    for merge, row in expected_rows.items():
        path = str(tmp_path / merge.__name__)
        assert row not in collect_sorted_rows(merge(spark, odd_site, path))
        assert row in collect_sorted_rows(merge(spark, updated_site, path))


def test_paginates_backlinks_in_chunks_of_500(spark):
    edges_df = edges_of(
        spark, [(src, -size) for size in (500, 501, 1001) for src in range(size)] * 2
    )
    assert collect_sorted_rows(paginate_backlinks(edges_df)) == [
        (-1001, 1, list(range(500)), 1001),
        (-1001, 2, list(range(500, 1000)), 1001),
        (-1001, 3, [1000], 1001),
        (-501, 1, list(range(500)), 501),
        (-501, 2, [500], 501),
        (-500, 1, list(range(500)), 500),
    ]


def test_backfill_overwrites_only_requested_week_partition(spark, odd_site, tmp_path):
    table = updates.weekly_share_table(spark, str(tmp_path))
    inputs = (*read_graph(spark, odd_site), read_table(spark, odd_site, "page_fetches"))
    week = date(2025, 3, 10)

    def split_by_week():
        rows = collect_sorted_rows(table.read())
        return [row for row in rows if row[0] == week], [
            row for row in rows if row[0] != week
        ]

    updates.backfill_weeks(table, *inputs, "Ondrel_Bay")
    target_rows_before, other_rows_before = split_by_week()
    assert list(tmp_path.glob("*/week_start=2025-03-10"))

    updates.backfill_weeks(table, *inputs, "Twin", [week])
    target_rows_after, other_rows_after = split_by_week()
    assert (
        target_rows_after
        and target_rows_after != target_rows_before
        and other_rows_after == other_rows_before
    )

    updates.backfill_weeks(table, *inputs, "Nowhere", [week])
    assert split_by_week() == ([], other_rows_before)
