"""Tests for streaming jobs under out-of-order data, duplicate delivery, crashes and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.queries import DEFAULT_TERM, streams
from linkloom.queries.catalog import get_reference_sql
from linkloom.sources.tables import read_table
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming import fetches, searches
from linkloom.streaming.intake import ingest_link_files
from linkloom.streaming.sources import stream_feed, stream_text_files
from tests import odd_site as odd
from tests.support import assert_matches_sql, collect_sorted_rows, scanned_files

FETCHES = "page_fetches"
REQUESTS = "search_requests"
PAGES = "page_titles"
EDGES = "page_links"
TERMS = "search_terms"

# Maps each query to (streaming job, input feed, *additional job arguments).
JOBS = {
    streams.stream_adjacency_upsert: (fetches.track_link_lists, FETCHES),
    streams.stream_backlink_counts: (fetches.track_backlink_counts, FETCHES, EDGES),
    streams.stream_link_share: (
        fetches.track_link_share,
        FETCHES,
        PAGES,
        EDGES,
        DEFAULT_TERM,
    ),
    streams.stream_new_links_daily: (fetches.track_new_links, FETCHES, EDGES),
    streams.stream_saved_search_alerts: (
        fetches.track_search_alerts,
        FETCHES,
        PAGES,
        TERMS,
    ),
    streams.stream_search_answers: (searches.answer_requests, REQUESTS, PAGES, EDGES),
    streams.stream_hourly_searches: (searches.track_hourly_searches, REQUESTS),
}


@pytest.mark.parametrize("query", JOBS)
def test_output_is_exactly_once_after_mid_batch_crash(
    spark, odd_site, tmp_path, monkeypatch, query
):
    job, feed, *arg_specs = JOBS[query]
    job_args = [
        read_table(spark, odd_site, spec) if spec in odd.TABLES else spec
        for spec in arg_specs
    ]
    rows = random.Random(7).sample(odd.TABLES[feed], len(odd.TABLES[feed]))
    third = len(rows) // 3
    (tmp_path / "landing").mkdir()
    odd.write_table(tmp_path / "landing" / "1.parquet", feed, rows[: 2 * third])
    odd.write_table(tmp_path / "landing" / "2.parquet", feed, rows[third:])

    def run_job():
        stream = stream_feed(spark, str(tmp_path / "landing"), feed, files_per_batch=1)
        return job(stream, *job_args, str(tmp_path / "job")).finish()

    original_write = VersionedTable._write

    def crash_after_first_write_of_second_batch(table, version, *args):
        original_write(table, version, *args)
        if version == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "_write", crash_after_first_write_of_second_batch)
        run_job()
    assert_matches_sql(run_job(), get_reference_sql(query), odd_site)


def test_link_files_are_ingested_once_across_restarts(spark, tmp_path):
    def run_job():
        lines = stream_text_files(spark, str(tmp_path / "landing"), files_per_batch=1)
        return collect_sorted_rows(
            ingest_link_files(lines, str(tmp_path / "job")).finish()
        )

    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a 1+.txt").write_text("1: 2 2\nbroken\n")
    assert run_job() == [("a 1+.txt", 1, 2)] * 2
    (tmp_path / "landing" / "b.txt").write_text("3:\n")
    assert run_job() == [("a 1+.txt", 1, 2)] * 2 + [("b.txt", 3, None)]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [
        ("a 1+.txt", "broken", "broken", "bad_source")
    ]


def test_rejected_requests_are_stored_with_reason(spark, odd_site, tmp_path):
    for _ in range(2):
        streams.stream_hourly_searches(spark, odd_site, str(tmp_path))
    rejected = VersionedTable(
        spark, str(tmp_path / "rejected"), "request_id long, reason string"
    )
    assert collect_sorted_rows(rejected.read()) == [(1, "no_term"), (3, "too_late")]


def test_replay_processes_records_added_since_last_run(spark, odd_site, tmp_path):
    early_fetches = [fetch for fetch in odd.FETCHES if fetch[3] < odd.at(25)]
    earlier_site = odd.write_site(tmp_path, {FETCHES: early_fetches})
    path = str(tmp_path / "job")
    streams.stream_adjacency_upsert(spark, earlier_site, path)
    result = streams.stream_adjacency_upsert(spark, odd_site, path)
    assert_matches_sql(result, streams.STREAM_ADJACENCY_UPSERT_SQL, odd_site)
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_single_page_batch_scans_only_matching_buckets(
    spark, odd_site, tmp_path, monkeypatch
):
    (tmp_path / "landing").mkdir()
    fetch = (1, 8, odd.at(0), odd.at(0), False, None, [9, 9])
    odd.write_table(tmp_path / "landing" / "1.parquet", FETCHES, [fetch])
    original_read = VersionedTable.read_matching
    scanned_dirs = []

    def spy_read_matching(table, *args):
        df = original_read(table, *args)
        scanned_dirs.append({file.rpartition("/")[0] for file in scanned_files(df)})
        return df

    monkeypatch.setattr(VersionedTable, "read_matching", spy_read_matching)
    stream = stream_feed(spark, str(tmp_path / "landing"), FETCHES, files_per_batch=1)
    edges = read_table(spark, odd_site, EDGES)
    path = tmp_path / "job"
    assert (9, 2, 1) in collect_sorted_rows(
        fetches.track_backlink_counts(stream, edges, str(path)).finish()
    )
    assert (
        list(map(len, scanned_dirs)) == [1, 1]
        and len(list(path.glob("links/*/_bucket=*"))) > 4
    )
