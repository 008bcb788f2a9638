"""Tests for reading and writing text dumps, output directories and versioned tables."""

import gzip
import re

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from linkloom import read_adjacency, read_titles
from linkloom.sources import dumps
from linkloom.sources.versioned import VersionedTable
from tests.support import (
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    scanned_files,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

WELL_FORMED_LINES = {
    "1: 2 3 4": (1, [2, 3, 4]),
    "4:": (4, []),
    "4: ": (4, []),
    "4": (4, []),
    "1:2   3 ": (1, [2, 3]),
    "1: 2 2": (1, [2, 2]),
    "1: 2:9": (1, [2]),
    "1::2": (1, []),
    "+1: -2 007": (1, [-2, 7]),
    "1: 2147483648": (1, [2**31]),
    "1: " + "0" * 30 + "5": (1, [5]),
    "9:" + " 12" * 50_000: (9, [12] * 50_000),
}

# Synthetic malformed lines, mapped to the expected (token, reason).
MALFORMED_LINES = {
    "": ("", "no_source"),
    ":": ("", "no_source"),
    ": 2": ("", "no_source"),
    " 1: 2": (" 1", "bad_source"),
    "1 : x": ("1 ", "bad_source"),
    "1: 2\t3": ("2\t3", "bad_target"),
    "1:\t3": ("\t3", "bad_target"),
    "1: 2,3": ("2,3", "bad_target"),
    "1: 2 + x": ("+", "bad_target"),
    "1: ٣": ("٣", "bad_target"),
    "1: 9223372036854775808": ("9223372036854775808", "overflow"),
}


def test_link_files_are_parsed(spark, tmp_path):
    (tmp_path / "links").write_text("\n".join(WELL_FORMED_LINES))
    assert collect_sorted_rows(read_adjacency(spark, str(tmp_path))) == sorted(
        WELL_FORMED_LINES.values()
    )


def test_malformed_lines_report_first_error(spark):
    lines = make_df(
        spark,
        [(line,) for line in [*MALFORMED_LINES, *WELL_FORMED_LINES]],
        "line string",
    )
    errors = {
        row.line: (row.token, row.reason)
        for row in dumps.malformed_lines(lines).collect()
    }
    assert errors == MALFORMED_LINES


@pytest.mark.parametrize("column", ["src", "dsts"])
def test_malformed_line_raises_regardless_of_selected_column(spark, tmp_path, column):
    (tmp_path / "links").write_text("1: 2\n2: 3,4\n")
    with pytest.raises(PySparkException, match="Malformed link line: '2: 3,4'"):
        read_adjacency(spark, str(tmp_path)).select(column).collect()


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0199+-::  \t.", max_size=8), min_size=100, max_size=200))
def test_parse_link_lines_matches_reference_parser(spark, lines):
    expected = []
    for line in lines:
        source, targets, *_ = (line + ":").split(":")
        tokens = [source, *filter(None, targets.split(" "))]
        if all(re.fullmatch("[+-]?[0-9]+", token) for token in tokens):
            expected.append((int(source), [int(token) for token in tokens[1:]]))
    parsed_df = dumps.parse_link_lines(
        make_df(spark, [(line,) for line in lines], "line string")
    )
    assert collect_sorted_rows(parsed_df) == sorted(expected)


def test_title_ids_are_sequential_across_files_and_splits(spark, tmp_path):
    next_id = 1
    for name, count in (("a", 3_000), ("b", 20_000), ("c", 10)):
        (tmp_path / name).write_text(
            "".join(f"{n}\n" for n in range(next_id, next_id + count))
        )
        next_id += count
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "16384",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        titles = collect_sorted_rows(read_titles(spark, str(tmp_path)))
    assert titles == [(n, str(n)) for n in range(1, next_id)]


def test_read_titles_supports_path_lists_globs_and_compressed_files(spark, tmp_path):
    (tmp_path / "a").write_bytes(b" one \r\n\r\n")
    (tmp_path / "b").write_bytes(b"")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"three"))
    titles = read_titles(spark, f"{tmp_path}/{{a,b}},{tmp_path}/*.gz")
    assert collect_sorted_rows(titles) == [(1, " one "), (2, ""), (3, "three")]


def test_line_table_round_trips_across_multiple_part_files(spark, tmp_path):
    lines = spark.range(5_000, 0, -1).selectExpr(
        "if(id <= 4000, 'big', 'big.2') AS file_name",
        "id AS line_no",
        "string(id) AS line",
    )
    with settings(spark, NO_COALESCE_CONF):
        dumps.write_line_table(lines, str(tmp_path / "text"))
    assert len(list((tmp_path / "text" / "file_name=big").glob("part-*"))) > 1
    titles = read_titles(spark, str(tmp_path / "text"))
    assert collect_sorted_rows(titles) == [(n, str(n)) for n in range(1, 5_001)]


def test_titles_with_leading_bom_round_trip(spark, tmp_path):
    lines = [(f"file {n // 3}", n, f"\ufeff{n}") for n in range(1, 25)]
    with settings(spark, NO_COALESCE_CONF):
        dumps.write_line_table(
            make_df(spark, lines, "title_lines"), str(tmp_path / "text")
        )
    assert collect_sorted_rows(read_titles(spark, str(tmp_path / "text"))) == [
        line[1:] for line in lines
    ]


class TestVersionedTable:
    SCHEMA = "key long, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], compact_after=3
        )
        table.replace(
            0, make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], self.SCHEMA)
        )
        return table

    def test_starts_empty(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path / "new"), self.SCHEMA)
        assert table.latest_version() is None
        assert table.read().columns == ["key", "value"] and table.read().isEmpty()

    def test_merge_upserts_and_deletes_by_key(self, spark, table):
        changes = make_df(spark, [(1, "x"), (4, "y"), (4, "y")], self.SCHEMA)
        table.merge(1, changes, cleared=make_df(spark, [(1,), (2,), (9,)], "key long"))
        assert collect_sorted_rows(table.read()) == [
            (1, "x"),
            (3, "d"),
            (4, "y"),
            (4, "y"),
        ]
        assert len(collect_sorted_rows(table.read(0))) == 4
        lookup_keys = make_df(spark, [(1,), (2,), (3,)], "key long")
        assert collect_sorted_rows(table.read_matching(1, lookup_keys)) == [
            (1, "x"),
            (3, "d"),
        ]

    def test_read_matching_prunes_snapshot_buckets(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), self.SCHEMA, bucket_by="key")
        table.replace(0, make_df(spark, [(key, "a") for key in range(40)], self.SCHEMA))
        matched_df = table.read_matching(0, make_df(spark, [(3,)], "key long"))
        assert len(scanned_files(matched_df)) == 1 < len(matched_df.inputFiles())
        table.merge(1, make_df(spark, [(3, "b")], self.SCHEMA))
        assert collect_sorted_rows(
            table.read_matching(1, matched_df.select("key"))
        ) == [(3, "a"), (3, "b")]
        assert table.read_matching(1, make_df(spark, [], "key long")).isEmpty()
        assert table.read().count() == 41

    def test_writing_existing_version_is_noop(self, spark, table, tmp_path):
        mtimes_before = get_file_mtimes(tmp_path)
        table.merge(0, make_df(spark, [(1, "again")], self.SCHEMA))
        table.replace(0, make_df(spark, [], self.SCHEMA))
        assert get_file_mtimes(tmp_path) == mtimes_before

    def test_failed_write_is_ignored_and_can_be_retried(self, spark, table):
        failing_df = spark.range(2).selectExpr(
            "id AS key", "string(raise_error('stop')) AS value"
        )
        with pytest.raises(PySparkException):
            table.merge(1, failing_df)
        assert table.latest_version() == 0
        table.merge(1, make_df(spark, [(1, "x")], self.SCHEMA))
        assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "c"), (3, "d")]

    def test_changes_are_compacted_into_snapshot(self, spark, table):
        for version in (1, 2, 3):
            table.merge(
                version, make_df(spark, [(version % 2, str(version))], self.SCHEMA)
            )
        assert collect_sorted_rows(table.read()) == [
            (0, "2"),
            (1, "3"),
            (2, "c"),
            (3, "d"),
        ]
        assert all("3-snapshot" in path for path in table.read().inputFiles())
