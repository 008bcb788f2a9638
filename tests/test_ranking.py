"""Tests for the ranking job on graphs small enough to verify by hand."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

import linkloom
from linkloom.__main__ import main
from linkloom.queries import ranking, steps
from tests.support import (
    assert_matches_sql,
    collect_by_page,
    edges_of,
    make_df,
    make_ids_df,
    read_part_lines,
    make_pages_df,
    collect_sorted_rows,
)

TITLES = ["a", "b", "c", "d", "ab", "e", "f"]
LINKS = {1: [2, 3, 4], 2: [1, 3, 4], 3: [2], 4: [], 5: [5], 6: [7], 7: [6]}


def run_rank_pages(spark, links, titles, term, method="link_share"):
    edges = linkloom.to_edges(make_df(spark, links, "src long, dsts array<long>"))
    return linkloom.rank_pages(
        make_pages_df(spark, enumerate(titles, start=1)), edges, term, method
    )


def assert_ranking(result, expected):
    rows = result.collect()
    assert [row["rank"] for row in rows] == list(range(1, len(expected) + 1))
    assert [row.title for row in rows] == [title for title, _ in expected]
    scores = [score for _, score in expected]
    assert [row.score for row in rows] == pytest.approx(scores, nan_ok=True)


@pytest.fixture
def dump(tmp_path):
    lines = (f"{src}: {' '.join(map(str, dsts))}" for src, dsts in LINKS.items())
    (tmp_path / "links.txt").write_text("\n".join(lines))
    (tmp_path / "titles.txt").write_text("\n".join(TITLES))
    return str(tmp_path / "links.txt"), str(tmp_path / "titles.txt")


@pytest.mark.parametrize(
    "term, root, base, votes",
    [
        ("a", [1, 5], [1, 2, 3, 4, 5], {"a": 3, "b": 3, "c": 1, "ab": 1, "d": 0}),
        ("c", [3], [1, 2, 3], {"a": 2, "b": 2, "c": 1}),
        ("d", [4], [1, 2, 4], {"a": 2, "b": 2, "c": 1, "d": 0}),
        ("ab", [5], [5], {"ab": 1}),
        (
            "",
            [*LINKS],
            [*LINKS],
            {"a": 3, "b": 3, "c": 1, "ab": 1, "e": 1, "f": 1, "d": 0},
        ),
        ("A", [], [], {}),
    ],
)
def test_link_share(spark, term, root, base, votes):
    result = run_rank_pages(spark, LINKS.items(), TITLES, term)
    assert sorted(row.page_id for row in result.root.collect()) == root
    assert sorted(row.page_id for row in result.base.collect()) == base
    expected = [(title, count / sum(votes.values())) for title, count in votes.items()]
    assert_ranking(result.authorities, expected)
    assert_ranking(result.hubs, expected)


@pytest.mark.parametrize(
    "links, titles, expected",
    [
        pytest.param(
            [(1, [2, 3, 4]), (2, [1, 3, 4]), (3, [4]), (4, [])],
            "abcd",
            [("a", 3 / 7), ("b", 3 / 7), ("c", 1 / 7), ("d", 0)],
            id="dead end",
        ),
        pytest.param([(1, [])], "a", [("a", math.nan)], id="zero total"),
        pytest.param([(2, [3])], "abc", [], id="no votes"),
        pytest.param(
            [(1, [2, 2]), (1, [2]), (2, [1])],
            "ab",
            [("a", 0.75), ("b", 0.25)],
            id="repeats",
        ),
        pytest.param([(0, [1]), (1, [1])], "a", [("a", 0.5)], id="untitled id 0"),
        pytest.param(
            [(1, [2]), (2, [3]), (3, [])], "abc", [("a", 1)], id="links only outward"
        ),
        pytest.param(
            [(1, [2]), (2, [1])], "aa", [("a", 0.5), ("a", 0.5)], id="equal titles"
        ),
    ],
)
def test_link_share_edge_cases(spark, links, titles, expected):
    assert_ranking(run_rank_pages(spark, links, titles, "a").hubs, expected)


@hypothesis_settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 9), st.none() | st.integers(-2, 9)), min_size=8)
)
def test_ranking_steps_match_reference_on_random_graphs(spark, rows):
    edges = edges_of(spark, rows)
    root = make_ids_df(spark, [0, 1])
    links = sorted(row for row in rows if row[1] is not None)
    expected = {0, 1}.union(*(link for link in links if {0, 1} & set(link)))
    base = linkloom.base_set(edges, root)
    assert collect_sorted_rows(base) == [(page,) for page in sorted(expected)]

    votes = Counter(src for src, dst in links if dst in expected)
    shares = collect_by_page(linkloom.link_share_scores(edges, base), "hub")
    assert {page: share for page, share in shares.items() if share > 0} == {
        page: count / votes.total() for page, count in votes.items()
    }
    backlinks = collect_sorted_rows(linkloom.reverse_adjacency(edges))
    assert sorted((src, dst) for dst, srcs in backlinks for src in srcs) == links


def test_ranking_steps_match_hand_computed_results(spark):
    edges = edges_of(
        spark, [(src, dst) for src, dsts in LINKS.items() for dst in dsts or [None]]
    )
    ids = make_ids_df(spark, [1, 3, 4, 5])
    assert collect_sorted_rows(linkloom.out_neighbors(edges, ids)) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(linkloom.in_neighbors(edges, ids)) == [(1,), (2,), (5,)]
    votes = linkloom.sum_votes(
        linkloom.authority_votes(edges, linkloom.seed_scores(ids))
    )
    assert collect_sorted_rows(votes) == [(2, 2.0), (3, 1.0), (4, 1.0), (5, 1.0)]


def test_hits_scores_only_base_set(spark):
    result = run_rank_pages(spark, LINKS.items(), TITLES, "d", "hits")
    assert_ranking(result.authorities, [("d", 0.5), ("a", 0.25), ("b", 0.25)])
    assert_ranking(result.hubs, [("a", 0.5), ("b", 0.5), ("d", 0)])


def test_hits_rankings_include_titles_and_are_ordered_by_score(spark, small_site):
    rankings_df = ranking.rank_tables_hits(spark, small_site)
    for kind in ("authority", "hub"):
        kind_df = rankings_df.filter(rankings_df.kind == kind)
        expected_sql = f"""
            SELECT page_id, title, {kind} AS score
            FROM ({steps.HITS_SCORES_SQL}) JOIN page_titles USING (page_id)"""
        assert_matches_sql(kind_df.drop("kind", "rank"), expected_sql, small_site)
        rows = sorted(kind_df.collect(), key=lambda row: (-row.score, row.page_id))
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))


def test_job_writes_four_output_directories(spark, dump, tmp_path):
    main([*dump, "d", str(tmp_path)])
    assert read_part_lines(tmp_path / "RootSet") == ["(4,d)"]
    assert sorted(read_part_lines(tmp_path / "BaseSet")) == ["1", "2", "4"]
    for output_dir in ("AuthorityScores", "HubScores"):
        assert read_part_lines(tmp_path / output_dir) == [
            "(a,0.4)",
            "(b,0.4)",
            "(c,0.2)",
            "(d,0.0)",
        ]
