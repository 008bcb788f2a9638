"""Check queries against their reference SQL and, where available, a pure Python implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.queries.__main__ import main
from linkloom.queries.catalog import all_queries, get_reference_sql
from tests import plain_queries
from tests.support import (
    TIGHT_LIMITS,
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    settings,
)

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

# test_scores.py covers edge cases and salted plans for these queries with fewer iterations.
ITERATIVE_QUERIES = [name for name in QUERIES if "hits" in name or "pagerank" in name]
ITERATIVE_QUERIES += ["salsa_scores", "trust_propagation"]
NON_ITERATIVE_QUERIES = [name for name in QUERIES if name not in ITERATIVE_QUERIES]
EDGE_CASE_QUERIES = [
    name
    for name in QUERIES
    if name in NON_ITERATIVE_QUERIES or hasattr(plain_queries, name)
]


def run_cases_concurrently(request, spark, site):
    """Run a test class's selected cases concurrently, as one small query leaves most cores idle."""

    def run_and_validate(query):
        result = query(spark, site).toArrow()
        assert_matches_sql(result, get_reference_sql(query), site)
        return sort_rows(row.values() for row in result.to_pylist())

    cases = (item for item in request.session.items if item.cls is request.cls)
    names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_and_validate, QUERIES[name]) for name in names}


@pytest.fixture(scope="class")
def on_small_site(request, spark, small_site):
    return run_cases_concurrently(request, spark, small_site)


@pytest.fixture(scope="class")
def on_odd_site(request, spark, odd_site):
    with settings(spark, TIGHT_LIMITS):
        return run_cases_concurrently(request, spark, odd_site)


class TestNonIterativeQueries:
    @pytest.mark.parametrize("name", NON_ITERATIVE_QUERIES)
    def test_matches_reference_sql(self, on_small_site, name):
        on_small_site[name].result()


class TestIterativeQueries:
    @pytest.mark.parametrize("name", ITERATIVE_QUERIES)
    def test_matches_reference_sql(self, on_small_site, name):
        on_small_site[name].result()


class TestEdgeCasesWithLargeScalePlans:
    @pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
    def test_matches_reference_sql_and_python(self, on_odd_site, name):
        rows = on_odd_site[name].result()
        if reference_impl := getattr(plain_queries, name, None):
            assert rows == [
                tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
                for row in sort_rows(reference_impl())
            ]


def test_cli_writes_rows_and_files(spark, odd_site, tmp_path):
    main(["root_set", odd_site, str(tmp_path), "--term", "Portal"])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "rows"))) == [
        (17, "Portal")
    ]
    assert (tmp_path / "files" / "RootSet" / "_SUCCESS").exists()


def test_cli_rejects_unused_term_argument(odd_site, tmp_path):
    with pytest.raises(SystemExit):
        main(["pagerank", odd_site, str(tmp_path), "--term", "Portal"])
