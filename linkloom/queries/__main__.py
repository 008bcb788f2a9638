"""Run one of the ready-made queries and store its rows as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from linkloom.queries.catalog import all_queries
from linkloom.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from the command line."""
    queries = all_queries()
    parser = argparse.ArgumentParser(
        prog="linkloom-query",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=list(queries), metavar="query", help="see the list below"
    )
    parser.add_argument(
        "tables", help="the folder that holds the site's Parquet tables"
    )
    parser.add_argument(
        "output", help="rows go to <output>/rows, other files to <output>/files"
    )
    parser.add_argument("--term", help="the search term, for queries about one search")
    args = parser.parse_args(argv)

    query = queries[args.query]
    query_params = inspect.signature(query).parameters
    options = {"out_path": f"{args.output}/files"} if "out_path" in query_params else {}
    if args.term is not None:
        if "term" not in query_params:
            parser.error(f"{args.query} takes no term")
        options["term"] = args.term
    result_df = query(
        get_or_create_session(f"linkloom {args.query}"), args.tables, **options
    )
    result_df.write.parquet(f"{args.output}/rows")


if __name__ == "__main__":
    main()
