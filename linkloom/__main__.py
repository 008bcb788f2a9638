"""Rank the pages of a text dump for a search term."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from linkloom.jobs.ranking import run_job
from linkloom.operators.ranking import LINK_SHARE, METHODS
from linkloom.session import get_or_create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ranking job from the command line."""
    parser = argparse.ArgumentParser(prog="linkloom", description=__doc__)
    parser.add_argument(
        "links", help="link files with lines of the form 'src: dst dst ...'"
    )
    parser.add_argument("titles", help="title files; a page's id is its line number")
    parser.add_argument("term", help="the text to look for in titles")
    parser.add_argument("output", help="where to create the four result folders")
    parser.add_argument("method", nargs="?", default=LINK_SHARE, choices=list(METHODS))
    args = parser.parse_args(argv)
    run_job(
        get_or_create_session("linkloom"),
        args.links,
        args.titles,
        args.term,
        args.output,
        args.method,
    )


if __name__ == "__main__":
    main()
