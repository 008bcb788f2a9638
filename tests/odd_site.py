"""A small synthetic site covering every edge case that the table schemas allow."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS

LOWEST, HIGHEST = -(2**63), 2**63 - 1
PORTAL_ID = 17
_FILLER_PAGE_IDS = range(100, 130)
_SUNDAY_NIGHT = datetime(2025, 3, 9, 23, tzinfo=timezone.utc)


def at(hours: float, microseconds: int = 0) -> datetime:
    """Return a timestamp offset from Sunday 23:00 UTC, one hour before a week boundary."""
    return _SUNDAY_NIGHT + timedelta(hours=hours, microseconds=microseconds)


PAGES = [
    (LOWEST, "Ondrel_Bay_(lowest)"),
    (-5, "xOndrel_BayOndrel_Bay"),
    (0, "Ondrel_Bay, (zero)"),
    (1, ""),
    (2, ""),
    (3, "Ondrel Bay"),
    (4, "ondrel_bay"),
    (5, "OndrelxBay"),
    (6, ' "Twin"\t\\ 100% '),
    (7, ' "Twin"\t\\ 100% '),
    (8, "Véskor_\U0001f600"),
    (9, "Véskor _É"),
    (10, "Ondrel_Bay_alone"),
    (11, "Ondrel_Bay_empty_list"),
    (PORTAL_ID, "Portal"),
    (HIGHEST, "Highest"),
    *((page, "Copy" if page % 2 else f"Page_{page}") for page in _FILLER_PAGE_IDS),
]

EDGES = [
    *[
        (0, 1),
        (0, 1),
        (0, 0),
        (1, 0),
        (0, None),
        (0, 100),
        (0, 101),
        (0, 102),
        (0, PORTAL_ID),
    ],
    *[
        (-5, 100),
        (-5, 101),
        (-5, 102),
        (-5, 2**40),
        (2**41, -5),
        (LOWEST, HIGHEST),
        (HIGHEST, 1),
    ],
    *[
        (11, None),
        (11, None),
        (12, None),
        (3, 3),
        (6, 7),
        (7, 6),
        (7, 6),
        (8, 9),
        (PORTAL_ID, 0),
    ],
    *[(4, PORTAL_ID)] * 20,
    *((page, PORTAL_ID) for page in _FILLER_PAGE_IDS),
    *((5, page) for page in _FILLER_PAGE_IDS),
    *((2, page) for page in _FILLER_PAGE_IDS[:26]),
    *(
        (page, target)
        for page in _FILLER_PAGE_IDS[:10]
        for target in _FILLER_PAGE_IDS[20 : 24 + page % 3]
    ),
]

FETCHES = [
    (1, 0, at(0), at(90), False, "Ondrel_Bay_old", [1, 2, 2, None]),
    (2, 0, at(1), at(1), False, None, [2, 0]),
    (2, 0, at(1), at(1), False, None, [2, 0]),
    (3, 0, at(1), at(2), False, "Ondrel_Bay_new", [1, 5]),
    (4, 0, at(200), at(200), False, None, None),
    (5, 1, at(1, -1), at(3), True, None, []),
    (6, 1, at(-30), at(100), False, "Ondrel_Bay_too_late", [9]),
    (7, 2, at(2), at(4), True, "Ondrel_Bay_while_gone", [8]),
    (8, 2, at(3), at(5), False, "", [None]),
    (9, 500, at(30), at(30), False, "New_Ondrel_Bay", [PORTAL_ID, 8]),
    (10, 500, at(2), at(300), False, "New_Ondrel_Bay_early", [8]),
    (11, 501, at(2), at(6), True, None, None),
    (12, 4, at(5), at(7), False, "ondrel_bay", []),
    *(
        (20 + n, PORTAL_ID, at(n), at(40 - n), False, "Portal", [0, 6 + n % 2])
        for n in range(20)
    ),
]

TERMS = [
    "Ondrel_Bay",
    "Ondrel_Bay",
    "",
    "Portal",
    "100%",
    "_",
    " Ondrel_Bay ",
    "Véskor",
]
TERMS += ["Nowhere", "alone", "empty_list", "(", "."]
TERMS += [f"Page_{page}" for page in _FILLER_PAGE_IDS[:23]]

REQUESTS = [
    (1, None, at(0), at(0)),
    (2, "", at(0), at(6)),
    (3, "late", at(0), at(6, 1)),
    (4, "\U0001f600", at(1, -1), at(1)),
    (5, "～", at(50), at(50)),
    (6, "\U0001f600", at(50), at(49)),
    (6, "\U0001f600", at(50), at(49)),
    *((10 + n, "Ondrel_Bay", at(n / 4), at(n / 2)) for n in range(20)),
    *((100 + n, f"age_{n}", at(2), at(2)) for n in range(450)),
    *((1000 + n, term, at(3), at(3)) for n, term in enumerate(TERMS)),
]

LINK_LINES = [
    "1: 2 3 3 1",
    "2:1  4 ",
    "+3: -2 007 0",
    "4",
    "4:",
    "5::1",
    "6: 1:x",
    "0: 1",
    "1: 2",
]
LINK_LINES += [
    f"{LOWEST}: {HIGHEST} 1",
    "",
    "",
    "# note",
    ": 1",
    " 1: 2",
    "1: 2\t3",
    "1: 2,3",
]
LINK_LINES += [
    "1: 2.0",
    "1: ٣",
    "1: - 2",
    "1: 2-3",
    f"1: {HIGHEST + 1} x",
    f"{LOWEST - 1}:",
]

_TITLE_FILES = {
    "a": ["Ondrel_Bay, (first)", "", " padded "],
    "a.b": ["Twin", "Twin", "Ondrel_Bay \U0001f600"],
    "B": ["Sorts_first", "Ondrel_Bay"],
    "a=1 %+#": ['"quoted"\t\\', ""],
}

TABLES = {
    "page_titles": PAGES,
    "page_links": EDGES,
    "link_lines": [
        (f"links {n % 3}+%#", 10 * n, line) for n, line in enumerate(LINK_LINES)
    ],
    "title_lines": [
        (file_name, 7 * n - 7, line)
        for file_name, lines in _TITLE_FILES.items()
        for n, line in reversed(list(enumerate(lines)))
    ],
    "page_fetches": FETCHES,
    "search_terms": list(enumerate(TERMS, start=-1)),
    "search_requests": REQUESTS,
    "relevance_grades": [
        *[
            (0, 0, 3),
            (0, 0, 2),
            (0, 0, 2),
            (0, 1, None),
            (0, 2, 7),
            (0, 999, 1),
            (2, 5, 0),
        ],
        *[(7, 1, 2), (99, 1, 3), (3, 6, -1)],
        *((1, page, page % 4) for page in _FILLER_PAGE_IDS),
    ],
    "page_labels": [
        *[(0, "sea", False), (1, "sea", False), (1, "land", True), (2, None, None)],
        *[(6, "land", True), (6, None, None), (999, "air", False), (101, "sea", False)],
    ],
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<long>": pa.list_(pa.int64()),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_site(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all site tables and return the site path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
