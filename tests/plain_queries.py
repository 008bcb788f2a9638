"""Python reference implementations of the queries over ``odd_site``, independent of their SQL."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np

from linkloom.queries import DEFAULT_TERM
from tests import brute_force
from tests.odd_site import EDGES, FETCHES, HIGHEST, LOWEST, PAGES, REQUESTS, TABLES

TITLES = dict(PAGES)
LINKS = [(src, dst) for src, dst in EDGES if dst is not None]
SIMPLE = brute_force.simple_edges(EDGES)
IDS = sorted({*brute_force.page_ids(EDGES), *TITLES})
TERMS = dict(TABLES["search_terms"])
ASKED = {request[0]: request for request in REQUESTS}.values()
IN_LINKS = Counter(dst for _, dst in LINKS)
OUT_LINKS = Counter(src for src, _ in LINKS)

# Adjacency lists parsed by hand from the ten well-formed lines in odd_site.LINK_LINES.
NEW_LISTS = [
    (1, [2, 3, 3, 1]),
    (2, [1, 4]),
    (3, [-2, 7, 0]),
    (4, []),
    (4, []),
    (5, []),
    (6, [1]),
]
NEW_LISTS += [(0, [1]), (1, [2]), (LOWEST, [HIGHEST, 1])]
NEW_LINKS = [(src, dst) for src, dsts in NEW_LISTS for dst in dsts]
NEW_TITLES = {
    n: line[2] for n, line in enumerate(sorted(TABLES["title_lines"]), start=1)
}


def _roots(term=DEFAULT_TERM, titles=TITLES):
    return {page for page, title in titles.items() if term in title}


def _base_set(roots, links=LINKS):
    return roots.union(*(link for link in links if roots.intersection(link)))


def _votes(roots, links=LINKS):
    base_set = _base_set(roots, links)
    return Counter(src for src, dst in links if dst in base_set)


def _rank_by_count(counts, limit=None):
    """Return ``(rank, key, count)`` tuples ordered by descending count, breaking ties by key."""
    keys = sorted(counts, key=lambda key: (-counts[key], key))[:limit]
    return [(rank, key, counts[key]) for rank, key in enumerate(keys, start=1)]


def _hits_by_page(links, ids, iterations=25, initial_hubs=None):
    scores = brute_force.hits(
        brute_force.adjacency_matrix(links, ids), iterations, initial_hubs
    )
    return dict(zip(ids, zip(*scores)))


def _fetch_history(field, before=None):
    """Yield ``(page, fetch_id, fetched_at, value)`` in fetch order; value is None for removals."""
    fetches = sorted(
        {row[0]: row for row in FETCHES}.values(), key=lambda row: (row[2], row[0])
    )
    for fetch_id, page, fetched_at, _, removed, title, dsts in fetches:
        value = (
            title
            if field == "title"
            else dsts and [dst for dst in dsts if dst is not None]
        )
        if (removed or value is not None) and (
            before is None or fetched_at.date() < before
        ):
            yield page, fetch_id, fetched_at, None if removed else value


def _latest_by_page(field, before=None):
    return {page: value for page, _, _, value in _fetch_history(field, before)}


def _fetched_links(before=None):
    latest_dsts = _latest_by_page("dsts", before)
    unchanged = [(src, dst) for src, dst in LINKS if src not in latest_dsts]
    return unchanged + [
        (src, dst) for src, dsts in latest_dsts.items() for dst in dsts or []
    ]


def _fetched_titles():
    return {
        page: title
        for page, title in (TITLES | _latest_by_page("title")).items()
        if title is not None
    }


def out_neighbors():
    return {(dst,) for src, dst in LINKS if src in _roots()}


def in_neighbors():
    return {(src,) for src, dst in LINKS if dst in _roots()}


def authority_votes():
    base_set = _base_set(_roots())
    votes = Counter(dst for src, dst in LINKS if src in base_set)
    return [(page, n, n / votes.total(), page in base_set) for page, n in votes.items()]


def base_subgraph():
    internal_links = Counter(
        link for link in LINKS if _base_set(_roots()).issuperset(link)
    )
    return [(*link, n, *map(TITLES.get, link)) for link, n in internal_links.items()]


def ranking_drift():
    def get_score_and_rank(votes, page):
        rank = 1 + sum(count > votes[page] for count in votes.values())
        return (votes[page] / votes.total(), rank) if page in votes else (None, None)

    old_votes = _votes(_roots())
    new_votes = _votes(_roots(titles=NEW_TITLES), NEW_LINKS)
    for page in old_votes | new_votes:
        scores, ranks = zip(
            get_score_and_rank(old_votes, page), get_score_and_rank(new_votes, page)
        )
        yield page, *scores, *ranks


def link_share_vs_hits():
    votes = _votes(_roots())
    scores = _hits_by_page(LINKS, sorted(_base_set(_roots())))
    shares = np.array([votes[page] / votes.total() for page in IDS])
    vectors = np.array([scores.get(page, (0, 0)) for page in IDS]).T
    for score_type, vector in zip(("authority", "hub"), vectors):
        cosine = shares @ vector / np.linalg.norm(shares) / np.linalg.norm(vector)
        yield score_type, np.minimum(shares, vector).sum(), cosine


def dump_integrity_report():
    return {
        "titles": 10,
        "blank_titles": 2,
        "repeated_titles": 1,
        "link_lines": 23,
        "malformed_lines": 13,
        "links": 14,
        "self_links": 1,
        "repeated_links": 2,
        "split_sources": 2,
        "untitled_sources": 2,
        "untitled_targets": 3,
        "pages_without_line": 4,
    }.items()


def crawl_link_diff():
    old, new = Counter(LINKS), Counter(NEW_LINKS)
    for link in (old - new) + (new - old):
        change_type = (
            "added" if link not in old else "recounted" if link in new else "removed"
        )
        yield *link, old[link], new[link], change_type


def link_history():
    for src in _latest_by_page("dsts"):
        page_fetches = [
            fetch[1:] for fetch in _fetch_history("dsts") if fetch[0] == src
        ]
        for dst in {dst for _, _, dsts in page_fetches for dst in dsts or []}:
            presence_groups = groupby(
                page_fetches, lambda fetch: dst in (fetch[2] or [])
            )
            runs = [(is_present, next(run)) for is_present, run in presence_groups]
            end_times = [first_fetch[1] for _, first_fetch in runs[1:]] + [None]
            yield from (
                (src, dst, *run[:2], end)
                for (is_present, run), end in zip(runs, end_times)
                if is_present
            )


def merge_fetched_links():
    latest_dsts = _latest_by_page("dsts")
    fetched = (
        (src, dsts or [None]) for src, dsts in latest_dsts.items() if dsts is not None
    )
    unchanged = [edge for edge in EDGES if edge[0] not in latest_dsts]
    return unchanged + [(src, dst) for src, dsts in fetched for dst in dsts]


def merge_fetched_titles():
    for page, title in _fetched_titles().items():
        change_type = "renamed" if page in TITLES else "added"
        yield page, title, "kept" if TITLES.get(page) == title else change_type


def link_share_by_week():
    for week_start in {row[2].date() - timedelta(row[2].weekday()) for row in FETCHES}:
        votes = _votes(_roots(), _fetched_links(before=week_start + timedelta(7)))
        yield from (
            (week_start, page, n, n / votes.total()) for page, n in votes.items()
        )


def saved_search_top_pages():
    for term_id, term in TERMS.items():
        votes = _votes(_roots(term))
        for rank, page, n in _rank_by_count(
            {page: votes[page] for page in votes if page in TITLES}, 20
        ):
            yield term_id, rank, page, TITLES[page], n, n / votes.total()


def saved_search_profile():
    for term_id, term in TERMS.items():
        base_set = _base_set(_roots(term))
        counts = Counter((src in base_set, dst in base_set) for src, dst in LINKS)
        internal = counts[True, True]
        inbound = counts[False, True]
        outbound = counts[True, False]
        inbound_share = inbound / (internal + inbound) if internal + inbound else None
        yield term_id, len(_roots(term)), len(
            base_set
        ), internal, inbound, outbound, inbound_share


def saved_search_overlap():
    for a, b in combinations(sorted(TERMS), 2):
        roots = _roots(TERMS[a]), _roots(TERMS[b])
        base_set_a, base_set_b = map(_base_set, roots)
        if overlap := len(base_set_a & base_set_b):
            yield a, b, len(roots[0] & roots[1]), overlap, overlap / len(
                base_set_a | base_set_b
            )


def approx_link_share_cutoffs():
    for term_id, term in TERMS.items():
        votes = sorted(_votes(_roots(term)).values())
        for percentile in (50, 90, 95, 99) if votes else ():
            cutoff = votes[math.ceil(percentile * len(votes) / 100) - 1]
            yield term_id, percentile, cutoff / sum(votes), len(votes)


def ranking_quality():
    valid_grades = [
        row
        for row in TABLES["relevance_grades"]
        if row[2] in range(4) and row[0] in TERMS
    ]
    for term_id, rows in groupby(sorted(valid_grades), lambda row: row[0]):
        by_page = groupby(rows, lambda row: row[1])
        gains = {
            page: np.mean([row[2] for row in page_grades])
            for page, page_grades in by_page
        }
        base_set = _base_set(_roots(TERMS[term_id]))
        ideal_dcg = sum(
            gain / math.log2(rank + 1) for rank, _, gain in _rank_by_count(gains, 10)
        )
        for method, endpoint in (("hub_votes", 0), ("authority_votes", 1)):
            votes = Counter(
                link[endpoint] for link in LINKS if link[1 - endpoint] in base_set
            )
            ranked = _rank_by_count({page: votes[page] for page in gains}, 10)
            dcg = sum(gains[page] / math.log2(rank + 1) for rank, page, _ in ranked)
            yield term_id, method, len(gains), dcg / ideal_dcg if ideal_dcg else None


def loose_title_search():
    def normalize(text):
        return text.encode().lower().decode().replace("_", " ").strip(" ")

    for term_id, term in TERMS.items():
        unmatched = ((page, title) for page, title in PAGES if term not in title)
        yield from (
            (term_id, page, title)
            for page, title in unmatched
            if normalize(term) in normalize(title)
        )


def requested_term_matches():
    for term, n in Counter(row[1] for row in ASKED if row[1] is not None).items():
        yield term, n, len(_roots(term)), min(_roots(term), default=None)


def backlink_listing():
    return [
        (dst, 1, sorted(srcs), len(srcs))
        for dst, srcs in brute_force.sources_by_target(SIMPLE).items()
    ]


def page_degrees():
    targets = brute_force.targets_by_source(LINKS)
    sources = brute_force.sources_by_target(LINKS)
    for page in IDS:
        counts = OUT_LINKS[page], IN_LINKS[page], len(targets[page]), len(sources[page])
        yield page, TITLES.get(page), *counts, LINKS.count((page, page))


def degree_distribution():
    for direction, counts in (("in", IN_LINKS), ("out", OUT_LINKS)):
        degrees = [counts[page] for page in IDS]
        for degree, num_pages in Counter(degrees).items():
            tail_degrees = [d for d in degrees if d >= degree]
            yield direction, degree, num_pages, len(tail_degrees), sum(
                tail_degrees
            ) / len(LINKS)


def orphan_and_dead_end_pages():
    for page, title in PAGES:
        dsts = {dst for src, dst in EDGES if src == page}
        states = {
            "links": dsts - {page, None},
            "self_only": page in dsts,
            "empty_list": dsts,
        }
        state = next(
            (name for name, condition in states.items() if condition), "no_rows"
        )
        is_orphan = all(dst != page for _, dst in SIMPLE)
        if is_orphan or state != "links":
            yield page, title, is_orphan, state


def untitled_link_targets():
    sources = brute_force.sources_by_target(LINKS)
    for rank, dst, n in _rank_by_count(
        {dst: len(sources[dst]) for dst in sources if dst not in TITLES}
    ):
        yield dst, IN_LINKS[dst], n, min(sources[dst]), rank


def ambiguous_titles():
    for page, title in PAGES:
        in_degrees = {
            candidate: IN_LINKS[candidate]
            for candidate in TITLES
            if TITLES[candidate] == title
        }
        if title and len(in_degrees) > 1:
            yield page, title, len(in_degrees), IN_LINKS[page], _rank_by_count(
                in_degrees
            )[0][1]


def mutual_links():
    counts = Counter(LINKS)
    return [
        (a, b, n, counts[b, a])
        for (a, b), n in counts.items()
        if a < b and counts[b, a]
    ]


def heavy_link_targets():
    return [
        (dst, n, len(LINKS)) for dst, n in IN_LINKS.items() if 1000 * n >= len(LINKS)
    ]


def link_suggestions():
    targets = brute_force.targets_by_source(SIMPLE)
    for root in _roots():
        path_counts = Counter(
            dst for via in targets[root] for dst in targets[via] - targets[root]
        )
        candidates = {
            dst: n
            for dst, n in path_counts.items()
            if n >= 2 and dst != root and dst in TITLES
        }
        yield from ((root, *row) for row in _rank_by_count(candidates, 10))


def mirror_pages():
    targets = {
        src: dsts
        for src, dsts in brute_force.targets_by_source(LINKS).items()
        if len(dsts) >= 5
    }
    for a, b in combinations(sorted(targets), 2):
        overlap = len(targets[a] & targets[b])
        union_size = len(targets[a] | targets[b])
        if 5 * overlap >= 4 * union_size:
            yield a, b, overlap, overlap / union_size


def triangle_counts():
    adjacency = brute_force.neighbors_by_page(SIMPLE)
    for page, neighbors in adjacency.items():
        is_triangle = [b in adjacency[a] for a, b in combinations(neighbors, 2)]
        yield page, len(neighbors), sum(is_triangle), np.mean(is_triangle or [0])


def hits_refresh_after_fetches():
    old_scores = _hits_by_page(LINKS, IDS)
    links = _fetched_links()
    ids = brute_force.page_ids(links)
    new_scores = _hits_by_page(
        links, ids, 5, np.array([old_scores.get(page, (0, 0))[1] for page in ids])
    )
    return [(page, *old_scores.get(page, (0, 0)), *new_scores[page]) for page in ids]


def hits_without_navigation():
    sources = brute_force.sources_by_target(SIMPLE)
    num_sources = len(brute_force.targets_by_source(SIMPLE))
    links = [(src, dst) for src, dst in SIMPLE if 20 * len(sources[dst]) <= num_sources]
    return [
        (page, *scores)
        for page, scores in _hits_by_page(
            links, sorted(_base_set(_roots(), links))
        ).items()
    ]


def stream_adjacency_upsert():
    latest_fetches = {fetch[0]: fetch for fetch in _fetch_history("dsts")}
    return [fetch for fetch in latest_fetches.values() if fetch[3] is not None]


def stream_backlink_counts():
    links = _fetched_links()
    sources = brute_force.sources_by_target(links)
    return [
        (dst, n, len(sources[dst]))
        for dst, n in Counter(dst for _, dst in links).items()
    ]


def stream_link_share():
    titles = _fetched_titles()
    votes = _votes(_roots(titles=titles), _fetched_links())
    return [
        (page, titles[page], n, n / votes.total())
        for page, n in votes.items()
        if page in titles
    ]


def stream_new_links_daily():
    first_seen = {}
    for _, src, fetched_at, *_, dsts in sorted(FETCHES, key=lambda row: row[2]):
        for dst in set(dsts or []) - {src, None}:
            first_seen.setdefault((src, dst), fetched_at.date())
    daily_counts = Counter(
        (day, link[1]) for link, day in first_seen.items() if link not in LINKS
    )
    return [(*key, n) for key, n in daily_counts.items()]


def stream_saved_search_alerts():
    alerts = {}
    for fetch_id, page, fetched_at, _, _, title, _ in sorted(
        FETCHES, key=lambda r: (r[2], r[0])
    ):
        for term_id, term in TERMS.items():
            if title is not None and term in title and page not in _roots(term):
                alerts.setdefault((term_id, page), (fetch_id, fetched_at, title))
    return [(*key, *alert) for key, alert in alerts.items()]


def stream_search_answers():
    for request_id, term, *_ in ASKED:
        matches = (
            []
            if term is None
            else _rank_by_count({page: IN_LINKS[page] for page in _roots(term)})
        )
        status = "invalid" if term is None else "found" if matches else "not_found"
        yield request_id, status, len(matches), matches[0][1] if matches else None


def stream_hourly_searches():
    on_time_requests = [
        (requested_at.replace(minute=0, second=0, microsecond=0), term)
        for _, term, requested_at, received_at in ASKED
        if term is not None and received_at - requested_at <= timedelta(hours=6)
    ]
    for hour, rows in groupby(sorted(on_time_requests), lambda row: row[0]):
        term_counts = Counter(term for _, term in rows)
        yield hour, term_counts.total(), len(term_counts), *_rank_by_count(term_counts)[
            0
        ][1:]
