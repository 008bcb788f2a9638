"""Reference implementations of the graph algorithms, for graphs that fit in memory."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def page_ids(edges):
    return sorted({page for edge in edges for page in edge if page is not None})


def simple_edges(edges):
    return {(src, dst) for src, dst in edges if dst is not None and src != dst}


def targets_by_source(links):
    targets = defaultdict(set)
    for src, dst in links:
        targets[src].add(dst)
    return targets


def sources_by_target(links):
    return targets_by_source((dst, src) for src, dst in links)


def neighbors_by_page(links):
    return targets_by_source([*links, *((dst, src) for src, dst in links)])


def bfs_distances(adjacency, start):
    """Return the shortest-path distance from ``start`` to each reachable page, in BFS order."""
    distances, queue = {start: 0}, [start]
    for page in queue:
        for target in adjacency.get(page, ()):
            if target not in distances:
                distances[target] = distances[page] + 1
                queue.append(target)
    return distances


def strong_component(links, page):
    return (
        bfs_distances(targets_by_source(links), page).keys()
        & bfs_distances(sources_by_target(links), page).keys()
    )


def core_numbers(links):
    remaining = dict(neighbors_by_page(links))
    cores = {}
    k = 0
    while remaining:
        page = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[page] = k = max(k, len(remaining[page]))
        for neighbor in remaining.pop(page):
            remaining[neighbor].remove(page)
    return cores


def bipartite_cores(links, min_size=3):
    """Return the maximal ``(hubs, authorities)`` bicliques with at least ``min_size`` pages per side."""
    targets = targets_by_source(links)
    sources = sources_by_target(links)
    cores = set()
    shared_targets = {
        frozenset(a & b)
        for a, b in combinations(targets.values(), 2)
        if len(a & b) >= min_size
    }
    for pages in {
        pages
        for target_set in shared_targets
        for pages in combinations(sorted(target_set), min_size)
    }:
        if (
            len(hubs := set.intersection(*(sources[page] for page in pages)))
            >= min_size
        ):
            cores.add(
                (frozenset(hubs), frozenset(set.intersection(*map(targets.get, hubs))))
            )
    return cores


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def betweenness(links):
    targets = targets_by_source(links)
    ids = page_ids(links)
    totals = Counter()
    for start in ids:
        distances = bfs_distances(targets, start)
        dag_edges = [
            (a, b)
            for a in distances
            for b in targets.get(a, ())
            if distances[b] == distances[a] + 1
        ]
        path_counts = Counter({start: 1})
        dependency = Counter()
        for a, b in dag_edges:
            path_counts[b] += path_counts[a]
        for a, b in reversed(dag_edges):
            dependency[a] += path_counts[a] / path_counts[b] * (1 + dependency[b])
        del dependency[start]
        totals.update(dependency)
    return {page: totals[page] / (len(ids) * (len(ids) - 1)) for page in ids}


def adjacency_matrix(edges, ids):
    """Return link counts between ``ids`` as a matrix with sources as rows and targets as columns."""
    index_by_page = {page: i for i, page in enumerate(ids)}
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        if src in index_by_page and dst in index_by_page:
            matrix[index_by_page[src], index_by_page[dst]] += 1
    return matrix


def hits(matrix, iterations, hubs=None):
    hubs = np.ones(len(matrix)) if hubs is None else hubs
    for _ in range(iterations):
        authorities = matrix.T @ hubs
        authorities /= authorities.sum() or 1
        hubs = matrix @ authorities
        hubs /= hubs.sum() or 1
    return authorities, hubs


def modularity(links, community):
    volumes = Counter(community[page] for link in links for page in link)
    internal_fraction = sum(
        community[src] == community[dst] for src, dst in links
    ) / len(links)
    return internal_fraction - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )


def pairwise_auc(positive_scores, negative_scores):
    """Return the fraction of pairs where the positive outscores the negative; ties count as 0.5."""
    negative_scores = np.sort(negative_scores)
    doubled_wins = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_wins.mean() / 2 / len(negative_scores)
