"""Suggest corrections for misspelled search terms from other requested terms that match pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.search import build_request_match_report
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import first_per_group
from linkloom.plans.skew import join_many_to_many

# Up to this length, deletion variants are cheap to list and segments are too short to be selective.
_MAX_SHORT_TERM_LENGTH = 24


def suggest_term_corrections(
    requests: DataFrame, pages: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return ``(term, requests, suggestion, edits, matches)`` for each unmatched requested term.

    Candidates are the non-empty requested terms that match pages. The best is chosen by lowest edit
    distance in code points, then highest request count, then lexicographic order. The suggestion is
    null if no candidate is within ``max_edits``.
    """
    report = materialize(build_request_match_report(requests, pages))
    unmatched_terms = report.filter("matches = 0").select("term", "requests")
    suggestions = report.filter("matches > 0 AND term <> ''").selectExpr(
        "term AS suggestion", "requests AS support", "matches"
    )
    candidates = find_similar_terms(
        unmatched_terms.select("term"), suggestions, max_edits
    )
    best_matches = first_per_group(
        candidates, ["term"], ["edits", F.desc("support"), "suggestion"]
    )
    return unmatched_terms.join(best_matches, "term", "left").select(
        *unmatched_terms.columns, "suggestion", "edits", "matches"
    )


def find_similar_terms(
    terms: DataFrame, suggestions: DataFrame, max_edits: int
) -> DataFrame:
    """Join each ``term`` to every ``suggestion`` within ``max_edits``. May return duplicate pairs.

    Short terms use symmetric deletion: similar terms become equal after deleting at most
    ``max_edits`` characters from each. A long suggestion is split into ``max_edits + 1`` segments,
    one of which must appear unchanged in the term near its original position (G. Li et al.,
    "Pass-Join", 2011).
    """
    shifts = f"sequence(-{max_edits}, {max_edits})"
    probes = _segments("term", "(length(term) + growth)", "shift", max_edits)
    for name in ("shift", "growth"):
        probes = f"flatten(transform({shifts}, {name} -> {probes}))"
    term_keys = (
        f"concat(if(length(term) - {max_edits} <= {_MAX_SHORT_TERM_LENGTH}, {_deletion_hashes_sql('term', max_edits)},"
        f" array()), if(length(term) + {max_edits} > {_MAX_SHORT_TERM_LENGTH}, {probes}, array()))"
    )
    suggestion_keys = (
        f"if(length(suggestion) <= {_MAX_SHORT_TERM_LENGTH}, {_deletion_hashes_sql('suggestion', max_edits)},"
        f" {_segments('suggestion', 'length(suggestion)', '0', max_edits)})"
    )
    candidates = join_many_to_many(
        terms.withColumn("key", F.explode(F.expr(term_keys))),
        suggestions.withColumn("key", F.explode(F.expr(suggestion_keys))),
        "key",
    )
    edit_distance = F.levenshtein("term", "suggestion", max_edits)
    return (
        candidates.withColumn("edits", edit_distance).filter("edits >= 0").drop("key")
    )


def _deletion_hashes_sql(text_col: str, max_deletions: int) -> str:
    """Build SQL to hash each variant of ``text_col`` with up to ``max_deletions`` deletions."""
    variants = f"array({text_col})"
    deletions = "transform(sequence(0, length(v)), n -> concat(left(v, n), substring(v, n + 2)))"
    for _ in range(max_deletions):
        variants = f"array_distinct(flatten(transform({variants}, v -> {deletions})))"
    return f"transform({variants}, v -> xxhash64(v))"


def _segments(text_col: str, length: str, shift: str, max_edits: int) -> str:
    """Build SQL to hash the segments of ``text_col``, split as for a suggestion of ``length``."""
    start, end = (f"int({length} * {n} DIV {max_edits + 1})" for n in ("n", "(n + 1)"))
    segment = f"substring({text_col}, 1 + {start} + {shift}, {end} - {start})"
    return f"transform(sequence(0, {max_edits}), n -> xxhash64({length}, n, {segment}))"
