"""Search pages by title, using case-sensitive literal substring matching with no wildcards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.text import loose_form
from linkloom.plans.limits import get_shuffle_partitions
from linkloom.plans.lineage import materialize, count_rows
from linkloom.plans.skew import fits_broadcast, lookup_join

# Up to this many terms, testing every term against every title is cheaper than a join.
_MAX_DIRECT_MATCH_TERMS = 128
_NGRAM_BYTES = 6
_NGRAM_SAMPLE_FRACTION = 0.1


def root_set(pages: DataFrame, term: str) -> DataFrame:
    """Return the pages whose title contains ``term``. An empty term matches every page."""
    return pages.filter(F.col("title").contains(term))


def match_terms(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Join ``pages`` to ``terms`` where ``title`` contains ``term``.

    Scales to any number of terms without a cross join. Nulls never match.
    """
    pages = pages.filter("title IS NOT NULL")
    terms = materialize(terms.filter("term IS NOT NULL"))
    if count_rows(terms) <= _MAX_DIRECT_MATCH_TERMS and fits_broadcast(terms):
        term_array = F.lit(sorted({row.term for row in terms.collect()})).cast(
            "array<string>"
        )
        matched_terms = F.filter(term_array, lambda term: F.contains("title", term))
        matches = pages.withColumn("term", F.explode(matched_terms))
    else:
        matches = _match_by_rarest_ngram(
            pages, materialize(terms.select("term").distinct())
        )
    return lookup_join(matches, terms, "term")


def find_loose_only_matches(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Return pages that match a term only after normalizing case and spaces vs. underscores."""
    matches = match_terms(
        pages.select(
            "page_id", F.col("title").alias("exact"), loose_form("title").alias("title")
        ),
        terms.select(
            "term_id", F.col("term").alias("typed"), loose_form("term").alias("term")
        ),
    )
    loose_only = matches.filter(~F.contains("exact", "typed"))
    return loose_only.select("term_id", "page_id", F.col("exact").alias("title"))


def build_request_match_report(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the request count, match count and lowest matching page id per requested term."""
    request_counts = materialize(
        requests.filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    match_stats = (
        match_terms(pages, request_counts.select("term"))
        .groupBy("term")
        .agg(F.count("*").alias("matches"), F.min("page_id").alias("first_page_id"))
    )
    return request_counts.join(match_stats, "term", "left").fillna({"matches": 0})


def _match_by_rarest_ngram(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Run a substring search as an equi-join on byte n-grams.

    A title that contains a term also contains all of the term's n-grams. Each term uses the n-gram
    found in the fewest titles as its join key, and candidates are then verified with a full
    substring check.
    """
    width = F.least(F.octet_length("term"), F.lit(_NGRAM_BYTES))
    widths = [row[0] for row in terms.select(width).distinct().collect()]
    term_ngrams = _explode_ngrams(terms, "term", width)
    exploded_widths = F.explode(F.lit(widths).cast("array<int>"))

    # Any n-gram gives the same matches, so a sample of the titles is enough to pick a rare one.
    sampled_ngrams = _explode_ngrams(
        pages.select("title").sample(_NGRAM_SAMPLE_FRACTION, seed=0),
        "title",
        exploded_widths,
    )
    candidate_ngrams = term_ngrams.select("_gram").distinct()
    titles_per_ngram = (
        lookup_join(sampled_ngrams.select("_gram"), candidate_ngrams, "_gram")
        .groupBy("_gram")
        .count()
    )
    rarest_ngrams = (
        lookup_join(term_ngrams, titles_per_ngram, "_gram", "left")
        .fillna({"count": 0})
        .groupBy("term")
        .agg(F.min_by("_gram", "count").alias("_gram"))
    )
    # Extracting n-grams costs far more than shuffling titles, so repartition evenly across cores.
    repartitioned = pages.repartition(get_shuffle_partitions(pages.sparkSession))
    title_ngrams = _explode_ngrams(repartitioned, "title", exploded_widths)
    return (
        lookup_join(title_ngrams, rarest_ngrams, "_gram")
        .filter(F.contains("title", "term"))
        .drop("_gram")
    )


def _explode_ngrams(df: DataFrame, text_col: str, width: Column) -> DataFrame:
    """Explode ``text_col`` into one row per distinct hashed n-gram of ``width`` bytes."""
    ngrams_sql = (
        "transform(sequence(1, length(_bytes) - _width + 1),"
        " start -> xxhash64(substring(_bytes, start, _width)))"
    )
    return (
        df.select(
            "*", F.col(text_col).cast("binary").alias("_bytes"), width.alias("_width")
        )
        .filter("length(_bytes) >= _width")
        .select(
            *df.columns, F.explode(F.array_distinct(F.expr(ngrams_sql))).alias("_gram")
        )
    )
