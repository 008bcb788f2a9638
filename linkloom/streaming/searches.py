"""Streaming jobs that maintain tables from the search request feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.calendar import truncate_to_utc_hour
from linkloom.operators.graph import in_link_counts
from linkloom.operators.search import match_terms
from linkloom.plans.lineage import materialize
from linkloom.plans.skew import lookup_join
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.counters import apply_count_deltas
from linkloom.streaming.runner import RunningJob, for_each_batch


def answer_requests(
    requests: DataFrame,
    pages: DataFrame,
    edges: DataFrame,
    path: str,
    interval: str | None = None,
) -> RunningJob:
    """Answer each request once with its match count and the match with the most inbound links.

    Results are cached per term, so each batch searches the titles only for new terms.
    """
    spark = requests.sparkSession
    result_schema = "matches long, best_page_id long"
    term_cache = VersionedTable(spark, f"{path}/terms", f"term string, {result_schema}")
    schema = f"request_id long, status string, {result_schema}"
    answers = VersionedTable(spark, f"{path}/answers", schema, compact_after=None)
    pages_with_counts = materialize(
        pages.join(in_link_counts(edges), "page_id", "left").fillna(0)
    )
    most_linked = F.min_by("page_id", F.struct(-F.col("in_links"), "page_id")).alias(
        "best_page_id"
    )
    status = (
        F.when(F.col("term").isNull(), "invalid")
        .when(F.col("matches") == 0, "not_found")
        .otherwise("found")
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_terms = batch.select("term").filter("term IS NOT NULL").distinct()
        new_terms = materialize(
            batch_terms.join(term_cache.read(version - 1), "term", "anti")
        )
        matches_by_term = match_terms(pages_with_counts, new_terms).groupBy("term")
        summary = matches_by_term.agg(F.count("*").alias("matches"), most_linked)
        term_cache.merge(version, new_terms.join(summary, "term", "left"))

        term_results = term_cache.read(version).join(batch_terms, "term", "semi")
        batch_answers = lookup_join(batch, term_results, "term", "left").fillna(
            {"matches": 0}
        )
        columns = ("request_id", status.alias("status"), "matches", "best_page_id")
        answers.merge(version, batch_answers.select(*columns))

    unique_requests = _deduplicate_requests(requests.select("request_id", "term"))
    return RunningJob(
        [for_each_batch(unique_requests, process_batch, path, interval)], answers.read
    )


def track_hourly_searches(
    requests: DataFrame,
    path: str,
    max_delay: timedelta = timedelta(hours=6),
    interval: str | None = None,
) -> RunningJob:
    """Maintain the request count, distinct term count and top term for each UTC hour.

    Requests with a null term, or received more than ``max_delay`` after they were made, go to the
    ``rejected`` table with a reason. Lateness depends only on the request's own timestamps.
    """
    spark = requests.sparkSession
    schema = f"{requests.schema.toDDL()}, reason string"
    rejected = VersionedTable(spark, f"{path}/rejected", schema, compact_after=None)
    schema = "hour_start timestamp, term string, requests long"
    key = ["hour_start", "term"]
    term_counts = VersionedTable(
        spark, f"{path}/terms", schema, key, bucket_by="hour_start"
    )
    schema = "hour_start timestamp, requests long, terms long, top_term string, top_requests long"
    hourly_stats = VersionedTable(spark, f"{path}/hours", schema, ["hour_start"])
    delay_micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    is_late = delay_micros > max_delay // timedelta(microseconds=1)
    rejection_reason = F.when(F.col("term").isNull(), "no_term").when(
        is_late, "too_late"
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        rejected.merge(version, batch.filter("reason IS NOT NULL"))
        deltas = batch.filter("reason IS NULL").select(
            truncate_to_utc_hour("requested_at").alias("hour_start"),
            "term",
            F.lit(1).alias("requests"),
        )
        apply_count_deltas(term_counts, version, deltas)
        affected_counts = term_counts.read_matching(
            version, deltas.select("hour_start").distinct()
        )
        summary = affected_counts.groupBy("hour_start").agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("terms"),
            F.min_by("term", F.struct(-F.col("requests"), "term")).alias("top_term"),
            F.max("requests").alias("top_requests"),
        )
        hourly_stats.merge(version, summary)

    classified_requests = _deduplicate_requests(requests).withColumn(
        "reason", rejection_reason
    )
    return RunningJob(
        [for_each_batch(classified_requests, process_batch, path, interval)],
        hourly_stats.read,
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate the stream, emitting each distinct row in the first batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. Batches are
    identified by their timestamp, which Spark checkpoints and reuses on a retry.
    """
    timestamped = requests.withColumn("_batch", F.current_timestamp())
    distinct_requests = timestamped.groupBy(requests.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return distinct_requests.filter("_is_new").drop("_is_new")
