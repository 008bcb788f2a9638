"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. **Seed.** Every word k-mer of a text is a seed.
2. **Join.** Every occurrence of a shared seed is anchored to the seed's first occurrence, so the
   number of anchors is linear, not quadratic, in the number of documents sharing a passage.
3. **Chain.** The anchors between two documents are chained in order, with a gap penalty.
4. **Align.** The context around each chain is fetched and aligned. An alignment that reaches the
   context boundary is recomputed on the full documents.
5. **Check.** A seed's first document may contain the seed but not the passage. Where that could
   hide a duplicate, the full-length windows around the seed are joined as seeds themselves. This
   guarantees that every exact duplicate of ``min_words`` words is found.
6. **Extend the search.** An occurrence still not covered by a passage is compared with all earlier
   occurrences of its seed, and aligned with those that have a similar context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.anchors import (
    BUNDLE_SCHEMA,
    DOCUMENT,
    PAIR,
    RECORDS_AT_ONCE,
    bundled,
    open_seeds,
    build_seed_anchors,
    with_lists,
)
from linkloom.llm.arrays import as_list, byte_lookup_table
from linkloom.llm.partners import (
    CONTEXT_INPUT,
    CONTEXT_SCHEMA,
    PARTNER_SCHEMA,
    align_partners,
    extract_seed_contexts,
    find_partners,
)
from linkloom.llm.runtime import (
    split_batches_by_bytes,
    join_to_documents,
    map_rows,
    map_texts,
    stage_to_storage,
    select_texts,
)
from linkloom.llm.seeding import CODE_TYPE, PassageRules, word_codes
from linkloom.llm.verification import verify_chains
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import first_per_group
from linkloom.plans.settings import local_settings
from linkloom.plans.tasks import Batches, Columns, map_batches

# Every step is materialized, so Spark can clean up its shuffle files immediately.
_SEARCH_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Contexts of uncovered seeds are shuffled in passes of this many words per corpus word, so that
# a pass needs no more space than the seeds did.
_CONTEXT_WORDS_PER_WORD = 4
# Exceeds the word count of any 2 GB text, Spark's maximum value size.
_UNBOUNDED_FLANK = 1 << 30
_FETCH_BATCH_BYTES = 512 << 10
_IS_WHITESPACE = byte_lookup_table(b" \t\n\v\f\r")

_PASSAGES_SCHEMA = (
    "doc_id long, digest long, passages array<struct<start: int, end: int, source_id: long,"
    " source_start: int, source_end: int, edits: int>>"
)
_ALIGNED_SCHEMA = (
    f"{_PASSAGES_SCHEMA}, seed array<long>, place array<int>, is_open array<boolean>,"
    f" unfinished array<struct<{BUNDLE_SCHEMA}>>"
)


def cut_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages from documents with ``doc_id`` and ``text`` columns.

    Returns ``(row, text, n_removed_words, passages)`` for every input row. ``row`` holds all input
    columns, and ``text`` has the ``passages`` removed. Each passage is the word range
    ``start:end``, which matches ``source_start:source_end`` in document ``source_id`` within
    ``edits`` edits. Passages may overlap. The document with the smallest id keeps its copy, and
    duplicates within a single document are retained.

    Rows with a null text or id are returned unchanged. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are separate documents.
    """
    digest, codes = _materialize_word_codes(documents)
    with local_settings(documents.sparkSession, _SEARCH_SETTINGS):
        matches = _find_passages(codes, rules).select(
            *DOCUMENT, F.explode("passages").alias("one")
        )
        sorted_passages = F.sort_array(F.collect_set("one")).alias("passages")
        passages_by_doc = materialize(matches.groupBy(DOCUMENT).agg(sorted_passages))
    joined = join_to_documents(documents, digest, passages_by_doc, "left")
    # Serialize only the texts with duplicate passages to the Python workers.
    text_to_clean = F.when(F.col("passages").isNotNull(), F.col("row.text"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text string, words long"
    ).asNondeterministic()
    return joined.withColumn(
        "cut", remove_spans_udf(text_to_clean, "passages.start", "passages.end")
    ).select(
        "row",
        F.coalesce("cut.text", "row.text").alias("text"),
        F.col("cut.words").alias("n_removed_words"),
        F.coalesce("passages", F.array()).alias("passages"),
    )


def drop_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages and drop the rows this empties, preserving the input columns."""
    deduplicated = cut_repeated_passages(documents, rules).filter(
        "n_removed_words = 0 OR text <> ''"
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _materialize_word_codes(documents: DataFrame) -> tuple[Column, DataFrame]:
    """Return a ``digest`` expression and the materialized word ``codes`` of each document.

    The digest distinguishes texts with the same id. If ids are unique it is the constant 0, which
    adds almost no shuffle overhead.
    """
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    has_unique_ids = (
        docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    digest = F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
    texts = select_texts(
        docs_with_id.select("doc_id", "text", digest.alias("digest")), "digest"
    )
    codes = map_texts(texts, word_codes, "doc_id long, digest long, codes binary")
    deduplicated = (
        codes if has_unique_ids else first_per_group(codes, DOCUMENT, ["codes"])
    )
    return digest, stage_to_storage(deduplicated, "word-codes")


def _find_passages(codes: DataFrame, rules: PassageRules) -> DataFrame:
    num_words = _sum_column(codes, F.octet_length("codes")) // CODE_TYPE.itemsize
    anchors = stage_to_storage(
        build_seed_anchors(codes, rules, _estimate_num_buckets(num_words, codes)),
        "anchors",
    )
    aligned = _align_anchors(anchors, codes, rules)

    windows = aligned.select(
        *DOCUMENT, F.inline(F.arrays_zip("seed", "place", "is_open"))
    )
    window_matches = _group_by_document_pair(
        _build_window_anchors(windows).filter("is_open"), ["place", "source_place"]
    )
    exact_matches = map_rows(
        window_matches, partial(_merge_exact_windows, rules), _PASSAGES_SCHEMA
    )
    matches = aligned.select(exact_matches.columns).union(
        stage_to_storage(exact_matches, "exact-passages")
    )
    occurrences = _find_uncovered_seeds(anchors, matches, rules)
    num_context_words = (
        2 * rules.flank * _sum_column(occurrences, F.octet_length("is_open"))
    )
    num_passes = 1 + num_context_words // (
        _CONTEXT_WORDS_PER_WORD * max(num_words, 8 * RECORDS_AT_ONCE)
    )
    candidates = (
        _find_candidate_anchors(occurrences, codes, rules, i, num_passes)
        for i in range(num_passes)
    )
    return matches.union(
        _find_additional_passages(reduce(DataFrame.union, candidates), codes, rules)
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _estimate_num_buckets(num_records: int, df: DataFrame) -> int:
    """Return a multiple of the core count large enough for each bucket to fit in one task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(num_records / RECORDS_AT_ONCE / num_cores))


def _find_uncovered_seeds(
    anchors: DataFrame, matches: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return all occurrences of seeds that appear outside any passage in a later document."""
    passages = matches.select(*DOCUMENT, F.inline("passages"))
    spans = passages.groupBy(DOCUMENT).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = anchors.drop("lead", "windows").join(spans, DOCUMENT, "left")
    with_spans = joined.withColumn("spans", F.coalesce("spans", F.array()))
    num_buckets = _estimate_num_buckets(
        _sum_column(anchors, F.octet_length("crowded")), anchors
    )
    return stage_to_storage(open_seeds(with_spans, rules, num_buckets), "open-seeds")


def _find_candidate_anchors(
    occurrences: DataFrame,
    codes: DataFrame,
    rules: PassageRules,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Anchor one pass's uncovered seed occurrences to earlier ones with a similar context."""

    def extract_pass_contexts(batches: Batches) -> Iterator[Columns]:
        return extract_seed_contexts(
            rules, map(with_lists, batches), pass_index, num_passes
        )

    texts = occurrences.join(codes, DOCUMENT).select(CONTEXT_INPUT)
    contexts = map_batches(texts, extract_pass_contexts, CONTEXT_SCHEMA)
    by_seed = contexts.repartition("seed").sortWithinPartitions(
        "seed", *DOCUMENT, "place"
    )
    return stage_to_storage(
        map_batches(by_seed, partial(find_partners, rules), PARTNER_SCHEMA), "partners"
    )


def _find_additional_passages(
    anchors: DataFrame, codes: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find the passages that uncovered occurrences share with their candidate matches."""
    pairs_with_codes = (
        _group_by_document_pair(anchors, ["place", "source_place"])
        .join(
            codes.toDF("source_id", "source_digest", "source"),
            ["source_id", "source_digest"],
        )
        .join(codes, DOCUMENT)
        .select(*DOCUMENT, "source_id", "place", "source_place", "codes", "source")
    )
    return map_rows(pairs_with_codes, partial(align_partners, rules), _PASSAGES_SCHEMA)


def _map_codes(df: DataFrame, func: Callable, column: str, schema: str) -> DataFrame:
    def process_batches(batches: Batches) -> Iterator[Columns]:
        return map(func, split_batches_by_bytes(batches, _FETCH_BATCH_BYTES, column))

    return map_batches(df, process_batches, schema)


def _align_anchors(
    anchors: DataFrame, codes: DataFrame, rules: PassageRules
) -> DataFrame:
    chains = map_batches(anchors, partial(bundled, rules), BUNDLE_SCHEMA)
    aligned = _verify_chains(chains, codes, rules, rules.flank)
    unfinished = aligned.select(F.inline("unfinished"))
    if unfinished.isEmpty():
        return aligned
    return aligned.union(_verify_chains(unfinished, codes, rules, _UNBOUNDED_FLANK))


def _verify_chains(
    chains: DataFrame, codes: DataFrame, rules: PassageRules, flank: int
) -> DataFrame:
    # Use the same DataFrame in both joins so that Spark reuses its shuffle.
    codes = codes.toDF("owner_id", "owner_digest", "codes")
    with_context = (
        chains.join(
            codes, F.expr("owner_id = source_id AND owner_digest = source_digest")
        )
        .select(
            *chains.columns, _slice_context_codes("source_place", flank).alias("source")
        )
        .join(codes, F.expr("owner_id = doc_id AND owner_digest = digest"))
        .select(
            *chains.columns,
            _slice_context_codes("place", flank).alias("words"),
            "source",
        )
        .withColumn(
            "is_other", F.expr("doc_id <> source_id OR digest <> source_digest")
        )
    )
    verified = _map_codes(
        with_context, partial(verify_chains, rules, flank), "words", _ALIGNED_SCHEMA
    )
    non_empty = verified.filter("size(passages) + size(seed) + size(unfinished) > 0")
    return stage_to_storage(non_empty, "alignments")


def _build_window_anchors(seeds: DataFrame) -> DataFrame:
    """Join each full-length window shared across documents to its first occurrence.

    The first occurrences are materialized before the join, which lets Spark split the skewed
    partitions caused by frequent windows.
    """
    occurrence = F.struct(*DOCUMENT, "place")
    seed_bounds = seeds.groupBy("seed").agg(
        F.min(occurrence).alias("first"), F.max(occurrence).alias("last")
    )
    shared_seeds = seed_bounds.filter(
        "first.doc_id <> last.doc_id OR first.digest <> last.digest"
    ).selectExpr(
        "seed",
        "first.doc_id AS source_id",
        "first.digest AS source_digest",
        "first.place AS source_place",
    )
    joined = seeds.join(materialize(shared_seeds), "seed")
    return joined.filter(
        "doc_id <> source_id OR digest <> source_digest OR place <> source_place"
    )


def _group_by_document_pair(anchors: DataFrame, fields: list[str]) -> DataFrame:
    """Collect ``fields`` into sorted arrays per document pair, with at most one entry per word."""
    grouped = anchors.groupBy(PAIR).agg(
        F.sort_array(F.collect_list(F.struct(fields))).alias("all")
    )
    return grouped.select(*PAIR, *(f"all.{name}" for name in fields))


def _slice_context_codes(places: str, flank: int) -> Column:
    start = F.greatest(F.col(f"first_{places}") - flank, F.lit(0))
    doc_length = (F.octet_length("codes") / CODE_TYPE.itemsize).cast("int")
    slice_length = F.least(F.col(f"last_{places}") + flank, doc_length) - start
    return F.col("codes").substr(
        1 + CODE_TYPE.itemsize * start, CODE_TYPE.itemsize * slice_length
    )


def _merge_exact_windows(
    rules: PassageRules, doc_id, digest, source_id, _, places, source_places
) -> Iterator:
    """Merge a document pair's overlapping or adjacent window matches with the same offset."""
    passages = []
    for start, source_start in zip(places, source_places):
        end = start + rules.min_words
        source_end = source_start + rules.min_words
        if passages:
            prev_start, prev_end, _, prev_source_start, *_ = passages[-1]
            if (
                start <= prev_end
                and start - prev_start == source_start - prev_source_start
            ):
                start = prev_start
                source_start = prev_source_start
                passages.pop()
        passages.append((start, end, source_id, source_start, source_end, 0))
    yield doc_id, digest, passages


def _remove_spans_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    results = list(
        map(
            _remove_spans,
            as_list(texts.cast(pa.binary())),
            as_list(starts),
            as_list(ends),
        )
    )
    return pa.array(results, pa.struct({"text": pa.string(), "words": pa.int64()}))


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> tuple[bytes | None, int]:
    """Remove sorted word spans and their trailing whitespace, and count the removed words."""
    if text is None:
        return None, 0
    is_space = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    segments = []
    byte_offset = 0
    prev_end = 0
    num_removed = 0
    for start, end in zip(starts, ends):
        if end > prev_end:
            segments.append(text[byte_offset : word_offsets[start]])
            num_removed += end - max(start, prev_end)
            byte_offset, prev_end = word_offsets[end], end
    tail = text[byte_offset:]
    return (
        b"".join(segments) + tail if tail else b"".join(segments).rstrip()
    ), num_removed
