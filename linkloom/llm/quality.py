"""Filter out documents that are too short, repetitive, or tokenization outliers for their language.

Tables, markup, encoded data and mislabelled text can be detected from a public tokenizer's
fertility metrics: fewer characters per token, more byte-fallback tokens, or lower token entropy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import (
    RaggedArray,
    byte_lookup_table,
    factorize_pairs,
    lengths_to_offsets,
    split_words,
)
from linkloom.llm.runtime import Columns, join_to_documents, map_texts, select_texts
from linkloom.llm.vocabulary import load_vocabulary
from linkloom.plans.lineage import materialize
from linkloom.plans.skew import lookup_join

SYMBOLS = b"#*$%&|<>"
# Entropy grows with text length, so it is computed over windows of this many tokens.
ENTROPY_WINDOW = 64

_MEASURE_SCHEMA = (
    "doc_id long, lang string, script string, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, chars_per_token double, byte_fallback_share double,"
    " token_entropy double, digest long"
)
# Intermediate arrays are many times larger than the texts. Small batches allow memory reuse.
_BATCH_BYTES = 512 << 10
# Metrics of shorter texts have higher variance, so their bands are widened accordingly.
_STABLE_WORD_COUNT = 200
_STDDEVS_PER_IQR = 1.349


@dataclass(frozen=True)
class Band:
    """The accepted range for one metric.

    Attributes:
        lowest, highest: Absolute bounds that apply to every language.
        deviations: Allowed distance from the peer group median, in standard deviations.
        slack: Minimum tolerance around the median, regardless of the peer group's variance.
    """

    lowest: float
    highest: float
    slack: float
    deviations: float = 4.0


BANDS = {
    "chars_per_token": Band(lowest=0.3, highest=7.0, slack=0.25),
    "byte_fallback_share": Band(lowest=0.0, highest=1.0, slack=0.1),
    "token_entropy": Band(lowest=3.0, highest=6.0, slack=0.2),
}


def evaluate_quality(
    documents: DataFrame,
    tokenizers: Sequence[str],
    bands: Mapping[str, Band] = BANDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_peers: int = 20,
) -> DataFrame:
    """Return :func:`measure_quality` columns plus ``base_failed``, ``out_of_band`` and ``kept``.

    A document fails the base rules if it has too few words or too many repeated words. Otherwise
    it is kept unless a fertility metric falls outside its band; ``out_of_band`` lists those
    metrics. Bands are centred on a corpus-wide peer group: the documents in the same language that
    pass the base rules. If the language is missing or has fewer than ``min_peers`` distinct peers,
    documents in the same script are used instead. If neither group is available, only the absolute
    bounds apply. Peer groups are deduplicated, but every duplicate keeps its row in the result.
    """
    metrics = measure_quality(documents, tokenizers)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    flagged = materialize(
        metrics.withColumn(
            "base_failed", (F.col("n_words") < min_words) | too_repetitive
        )
    )
    peers = (
        flagged.filter("NOT base_failed").select("lang", "script", *bands).distinct()
    )
    with_quartiles = flagged
    for group_col in ("lang", "script"):
        quartiles = _compute_quartiles(peers, group_col, list(bands), min_peers)
        with_quartiles = lookup_join(
            with_quartiles,
            quartiles,
            group_col,
            "left",
            **{f"{group_col}_quartiles": "quartiles"},
        )
    peer_quartiles = F.coalesce("lang_quartiles", "script_quartiles")
    violations = [
        F.when(_is_out_of_band(name, band, peer_quartiles[name]), name)
        for name, band in bands.items()
    ]
    failed_metrics = F.array_compact(F.array(*violations)).alias("out_of_band")
    is_accepted = F.expr("NOT base_failed AND size(out_of_band) = 0")
    return with_quartiles.select(*flagged.columns, failed_metrics).withColumn(
        "kept", is_accepted
    )


def filter_by_quality(
    documents: DataFrame, tokenizers: Sequence[str], **rules
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` under ``rules``, with all columns."""
    rejected = evaluate_quality(documents, tokenizers, **rules).filter("NOT kept")
    rejected_keys = rejected.select("doc_id", "digest")
    return join_to_documents(
        documents, _digest(documents), rejected_keys, "anti"
    ).select("row.*")


def measure_quality(documents: DataFrame, tokenizers: Sequence[str]) -> DataFrame:
    """Compute metrics for each ``(doc_id, text)`` row, with optional ``lang``, without a shuffle.

    Words are delimited by ASCII whitespace. Besides ``doc_id`` and ``lang``, the result contains:

    * ``script``: the dominant script, or null if the text has no letters.
    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``).
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: the number of words in trigrams that occur more than once.
    * ``chars_per_token``, ``byte_fallback_share`` (tokens that are not whole printable characters)
      and ``token_entropy`` (bits, over windows of ``ENTROPY_WINDOW`` tokens), each averaged over
      the ``tokenizers``.
    * ``digest``: a hash of text and language that distinguishes rows with the same id.

    All counts and metrics are 0 for a null or empty text.
    """

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"]
        fertility = np.mean(
            [_measure_fertility(texts, tokenizer) for tokenizer in tokenizers], axis=0
        )
        return {
            **{name: batch[name] for name in ("doc_id", "lang", "digest")},
            "script": _detect_dominant_scripts(RaggedArray.of_bytes(texts)),
            **_compute_word_stats(texts),
            **dict(zip(BANDS, fertility)),
        }

    keyed = documents.select(
        "doc_id", "text", _lang(documents), _digest(documents).alias("digest")
    )
    return map_texts(
        select_texts(keyed, "lang", "digest"),
        compute_metrics,
        _MEASURE_SCHEMA,
        _BATCH_BYTES,
    )


def _lang(documents: DataFrame) -> Column:
    lang_col = F.col("lang") if "lang" in documents.columns else F.lit(None)
    return lang_col.cast("string").alias("lang")


def _digest(documents: DataFrame) -> Column:
    return F.xxhash64("text", _lang(documents))


def _compute_quartiles(
    peers: DataFrame, group_col: str, metric_cols: list[str], min_peers: int
) -> DataFrame:
    """Compute exact quartiles of rounded values, so tasks shuffle a small histogram per group."""
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in metric_cols
    ]
    group_stats = peers.groupBy(group_col).agg(
        F.count("*").alias("n"), F.struct(*quartiles).alias("quartiles")
    )
    return group_stats.filter(F.col("n") >= min_peers)


def _is_out_of_band(metric_col: str, band: Band, quartiles: Column) -> Column:
    stddev = (quartiles[2] - quartiles[0]) / _STDDEVS_PER_IQR
    length_factor = F.sqrt(
        F.greatest(F.lit(1), _STABLE_WORD_COUNT / F.greatest("n_words", F.lit(1)))
    )
    tolerance = F.greatest(band.deviations * stddev, F.lit(band.slack)) * length_factor
    is_outlier = F.abs(F.col(metric_col) - quartiles[1]) > tolerance
    return ~F.col(metric_col).between(band.lowest, band.highest) | is_outlier


def _compute_word_stats(texts: pa.Array) -> Columns:
    vocabulary, words = split_words(texts)
    doc_indices = words.owners()
    text_bytes = RaggedArray.of_bytes(texts)
    bigrams = factorize_pairs(
        factorize_pairs(doc_indices, words.values)[:-1], words.values[1:]
    )
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = factorize_pairs(bigrams[starts], words.values[starts + 2])
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    return {
        "n_words": words.lengths,
        "word_chars": words.sums(pc.utf8_length(vocabulary).to_numpy()[words.values]),
        "n_symbols": text_bytes.sums(byte_lookup_table(SYMBOLS)[text_bytes.values]),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.sums(is_repeated),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()[is_non_blank]
    line_ids = factorize_pairs(
        doc_indices, pc.dictionary_encode(lines).indices.to_numpy()[is_non_blank]
    )
    _, first_indices = np.unique(line_ids, return_index=True)
    return np.bincount(np.delete(doc_indices, first_indices), minlength=len(texts))


def _measure_fertility(texts: pa.Array, tokenizer: str) -> list[np.ndarray]:
    """Compute the fertility metrics for one tokenizer, in ``BANDS`` order."""
    ids = load_vocabulary(tokenizer).encode(texts)
    num_tokens = np.maximum(ids.lengths, 1)
    num_fallbacks = ids.sums(_is_fallback(tokenizer)[ids.values])
    return [
        pc.utf8_length(texts).to_numpy() / num_tokens,
        num_fallbacks / num_tokens,
        _mean_entropy(ids),
    ]


@lru_cache(maxsize=4)
def _is_fallback(tokenizer: str) -> np.ndarray:
    unprintable = r"[\x00-\x08\x0e-\x1f\x7f\x{fffd}]"
    return np.asarray(
        pc.match_substring_regex(load_vocabulary(tokenizer).spellings, unprintable)
    )


def _mean_entropy(ids: RaggedArray) -> np.ndarray:
    """Compute each text's mean window entropy. The last window may overlap the previous one."""
    window_size, lengths = ENTROPY_WINDOW, ids.lengths
    window_counts = np.where(lengths < window_size, 0, -(-lengths // window_size))
    doc_indices = np.repeat(np.arange(len(ids)), window_counts)
    entropy = np.zeros(len(ids))
    if len(doc_indices):
        relative_starts = window_size * (
            np.arange(len(doc_indices)) - lengths_to_offsets(window_counts)[doc_indices]
        )
        starts = ids.offsets[doc_indices] + np.minimum(
            relative_starts, lengths[doc_indices] - window_size
        )
        windows = np.lib.stride_tricks.sliding_window_view(ids.values, window_size)[
            starts
        ]
        entropy = np.bincount(doc_indices, _entropies(windows), len(ids)) / np.maximum(
            window_counts, 1
        )
    for short_doc_index in np.flatnonzero((lengths > 0) & (lengths < window_size)):
        (entropy[short_doc_index],) = _entropies(ids[short_doc_index][None])
    return entropy


def _entropies(windows: np.ndarray) -> np.ndarray:
    """Compute the entropy of each row from the run lengths of its sorted token ids."""
    window_size = windows.shape[1]
    sorted_ids = np.sort(windows.astype(np.int32), axis=1)
    run_starts = np.flatnonzero(np.diff(sorted_ids, axis=1, prepend=np.int32(-1)) > 0)
    probs = np.arange(1, window_size + 1) / window_size
    terms = (-probs * np.log2(probs))[np.diff(run_starts, append=sorted_ids.size) - 1]
    return np.bincount(run_starts // window_size, terms)


@cache
def _build_script_lookup() -> tuple[np.ndarray, np.ndarray]:
    """Return script names (the first is empty) and a script index per code point below 65536."""
    letters = (
        chr(code_point) if chr(code_point).isalpha() else "\0"
        for code_point in range(1 << 16)
    )
    script_names = [
        unicodedata.name(letter, "").split(" ")[0].lower() for letter in letters
    ]
    return np.unique(script_names, return_inverse=True)


def _detect_dominant_scripts(text_bytes: RaggedArray) -> pa.Array:
    script_names, script_lookup = _build_script_lookup()
    non_ascii = np.flatnonzero(text_bytes.values >= 0x80)
    code_points = np.frombuffer(
        text_bytes.values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    doc_indices = (
        np.searchsorted(
            text_bytes.offsets, non_ascii[text_bytes.values[non_ascii] >= 0xC0], "right"
        )
        - 1
    )
    flat_indices = doc_indices * len(script_names) + script_lookup.take(
        code_points, mode="clip"
    )
    letter_counts = np.bincount(
        flat_indices, minlength=len(text_bytes) * len(script_names)
    ).reshape(len(text_bytes), -1)
    letter_counts[:, 0] = 0
    letter_counts[:, script_lookup[ord("a")]] += text_bytes.sums(
        (text_bytes.values | 0x20) - np.uint8(ord("a")) < 26
    )
    return pa.array(
        script_names[letter_counts.argmax(axis=1)], mask=~letter_counts.any(axis=1)
    )
