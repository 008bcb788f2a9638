"""Build alignment anchors by joining seed occurrences across a corpus.

There is one seed per word, so one row per seed would take several times the space of the texts.
Seeds and anchors are therefore shuffled in packed rows, one per hash bucket of their key.
List columns are serialized as binary because Spark copies arrays element by element at every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.alignment import collinear_chains
from linkloom.llm.arrays import RaggedArray, lengths_to_offsets
from linkloom.llm.runtime import split_batches_by_bytes
from linkloom.llm.seeding import CODE_BATCH_BYTES, PassageRules, extract_seeds
from linkloom.plans.packed import (
    PACKED_BUCKET_SCHEMA,
    Arrays,
    concat,
    argsort_hashes,
    map_buckets,
    mark_run_starts,
    pack_by_bucket,
    mix_bits,
    take,
)
from linkloom.plans.tasks import Batches, Columns, map_batches

DOCUMENT = ["doc_id", "digest"]
PAIR = [*DOCUMENT, "source_id", "source_digest"]
ANCHOR = ["place", "source_place", "lead", "windows", "crowded"]
EXTENT = ["first_place", "last_place", "first_source_place", "last_source_place"]
ANCHOR_SCHEMA = ", ".join(
    [*(f"{name} long" for name in PAIR), *(f"{n} binary" for n in ANCHOR)]
)
BUNDLE_SCHEMA = ", ".join(
    [ANCHOR_SCHEMA, "sizes binary", *(f"{name} int" for name in EXTENT)]
)
RECORDS_AT_ONCE = 1 << 19

_ROUNDING = 1e-6
_OCCURRENCE = [*DOCUMENT, "place"]
_SOURCE = ["source_id", "source_digest", "source_place"]
_OPEN_SCHEMA = "doc_id long, digest long, seed binary, place binary, is_open binary"
_ENTRY_TYPES = {
    **dict.fromkeys(
        ["place", "source_place", "lead", "windows", "sizes"], np.dtype("<i4")
    ),
    **dict.fromkeys(["crowded", "is_open"], np.dtype(bool)),
    "seed": np.dtype("<i8"),
}


def build_seed_anchors(
    codes: DataFrame, rules: PassageRules, buckets: int
) -> DataFrame:
    """Anchor the later occurrences of each seed shared across documents to its first occurrence.

    Returns one row per document pair, with lists sorted by ``place``. ``crowded`` flags seeds
    that occur more than twice.
    """
    seeds_df = map_batches(
        codes, partial(_partition_seeds, rules, buckets), PACKED_BUCKET_SCHEMA
    )
    anchors_df = map_buckets(
        seeds_df, buckets, partial(_partition_anchors, buckets), PACKED_BUCKET_SCHEMA
    )
    return map_buckets(
        anchors_df, buckets, partial(_collect_lists_by, PAIR), ANCHOR_SCHEMA
    )


def build_anchor_chains(rules: PassageRules, batches: Batches) -> Iterator[Columns]:
    """Split each document pair's anchors into collinear chains and yield one row per chain.

    Two fast paths skip the search. Anchors that increase in both texts and outweigh every gap
    penalty form a single chain. If source positions never increase, each anchor is its own chain.
    """
    for batch in batches:
        anchors, sizes = (
            explode_lists(batch, [], ANCHOR),
            batch["place"].value_lengths().to_numpy(),
        )
        offsets, pair_ids = lengths_to_offsets(sizes), np.repeat(
            np.arange(len(batch)), sizes
        )
        doc_pos = anchors["place"].astype(np.int64)
        source_pos = anchors["source_place"]
        order, is_start, first_idx = (
            np.arange(len(pair_ids)),
            mark_run_starts(pair_ids),
            offsets[pair_ids],
        )
        gap_penalties = rules.gap_cost * (
            doc_pos + source_pos - doc_pos[first_idx] - source_pos[first_idx]
        )
        is_increasing = (np.diff(source_pos, prepend=0) > 0) & ~is_start
        extends_chain = is_increasing & (gap_penalties + _ROUNDING < order - first_idx)
        is_start |= ~np.logical_or.reduceat(is_increasing, offsets[:-1])[pair_ids]
        for pair_id in np.unique(pair_ids[~extends_chain & ~is_start]).tolist():
            start, end = offsets[pair_id : pair_id + 2].tolist()
            pair_anchors = zip(
                doc_pos[start:end].tolist(), source_pos[start:end].tolist()
            )
            chains = collinear_chains(list(pair_anchors), rules.gap_cost)
            chained_pos = [pos for chain in chains for pos, _ in chain]
            order[start:end] = start + doc_pos[start:end].searchsorted(chained_pos)
            is_start[start + lengths_to_offsets(list(map(len, chains)))[:-1]] = True
        chain_starts = np.flatnonzero(is_start)
        chain_offsets = np.append(chain_starts, len(pair_ids))
        yield {
            **{name: batch[name].take(pair_ids[chain_starts]) for name in PAIR},
            **{
                name: pa.ListArray.from_arrays(chain_offsets, anchors[name][order])
                for name in ANCHOR
            },
        }


def bundled(rules: PassageRules, batches: Batches) -> Iterator[Columns]:
    """Build chains and merge each pair's into one row, unless that would fetch more words.

    For repetitive text, :func:`build_anchor_chains` yields one chain per repeat, all over the same
    words. Each row concatenates its chains, and ``sizes`` holds the anchor count of each chain.
    """
    for chains in build_anchor_chains(rules, map(with_lists, batches)):
        chain_offsets = chains["place"].offsets.to_numpy()
        is_pair_start = mark_run_starts(*(np.asarray(chains[name]) for name in PAIR))
        anchors = {name: np.asarray(chains[name].values) for name in ANCHOR}
        pair_starts = np.flatnonzero(is_pair_start)
        words_saved = 0
        for positions in (anchors["place"], anchors["source_place"]):
            starts = positions[chain_offsets[:-1]].astype(np.int64) - rules.flank
            ends = positions[chain_offsets[1:] - 1].astype(np.int64) + rules.flank
            merged_lengths = np.maximum.reduceat(
                ends, pair_starts
            ) - np.minimum.reduceat(starts, pair_starts)
            words_saved += np.add.reduceat(ends - starts, pair_starts) - merged_lengths
        row_starts = np.flatnonzero(
            is_pair_start | (words_saved < 0)[np.cumsum(is_pair_start) - 1]
        )
        row_offsets = np.append(row_starts, len(is_pair_start))
        yield {
            **{name: chains[name].take(row_starts) for name in PAIR},
            **{
                name: serialize_lists(name, anchors[name], chain_offsets[row_offsets])
                for name in ANCHOR
            },
            "sizes": serialize_lists("sizes", np.diff(chain_offsets), row_offsets),
            **{
                f"{prefix}_{name}": reducer.reduceat(
                    anchors[name], chain_offsets[row_starts]
                )
                for prefix, reducer in (("first", np.minimum), ("last", np.maximum))
                for name in ("place", "source_place")
            },
        }


def open_seeds(anchors_df: DataFrame, rules: PassageRules, buckets: int) -> DataFrame:
    """Return each document's occurrences of seeds that are uncovered anywhere in the corpus.

    ``is_open`` flags an occurrence that no passage covers and whose seed first occurs in another
    document. The passages are read from the ``spans`` column of ``anchors_df``.
    """
    flagged_df = map_batches(
        anchors_df,
        partial(_partition_flagged_anchors, rules, buckets),
        PACKED_BUCKET_SCHEMA,
    )
    seeds_df = map_buckets(
        flagged_df,
        buckets,
        partial(_partition_uncovered_seeds, buckets),
        PACKED_BUCKET_SCHEMA,
    )
    return map_buckets(
        seeds_df, buckets, partial(_collect_lists_by, DOCUMENT), _OPEN_SCHEMA
    )


def with_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize binary-encoded list columns into Arrow list arrays."""
    columns = dict(zip(batch.schema.names, batch.columns))
    for name in columns.keys() & _ENTRY_TYPES.keys():
        lists = RaggedArray.of_bytes(columns[name], _ENTRY_TYPES[name])
        columns[name] = pa.ListArray.from_arrays(lists.offsets, lists.values)
    return pa.record_batch(columns)


def explode_lists(
    batch: pa.RecordBatch, keys: list[str], list_cols: list[str]
) -> Arrays:
    """Explode equal-length ``list_cols`` into one record per element, repeating the ``keys``."""
    lengths = batch[list_cols[0]].value_lengths().to_numpy()
    return {
        **{name: np.repeat(np.asarray(batch[name]), lengths) for name in keys},
        **{name: np.asarray(batch[name].flatten()) for name in list_cols},
    }


def serialize_lists(name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a list column to the binary format read by :func:`with_lists`."""
    return RaggedArray(
        values.astype(_ENTRY_TYPES[name]), offsets.astype(np.int64)
    ).to_binary()


def _partition_seeds(
    rules: PassageRules, buckets: int, batches: Batches
) -> Iterator[Columns]:
    slices = split_batches_by_bytes(batches, CODE_BATCH_BYTES, "codes")
    for seeds in _coalesce_chunks(extract_seeds(rules, batch) for batch in slices):
        yield _hash_partition(seeds, ["seed"], buckets)


def _partition_anchors(buckets: int, seeds: Arrays) -> Iterator[Columns]:
    order = argsort_hashes(seeds["seed"].astype(np.uint64))
    is_start = mark_run_starts(seeds.pop("seed")[order])
    is_repeated = ~(is_start & np.append(is_start[1:], True))
    seeds, is_start = take(seeds, order[is_repeated]), is_start[is_repeated]
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1

    def is_group_min(name: str, mask: np.ndarray) -> np.ndarray:
        values = np.where(mask, seeds[name], np.iinfo(seeds[name].dtype).max)
        return mask & (values == np.minimum.reduceat(values, starts)[group_ids])

    in_source_doc = is_group_min(
        "digest", is_group_min("doc_id", np.ones(len(group_ids), bool))
    )
    is_first = is_group_min("place", in_source_doc)
    for source_col, col in zip(_SOURCE, _OCCURRENCE):
        seeds[source_col] = seeds[col][is_first][group_ids]
    seeds["crowded"] = (np.diff(starts, append=len(group_ids)) > 2)[group_ids]
    is_shared = np.logical_or.reduceat(~in_source_doc, starts)[group_ids]
    yield _hash_partition(take(seeds, is_shared & ~is_first), DOCUMENT, buckets)


def _partition_flagged_anchors(
    rules: PassageRules, buckets: int, batches: Batches
) -> Iterator[Columns]:
    for marked in _coalesce_chunks(
        _flag_uncovered_anchors(rules, with_lists(batch)) for batch in batches
    ):
        yield _hash_partition(marked, _SOURCE, buckets)


def _flag_uncovered_anchors(rules: PassageRules, batch: pa.RecordBatch) -> Arrays:
    """Add the ``is_open`` flag and drop covered anchors that are their seed's only anchor."""
    anchors = explode_lists(batch, PAIR, ["place", "source_place", "crowded"])
    row_keys = np.arange(len(batch), dtype=np.int64) << 32
    positions = np.repeat(row_keys, batch["place"].value_lengths()) + anchors["place"]
    span_row_keys = np.repeat(row_keys, batch["spans"].value_lengths())
    spans = batch["spans"].flatten()
    first_covered = np.sort(span_row_keys + np.asarray(spans.field("start")))
    last_covered = np.sort(
        span_row_keys + np.asarray(spans.field("end")) - rules.seed_words
    )
    is_cross_doc = anchors["doc_id"] != anchors["source_id"]
    is_cross_doc |= anchors["digest"] != anchors["source_digest"]
    is_uncovered = is_cross_doc & (
        first_covered.searchsorted(positions, "right")
        == last_covered.searchsorted(positions)
    )
    keep_mask = is_uncovered | anchors.pop("crowded")
    return take({**anchors, "is_open": is_uncovered}, keep_mask)


def _partition_uncovered_seeds(buckets: int, marked: Arrays) -> Iterator[Columns]:
    """Partition uncovered seeds by document, identifying each by a hash of its first occurrence."""
    seed_ids = _hash_keys(marked, _SOURCE).view(np.int64)
    is_uncovered = marked["is_open"]
    uncovered_ids, first_idx = np.unique(seed_ids[is_uncovered], return_index=True)
    sources = {
        col: marked[source_col][is_uncovered][first_idx]
        for col, source_col in zip(_OCCURRENCE, _SOURCE)
    }
    sources |= {"seed": uncovered_ids, "is_open": np.zeros(len(uncovered_ids), bool)}
    repeats = take({**marked, "seed": seed_ids}, np.isin(seed_ids, uncovered_ids))
    yield _hash_partition(concat([sources, repeats]), DOCUMENT, buckets)


def _collect_lists_by(keys: list[str], records: Arrays) -> Iterator[Columns]:
    records = take(
        records, np.lexsort([records["place"], *(records[key] for key in keys[::-1])])
    )
    starts = np.flatnonzero(mark_run_starts(*(records[key] for key in keys)))
    offsets = np.append(starts, len(records["place"]))
    yield {
        name: values[starts] if name in keys else serialize_lists(name, values, offsets)
        for name, values in records.items()
    }


def _coalesce_chunks(chunks: Iterable[Arrays]) -> Iterator[Arrays]:
    """Concatenate small chunks to amortize the overhead of each packed row."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk["place"])
        if num_records >= RECORDS_AT_ONCE:
            merged = concat(buffer)
            buffer = []
            num_records = 0
            yield merged
    if buffer:
        yield concat(buffer)


def _hash_partition(records: Arrays, keys: list[str], buckets: int) -> Columns:
    downcast_records = {
        name: _downcast_integers(values) for name, values in records.items()
    }
    return pack_by_bucket(
        downcast_records, _hash_keys(records, keys) % np.uint64(buckets)
    )


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits, to reduce the packed size."""
    if values.dtype.kind != "i":
        return values
    lower_bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(lower_bound), copy=False)


def _hash_keys(records: Arrays, keys: list[str]) -> np.ndarray:
    hashes = np.ones(len(records[keys[0]]), np.uint64)
    for key in keys:
        hashes = mix_bits(hashes + records[key].astype(np.uint64))
    return hashes
