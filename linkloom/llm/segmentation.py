"""Sample distinct SentencePiece segmentations of each text, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` yields
``k`` samples without replacement (W. Kool et al., "Stochastic Beams and Where to Find Them", 2019).
An A* search draws that noise lazily from the top down, only for the nodes it visits (C. Maddison
et al., "A* Sampling", 2014).
"""

from __future__ import annotations

import heapq
import math
import random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.arrays import ID_TYPE, RaggedArray, as_list
from linkloom.llm.lattice import Lattice, load_piece_model
from linkloom.llm.runtime import Columns, map_texts, select_texts
from linkloom.plans.tasks import ship_package

SAMPLE_SCHEMA = (
    "doc_id long, rank int, n_tokens long, ids binary, log_prob double, perturbed_score double,"
    " log_inclusion double, round_trip boolean"
)
# A lattice uses about 60 times as much memory as its input texts.
_LATTICE_TEXT_BYTES = 768 << 10


def sample_segmentations(
    documents: DataFrame,
    model: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of the full text of each ``(doc_id, text)`` row.

    A text with fewer segmentations returns all of them. The output columns include:

    * ``rank``: 1-based, by descending ``perturbed_score``. Rank 1 is an ordinary random sample.
    * ``ids``, ``n_tokens``: the piece ids (little-endian unsigned 32-bit integers) and their count.
    * ``log_prob``: log probability of the segmentation, normalized over all segmentations of the
      text. A larger ``alpha`` favours the most likely ones.
    * ``log_inclusion``: log inclusion probability, given the next best score. Weighting by
      ``exp(log_prob - log_inclusion)`` gives unbiased estimates of sums over all segmentations.
    * ``round_trip``: whether decoding the ids reproduces the text.

    The noise depends only on ``seed`` and ``doc_id`` (even if null), so samples are deterministic
    across retries, repartitioning and duplicate rows. A null or empty text has a single empty
    segmentation.
    """
    if samples < 1:
        raise ValueError(f"At least one sample is needed, not {samples}.")

    def sample_batch(batch: pa.RecordBatch) -> Columns:
        piece_model = load_piece_model(model)
        samples_by_row = sample_from_lattice(
            Lattice(piece_model, batch["text"], alpha),
            batch["key"].to_pylist(),
            samples,
        )
        rows = batch.take(
            [
                row_idx
                for row_idx, row_samples in enumerate(samples_by_row)
                for _ in row_samples
            ]
        )
        ids, *scores = zip(
            *(sample for row_samples in samples_by_row for sample in row_samples)
        )
        ids = RaggedArray.of_lengths(np.concatenate(ids), list(map(len, ids)))
        return {
            "doc_id": rows["doc_id"],
            "rank": [
                rank
                for row_samples in samples_by_row
                for rank in range(1, len(row_samples) + 1)
            ],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
            **dict(zip(Sample._fields[1:], scores)),
            "round_trip": pc.equal(
                piece_model.decode(ids), rows["text"].cast(pa.large_binary())
            ),
        }

    keyed_df = select_texts(documents).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    return map_texts(keyed_df, sample_batch, SAMPLE_SCHEMA, _LATTICE_TEXT_BYTES)


def decode_pieces(
    df: DataFrame, model: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from the binary column ``ids_col``.

    Null ids decode to null. Control ids produce no text, and invalid UTF-8 bytes become U+FFFD.
    """
    ship_package(df.sparkSession)

    def decode(column: pa.Array) -> pa.Array:
        decoded_bytes = load_piece_model(model).decode(
            RaggedArray.of_bytes(column, ID_TYPE)
        )
        texts = [text.decode(errors="replace") for text in as_list(decoded_bytes)]
        return pa.array(texts, pa.string(), mask=np.asarray(column.is_null()))

    return df.withColumn(output_col, F.arrow_udf(decode, "string")(ids_col))


class Sample(NamedTuple):
    """A sampled segmentation; see :func:`sample_segmentations` for the fields."""

    ids: np.ndarray
    log_prob: float
    perturbed_score: float
    log_inclusion: float


def sample_from_lattice(
    lattice: Lattice, keys: list[int], samples: int
) -> list[list[Sample]]:
    """Sample all texts in a lattice, running their searches in lockstep to batch the rollouts."""
    searches = [_BestFirstSearch(lattice, key) for key in keys]
    for _ in range(samples):
        branches = {
            text_idx: search.best()
            for text_idx, search in enumerate(searches)
            if search.agenda
        }
        noise = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        paths = lattice.complete(
            {text_idx: branch.prefix for text_idx, branch in branches.items()}, noise
        )
        for text_idx, branch in branches.items():
            searches[text_idx].accept(branch, paths[text_idx])
    return [search.samples() for search in searches]


class _Branch(NamedTuple):
    """The paths that start with the edges ``prefix``, except the rollout at index ``excluded``."""

    prefix: tuple[int, ...]
    log_prefix: float
    log_mass: float
    excluded: int | None = None


class _BestFirstSearch:
    """A* search state for one text, with ``agenda`` as its priority queue of branches.

    A branch's score is the highest perturbed log probability among its paths, an exact heuristic.
    The best path of a branch inherits the branch's score, so A* reaches it without backtracking.
    The lattice performs this rollout as a random walk. All paths that diverge from it stay in the
    queue as a single branch, which is split one node at a time and only when it has the top score.
    """

    def __init__(self, lattice: Lattice, key: int) -> None:
        self._lattice = lattice
        self._dives = []
        self._found = []
        self.random = random.Random(key % (1 << 64))
        self._score = self._gumbel(0.0)
        self.agenda = [(-self._score, _Branch((), 0.0, 0.0))]

    def best(self) -> _Branch:
        """Pop the highest-scoring branch, splitting it until it has no excluded path."""
        neg_score, branch = heapq.heappop(self.agenda)
        self._score = -neg_score
        while branch.excluded is not None:
            children = self._split(branch)
            child_scores = [self._gumbel(child.log_mass) for child in children]
            branch = children.pop(child_scores.index(max(child_scores)))
            self._put_back(children)
        return branch

    def accept(self, branch: _Branch, path: np.ndarray) -> None:
        """Record the best path of a branch and requeue its remaining paths."""
        suffix_log_probs = self._lattice.log_prob.take(path[::-1]).cumsum()[::-1]
        log_prob = suffix_log_probs.item(0) if len(path) else 0.0
        self._dives.append((path, suffix_log_probs))
        self._found.append((self._lattice.piece.take(path), log_prob, self._score))
        self._put_back(
            self._all_but(branch.prefix, branch.log_prefix, len(self._dives) - 1)
        )

    def samples(self) -> list[Sample]:
        """Return the samples, each with its log probability of exceeding the best unsampled score."""
        threshold = -self.agenda[0][0] if self.agenda else -math.inf
        return [
            Sample(*result, _gumbel_log_survival(result[1] - threshold))
            for result in self._found
        ]

    def _split(self, branch: _Branch) -> list[_Branch]:
        lattice, children = self._lattice, []
        rollout_edge = self._dives[branch.excluded][0].item(len(branch.prefix))
        node = lattice.source.item(rollout_edge)
        for edge in range(
            lattice.first_edge.item(node), lattice.first_edge.item(node + 1)
        ):
            log_prefix = branch.log_prefix + lattice.log_prob.item(edge)
            if edge == rollout_edge:
                children += self._all_but(
                    (*branch.prefix, edge), log_prefix, branch.excluded
                )
            else:
                children.append(_Branch((*branch.prefix, edge), log_prefix, log_prefix))
        return children

    def _all_but(
        self, prefix: tuple[int, ...], log_prefix: float, rollout_idx: int
    ) -> list[_Branch]:
        """Return a branch for the completions of ``prefix`` other than the given rollout, if any."""
        path, suffix_log_probs = self._dives[rollout_idx]
        remaining_mass = (
            -math.expm1(suffix_log_probs.item(len(prefix)))
            if len(prefix) < len(path)
            else 0
        )
        return (
            [
                _Branch(
                    prefix,
                    log_prefix,
                    log_prefix + math.log(remaining_mass),
                    rollout_idx,
                )
            ]
            if remaining_mass
            else []
        )

    def _put_back(self, branches: list[_Branch]) -> None:
        """Enqueue branches with Gumbel scores truncated at the current best score."""
        for branch in branches:
            raw_score = self._gumbel(branch.log_mass)
            neg_score = math.log1p(math.exp(-abs(raw_score - self._score))) - min(
                raw_score, self._score
            )
            heapq.heappush(self.agenda, (neg_score, branch))

    def _gumbel(self, location: float) -> float:
        return location - math.log(-math.log(self.random.random() or 0.5))


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that Gumbel noise exceeds ``-margin``."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
