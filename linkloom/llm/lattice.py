"""Weighted lattices of all segmentations of texts under a SentencePiece vocabulary.

T. Kudo, "Subword Regularization", 2018. A segmentation's probability is proportional to the product
of its pieces' probabilities, each raised to the power ``alpha``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from linkloom.llm.arrays import ID_TYPE, RaggedArray, lengths_to_offsets, with_prefix
from linkloom.llm.runtime import iter_run_ranges
from linkloom.plans.packed import mix_bits

_SPACE_SYMBOL = "▁"
# Prevent an edge's probability from rounding to 1 when its node has other outgoing edges.
_MAX_LOG_PROB = -1e-12
# Arrays for this many segments or ids fit in the CPU cache.
_BATCH_SIZE = 32_768


@lru_cache(maxsize=2)
def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece ``.model`` file, cached per process."""
    return PieceModel(path)


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, indexed in a trie over UTF-8 bytes.

    Unigram scores are log probabilities. BPE scores are ranks, which are converted to
    probabilities using Zipf's law. Texts are not normalised, so decoding is lossless.
    """

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [piece for piece in ids if model.is_byte(piece)], np.int32
        )
        if len(self.byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece: model.id_to_piece(piece).replace(_SPACE_SYMBOL, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        bytes_by_id = pieces | {
            int(piece): bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self.spellings = RaggedArray.of_bytes(
            pa.array([bytes_by_id.get(piece, b"") for piece in ids])
        )
        self.is_character = np.array(
            [len(pieces.get(piece, b"").decode()) == 1 for piece in ids]
        )

        scores = np.array([model.get_score(piece) for piece in pieces])
        if (scores == np.rint(scores)).all():
            scores = -np.log(np.arange(1, len(scores) + 1))
            scores -= np.logaddexp.reduce(scores)
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[list(pieces)] = scores

        prefix_states = {b"": 0, None: 1}
        for piece_bytes in pieces.values():
            for end in range(1, len(piece_bytes) + 1):
                prefix_states.setdefault(piece_bytes[:end], len(prefix_states))
        self.dead_end = prefix_states.pop(None)
        num_states = len(prefix_states) + 1
        self.trie = np.full(
            (num_states, 256), self.dead_end, np.min_scalar_type(num_states)
        )
        self.piece_at = np.full(len(self.trie), -1, np.int32)
        self.piece_at[
            [prefix_states[piece_bytes] for piece_bytes in pieces.values()]
        ] = list(pieces)
        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.joined = np.zeros((256, 256), bool)
        self.joined[:, 0x80:0xC0] = True
        for prefix, state in prefix_states.items():
            if prefix:
                self.trie[prefix_states[prefix[:-1]], prefix[-1]] = state
            if len(prefix) > 1:
                self.joined[prefix[-2], prefix[-1]] = True

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to UTF-8 bytes, stripping the leading space added by encoding."""
        chunks = [pa.array([], pa.large_binary())]
        for start, end in iter_run_ranges(ids.offsets[:-1] // (4 * _BATCH_SIZE)):
            rows = ids.rows(start, end)
            decoded = self.spellings.take(rows.values)
            chunks.append(
                RaggedArray(decoded.values, decoded.offsets[rows.offsets]).to_binary()
            )
        texts = pa.concat_arrays(chunks)
        stripped = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)


class Lattice:
    """Segmentation lattices for a batch of texts.

    Texts are split into segments at boundaries no piece can span, and identical segments share
    nodes. A node's outgoing edges are ``first_edge[node]:first_edge[node + 1]``, longest piece
    first. An edge's ``log_prob`` is conditional on reaching its ``source`` node.
    """

    def __init__(self, model: PieceModel, texts: pa.Array, alpha: float) -> None:
        self._texts = RaggedArray.of_bytes(with_prefix(texts, " "))
        data = self._texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self._texts.offsets] = True
        segments = RaggedArray(data, np.flatnonzero(is_boundary))
        dictionary, segment_ids = segments.distinct()
        unique_segments = RaggedArray.of_bytes(dictionary)

        # Number nodes by their distance from the end of the segment, where all paths converge.
        self._end = len(unique_segments.values)
        remaining = np.repeat(
            unique_segments.offsets[1:], unique_segments.lengths
        ) - np.arange(self._end)
        remaining = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        positions = np.argsort(remaining, kind="stable")
        remaining = remaining[positions]
        node_at = np.empty(self._end + 1, np.int32)
        node_at[positions] = np.arange(self._end)
        self._segment_starts = segments.offsets[:-1]
        first_segments = segments.offsets.searchsorted(self._texts.offsets)
        self._segment_texts = RaggedArray(segment_ids, first_segments).owners()
        self._segment_roots = node_at[unique_segments.offsets[:-1]][segment_ids]
        node_at[unique_segments.offsets] = self._end

        self._lay_out(
            list(_match_pieces(model, unique_segments.values, positions, remaining))
        )
        self._length = model.spellings.lengths.astype(np.int16).take(self.piece)
        self._target = node_at.take(positions.take(self.source) + self._length)
        self._weigh((alpha * model.log_probs).take(self.piece), remaining)

    def complete(self, prefixes: Mapping[int, Sequence[int]], keys: np.ndarray) -> dict:
        """Sample the remainder of each path, vectorized across segments.

        ``prefixes`` maps a subset of text indices to their initial edges, and the result maps them
        to full paths. Each draw depends only on the text's key and the position within the text,
        so results are independent of batching.
        """
        offsets = self._texts.offsets
        path_edges = np.full(offsets[-1], -1, np.int32)
        resume_positions = offsets[1:].copy()
        resume_nodes = np.full(len(self._texts), self._end, np.int32)
        for row, prefix in prefixes.items():
            path_edges[offsets[row] : offsets[row] + len(prefix)] = prefix
            resume_positions[row] = offsets[row] + sum(map(self._length.item, prefix))
            resume_nodes[row] = self._target[prefix[-1]] if len(prefix) else self._end

        keys = keys - offsets[:-1].view(np.uint64)
        self._walk(resume_positions, resume_nodes, keys, path_edges)
        for batch_start in range(0, len(self._segment_starts), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            starts = self._segment_starts[batch]
            rows = self._segment_texts[batch]
            roots = np.where(
                starts >= resume_positions.take(rows),
                self._segment_roots[batch],
                self._end,
            )
            self._walk(starts, roots, keys.take(rows), path_edges)
        spans = {row: path_edges[offsets[row] : offsets[row + 1]] for row in prefixes}
        return {row: span.compress(span >= 0) for row, span in spans.items()}

    def _walk(
        self,
        positions: np.ndarray,
        nodes: np.ndarray,
        keys: np.ndarray,
        path_edges: np.ndarray,
    ) -> None:
        """Sample paths from ``nodes`` to their segment ends, filling ``path_edges`` by position."""
        while len(active := np.flatnonzero(nodes != self._end)):
            positions = positions.take(active)
            keys = keys.take(active)
            draws = (mix_bits(keys + positions.view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53
            path_edges[positions] = edges = self._choose(nodes.take(active), draws)
            positions += self._length.take(edges)
            nodes = self._target.take(edges)

    def _lay_out(self, matches: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Build CSR edge arrays from ``(nodes, pieces)`` matches ordered shortest first."""
        degrees = np.bincount(
            np.concatenate([nodes for nodes, _ in matches]), minlength=self._end
        )
        self.first_edge = lengths_to_offsets(degrees)
        self.source = np.repeat(np.arange(self._end, dtype=np.int32), degrees)
        self.piece = np.empty(len(self.source), ID_TYPE)
        write_offsets = self.first_edge[1:].copy()
        for nodes, pieces in matches:
            write_offsets[nodes] = slots = write_offsets.take(nodes) - 1
            self.piece[slots] = pieces

    def _weigh(self, weights: np.ndarray, remaining: np.ndarray) -> None:
        """Sum path weights with the backward algorithm and normalise each node's outgoing edges."""
        log_totals = np.zeros(self._end + 1)
        for start, end in iter_run_ranges(remaining):
            edges = slice(self.first_edge[start], self.first_edge[end])
            scores = weights[edges] + log_totals.take(self._target[edges])
            edge_starts = self.first_edge[start:end] - edges.start
            log_totals[start:end] = np.logaddexp.reduceat(scores, edge_starts)
            weights[edges] = np.minimum(
                scores - log_totals.take(self.source[edges]), _MAX_LOG_PROB
            )
        self.log_prob = weights
        self.log_prob[self.first_edge[:-1][np.diff(self.first_edge) == 1]] = 0
        self._share = np.exp(self.log_prob)
        self._share[self.first_edge[1:] - 1] = np.inf

    def _choose(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select one outgoing edge per node by inverse transform sampling of uniform ``draws``."""
        edges = self.first_edge.take(nodes)
        draws -= self._share.take(edges)
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            draws[pending] = residuals = draws.take(pending) - self._share.take(
                next_edges
            )
            pending = pending[residuals >= 0]
        return edges


def _match_pieces(
    model: PieceModel, data: np.ndarray, positions: np.ndarray, remaining: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(nodes, pieces)`` by length, then byte fallbacks for out-of-vocabulary characters."""
    nodes = np.arange(len(positions))
    states = np.zeros(len(positions), np.int64)
    needs_fallback = np.ones(len(positions), bool)
    length = 0
    while len(nodes):
        states = model.trie.ravel().take(
            states << 8 | data.take(positions.take(nodes) + length)
        )
        length += 1
        pieces = model.piece_at.take(states)
        match_idx = np.flatnonzero(pieces >= 0)
        matched_nodes = nodes.take(match_idx)
        pieces = pieces.take(match_idx)
        needs_fallback[matched_nodes[model.is_character.take(pieces)]] = False
        yield matched_nodes, pieces
        active = np.flatnonzero(
            (states != model.dead_end) & (remaining.take(nodes) > length)
        )
        nodes = nodes.take(active)
        states = states.take(active).astype(np.int64)
    yield np.flatnonzero(needs_fallback), model.byte_ids[
        data[positions[needs_fallback]]
    ]
