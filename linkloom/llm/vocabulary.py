"""Batch encoding with a public tokenizer, deduplicating words before tokenizing them.

Texts are split at boundaries that no token crosses. Only segments missing from the worker's cache
are sent to the tokenizer backend, in bulk. The ids are identical to those of the unsplit texts.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkloom.llm.arrays import (
    RaggedArray,
    as_list,
    byte_lookup_table,
    lengths_to_offsets,
    with_prefix,
)
from linkloom.llm.memo import SegmentCache
from linkloom.llm.runtime import BATCH_BYTES, iter_run_ranges

_SEGMENTS_PER_CALL = 512
# Latin, Greek and Cyrillic letters lie below this code point, and none combines with another.
_ALPHABETS_END = 0x530

_BREAKS = b" \n"
_STOPS = b".,"
_LETTERS = byte_lookup_table(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of every non-ASCII space and of SentencePiece's space symbol.
_SPACE_STEMS = byte_lookup_table(b"\x80\x81\x96\x9a\xa0\xc2")
# The protocol buffer field ``normalizer_spec { add_dummy_prefix: false }``.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_PROBE = "It's one of the ways, e.g. in the U.S.A.\nNew  line,\n\n 1,234.50 café über я и 梦 end. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` ``.json`` file or a SentencePiece ``.model``, once per process."""
    return Vocabulary(path)


class Vocabulary:
    """Encodes texts without truncation, padding or adding special tokens such as BOS and EOS.

    Falls back to encoding whole texts if a probe shows that tokens cross word boundaries.
    """

    def __init__(self, path: str) -> None:
        self._library = (
            _SentencePieceBackend(path)
            if path.endswith(".model")
            else _HuggingFaceBackend(path)
        )
        self.size = self._library.size
        self.dtype = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self._memo = SegmentCache(self.dtype)
        probe = self._library.prefix + _PROBE
        segments = as_list(
            _split_at_safe_boundaries(
                RaggedArray.of_bytes(pa.array([probe]))
            ).to_binary()
        )
        probe_ids, *segment_ids = self._library.encode(
            [probe, *map(bytes.decode, segments)]
        )
        self._splits = probe_ids == [
            token_id for ids in segment_ids for token_id in ids
        ]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        segments, text_offsets = self._segments(texts)
        ids = RaggedArray.concat(
            [
                cached_ids.take(indices)
                for cached_ids, indices in self._batches(segments)
            ]
        )
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its token ids."""
        segments, text_offsets = self._segments(texts)
        lengths = [
            cached_ids.lengths.take(indices)
            for cached_ids, indices in self._batches(segments)
        ]
        return np.diff(lengths_to_offsets(np.concatenate(lengths))[text_offsets])

    @cached_property
    def spellings(self) -> pa.Array:
        """The decoded text of each token id. Incomplete UTF-8 sequences decode to U+FFFD."""
        return pa.array(self._library.spellings())

    def _segments(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the segments of all texts and the index of each text's first segment."""
        text_bytes = RaggedArray.of_bytes(with_prefix(texts, self._library.prefix))
        segments = (
            _split_at_safe_boundaries(text_bytes)
            if self._splits and len(text_bytes.values)
            else text_bytes
        )
        return segments, np.searchsorted(segments.offsets, text_bytes.offsets)

    def _batches(
        self, segments: RaggedArray
    ) -> Iterator[tuple[RaggedArray, np.ndarray]]:
        """Yield the token ids of the distinct segments and each segment's index into them.

        Segments are processed in batches of roughly equal byte size.
        """
        for start, end in iter_run_ranges(segments.offsets[:-1] // (2 * BATCH_BYTES)):
            distinct_segments, indices = segments.rows(start, end).distinct()
            ids, rows = self._memo.recall(
                RaggedArray.of_bytes(distinct_segments), self._encode_anew
            )
            yield ids, rows.take(indices)

    def _encode_anew(self, segments: RaggedArray) -> RaggedArray:
        texts = segments.to_binary().cast(pa.large_string())
        parts = [RaggedArray.of_lengths(np.zeros(0, self.dtype), [])]
        for start in range(0, len(texts), _SEGMENTS_PER_CALL):
            encoded = self._library.encode(
                as_list(texts.slice(start, _SEGMENTS_PER_CALL))
            )
            ids = np.fromiter(chain.from_iterable(encoded), self.dtype)
            parts.append(RaggedArray.of_lengths(ids, list(map(len, encoded))))
        return RaggedArray.concat(parts)


def _split_at_safe_boundaries(texts: RaggedArray) -> RaggedArray:
    """Split UTF-8 texts into segments at word boundaries.

    Splits before a space or newline that follows a visible character, and before a period or comma
    that follows an ASCII letter.
    """
    data = texts.values
    positions = np.flatnonzero(
        reduce(np.logical_or, (data == byte for byte in _BREAKS + _STOPS))
    )
    prev_byte = data.take(positions - 1, mode="clip")
    second_prev_byte = data.take(positions - 2, mode="clip")
    follows_visible = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_SPACE_STEMS.take(second_prev_byte)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _LETTERS.take(prev_byte) | (
        follows_visible & (data.take(positions) <= 0x20)
    )
    is_boundary[texts.offsets] = True
    return RaggedArray(data, np.flatnonzero(is_boundary))


class _HuggingFaceBackend:
    prefix = ""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

        # Normalization and pre-tokenization dominate encoding time. A plain word is never split and
        # is normalized letter by letter, so precompute each letter's normalized form.
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        word_prefix = self._prepared(" a").removesuffix("a")
        letters = [
            chr(code_point)
            for code_point in range(_ALPHABETS_END)
            if chr(code_point).isalpha()
        ]
        if not self._prepared(" a") or any(
            content.strip().isalpha() for content in added_tokens
        ):
            letters = []
        normalized = {
            letter: self._prepared(f" a{letter}a")[len(word_prefix) + 1 : -1]
            for letter in letters
        }
        self._rewriting = str.maketrans({" ": word_prefix, **normalized})
        plain_letters = "".join(letter for letter in letters if normalized[letter])
        self._is_plain = re.compile(
            f" [{plain_letters}]+" if plain_letters else "(?!)"
        ).fullmatch

    def encode(self, texts: list[str]) -> list[list[int]]:
        plain_matches = list(map(self._is_plain, texts))
        fallback_texts = [
            text for text, is_plain in zip(texts, plain_matches) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._rewriting
        return [
            (
                [token.id for token in tokenize(text.translate(translation_table))]
                if is_plain
                else next(encodings).ids
            )
            for text, is_plain in zip(texts, plain_matches)
        ]

    def _prepared(self, word: str) -> str:
        """Normalize and pre-tokenize ``word``. Return an empty string unless it yields one piece."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = word if normalizer is None else normalizer.normalize_str(word)
        pieces = (
            [(word,)] if pre_tokenizer is None else pre_tokenizer.pre_tokenize_str(word)
        )
        return pieces[0][0] if len(pieces) == 1 else ""

    def spellings(self) -> list[str]:
        return self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self.size)]
        )


class _SentencePieceBackend:
    prefix = ""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        # The model's dummy prefix (a leading space) must apply only to a text's first segment.
        proto = self._model.serialized_model_proto() + _NO_DUMMY_PREFIX
        no_prefix_model = SentencePieceProcessor(model_proto=proto)
        if no_prefix_model.encode(" a") == self._model.encode("a"):
            self.prefix, self._model = " ", no_prefix_model

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def spellings(self) -> list[str]:
        return self._model.decode(
            [[token_id] for token_id in range(self.size)], num_threads=1
        )
