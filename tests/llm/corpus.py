"""Helpers and edge-case rows for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkloom.llm.vocabulary import resolve_tokenizer_path
from tests.support import make_df

# The standard columns, plus some whose names collide with the operators' internal columns.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row int, key int,"
    " digest int, shard int, rank int, words int, kept int, label int, `odd. name` int"
)

_SYLLABLES = (
    "an be co di el fa go hu in ka lo me na or pi qua re sto ti un ver wh".split()
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words; different seeds share no passages."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


EDGE_CASE_ROWS = [
    (-(2**63), generate_prose(1, 70)),
    (0, None),
    (1, ""),
    (2, " \t\r\n\x0b\x0c "),
    (3, "One"),
    (4, "Two  WORDS\n"),
    (5, "ÉCOLE İ K ΟΔΟΣ é  x  　y \x00\x1c\x85 \U0001f600 梦。▁ ▁a"),
    (6, "It's <|endoftext|> or<|startoftext|>, isn't it?\r\n\r\n  Yes."),
    (7, generate_prose(2, 80)),
    (7, generate_prose(2, 80)),
    (7, generate_prose(3, 90)),
    (None, generate_prose(4, 60)),
    (None, None),
    (8, "x" * 3000),
    (9, "the same line again\n" * 40),
    (2**63 - 1, generate_prose(5, 30_000)),
]


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples; the other columns are null."""
    return make_df(spark, rows, SCHEMA).repartition(3)


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    records = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(record.values()) for record in records]


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def sort_in_corpus_order(rows):
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


@cache
def library_encoder(name: str):
    """Return a function that encodes a whole text with the tokenizer's native library."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
