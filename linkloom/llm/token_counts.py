"""Count the tokens in each document using a public tokenizer."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.runtime import Columns, map_texts, select_texts
from linkloom.llm.vocabulary import load_vocabulary


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each ``(doc_id, text)`` row, without a shuffle.

    Texts are encoded in batches of equal byte size, and tasks output only the counts. Long texts
    are split at token boundaries and processed across several batches.

    A null or empty text has 0 bytes and 0 tokens. Duplicate rows and null ids are preserved.

    Args:
        tokenizer: Path to a ``.json`` or ``.model`` file, which must exist on every executor.
    """

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": load_vocabulary(tokenizer).count(batch["text"]),
        }

    return map_texts(
        select_texts(documents),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
