"""Convert plain-text transcripts into chat turns in a canonical format."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.role_model import ParsedLines, RoleModel, trace_back
from linkloom.llm.runtime import map_rows
from linkloom.plans.lineage import materialize
from linkloom.plans.skew import broadcast_if_small

CHAT_SCHEMA = (
    "conv_id long, part long,"
    " turns array<struct<role: string, content: string, continued: boolean>>, rendered string"
)
_KEY_COLUMNS = ["conv_id", "part", "digest"]
_KEY_SCHEMA = "conv_id long, part long, digest long"


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing delimiters of a turn. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defuse(self, content: str) -> str:
        """Escape delimiters in ``content`` by inserting a space, to prevent turn injection."""
        for delimiter in (self.opening, self.closing):
            content = content.replace(delimiter, f"{delimiter[:1]} {delimiter[1:]}")
        return content


def format_transcripts(
    transcripts: DataFrame, model: RoleModel, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``(conv_id, part, turns, rendered)`` for each ``(conv_id, text)`` row.

    Roles are inferred by Viterbi decoding, speaker markers are stripped, and turns are rendered. A
    long transcript may span several rows, split at line boundaries and ordered by a ``part`` column.
    Parts are decoded in separate tasks but follow the best path for the whole conversation.
    Concatenating their ``rendered`` values gives the full conversation; a turn that began in an
    earlier part is flagged as ``continued``.

    A null or empty text has no turns and renders as the empty string. A row with a null id or part
    is treated as a separate conversation. Duplicate rows count once and get the same result;
    different texts with the same part number are ordered by hash.
    """
    part_col = F.col("part") if "part" in transcripts.columns else F.lit(0)
    parts_df = transcripts.select(
        F.col("conv_id").cast("long"),
        part_col.cast("long").alias("part"),
        F.xxhash64("text").alias("digest"),
        "text",
    )
    joined_df = parts_df.join(
        broadcast_if_small(_compute_boundary_states(parts_df, model)),
        _KEY_COLUMNS,
        "left",
    )
    return map_rows(
        joined_df.drop("digest"), partial(_format_part, model, template), CHAT_SCHEMA
    )


def _compute_boundary_states(parts_df: DataFrame, model: RoleModel) -> DataFrame:
    """Compute the ``before`` and ``last`` states for each part of a multi-part conversation.

    Each part is first reduced map-side to a small transfer matrix, so only the matrices are
    shuffled to the task that resolves the conversation.
    """
    multipart_ids_df = materialize(
        parts_df.groupBy("conv_id").count().filter("count > 1")
    )
    multipart_df = parts_df.join(
        broadcast_if_small(multipart_ids_df), "conv_id", "semi"
    )

    def compute_transfer_matrix(
        conv_id: int, part: int, digest: int, text: str
    ) -> Iterator[tuple]:
        yield conv_id, part, digest, model.transfer(ParsedLines.of(text)).ravel()

    def resolve_states(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("part", "ascending"), ("digest", "ascending")])
        flat_transfers = rows["transfer"].combine_chunks().flatten().to_numpy()
        first_transfer, *remaining_transfers = flat_transfers.reshape(
            len(rows), *model.transitions.shape
        )
        scores = first_transfer[model.start]
        backpointers = []
        for transfer in remaining_transfers:
            path_scores = scores[:, None] + transfer[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0)
        last_states = trace_back(backpointers, scores.argmax())
        boundary_columns = [
            [model.start, *last_states[:-1]],
            last_states,
            np.arange(len(rows)) < len(rows) - 1,
        ]
        return pa.table(
            [*rows.select(_KEY_COLUMNS).columns, *boundary_columns],
            [*_KEY_COLUMNS, "before", "last", "goes_on"],
        )

    transfers_df = map_rows(
        multipart_df.filter("part IS NOT NULL AND text <> ''"),
        compute_transfer_matrix,
        f"{_KEY_SCHEMA}, transfer array<double>",
    )
    schema = f"{_KEY_SCHEMA}, before long, last long, goes_on boolean"
    return materialize(
        transfers_df.distinct().groupBy("conv_id").applyInArrow(resolve_states, schema)
    )


def _format_part(
    model: RoleModel, template: ChatTemplate, conv_id, part, text, before, last, goes_on
) -> Iterator[tuple]:
    if not text:
        yield conv_id, part, [], ""
        return
    lines = ParsedLines.of(text)
    before = model.start if before is None else before
    parsed_turns = []
    states = model.viterbi(lines, before, last)
    for state, full_line, unmarked_line in zip(states, lines.whole, lines.unmarked):
        role, continued = divmod(state, 2)
        if not continued or not parsed_turns:
            parsed_turns.append((model.roles[role], [], bool(continued)))
        # Skip a turn's opening line if it contains only the speaker marker.
        if continued or unmarked_line:
            parsed_turns[-1][1].append(full_line if continued else unmarked_line)

    rendered, closing = [], f"{template.closing}\n"
    for turn_idx, (role, content, continued) in enumerate(parsed_turns):
        if not continued:
            has_previous_turn = turn_idx > 0 or before != model.start
            rendered.append(
                f"{closing if has_previous_turn else ''}{template.opening}{role}"
            )
        rendered += (f"\n{template.defuse(line)}" for line in content)
    turns = [
        (role, "\n".join(content), continued)
        for role, content, continued in parsed_turns
    ]
    yield conv_id, part, turns, "".join(rendered) + ("" if goes_on else closing)
