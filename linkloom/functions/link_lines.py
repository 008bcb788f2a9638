"""Parse, validate and format link lines of the form ``src: dst dst ...``.

Lines are split on colons. The first field is the source and is not trimmed. The optional second
field contains space-separated targets, and any further fields are ignored. A valid id consists of
an optional sign followed by ASCII digits, and fits in a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_INVALID_TARGET_CHAR_PATTERN = r"[^0-9+\- ]"


def parse_id(token: Column) -> Column:
    """Parse a token as an id, or return null if invalid. A plain cast would accept whitespace."""
    return F.when(token.rlike(_INTEGER_PATTERN), token.try_cast("long"))


def source_id(line: Column) -> Column:
    """Return the source id of a line, or null if it is invalid."""
    return parse_id(_source_token(line))


def parse_target_ids(line: Column) -> Column:
    """Return the target ids of a well-formed line, preserving their order."""
    return _target_tokens(line).try_cast("array<long>")


def is_well_formed(line: Column) -> Column:
    """Check whether the source and all targets of a line are valid ids."""
    return (
        source_id(line).isNotNull()
        & ~_target_text(line).rlike(_INVALID_TARGET_CHAR_PATTERN)
        & F.coalesce(F.forall(parse_target_ids(line), F.isnotnull), F.lit(False))
    )


def first_invalid_token(line: Column) -> Column:
    """Return the first raw source or target token of a malformed line that is not a valid id."""
    tokens = F.concat(F.array(_source_token(line)), _target_tokens(line))
    return F.get(F.filter(tokens, lambda token: parse_id(token).isNull()), 0)


def classify_parse_error(line: Column, invalid_token: Column) -> Column:
    """Return the error code for the first invalid token of a line."""
    return (
        F.when(invalid_token == "", "no_source")
        .when(invalid_token.rlike(_INTEGER_PATTERN), "overflow")
        .when(source_id(line).isNull(), "bad_source")
        .otherwise("bad_target")
    )


def format_link_line(src: Column, dsts: Column) -> Column:
    """Format a source and its targets as a link line. Null or empty ``dsts`` produce ``src:``."""
    return F.concat_ws(
        " ", F.concat(src.cast("string"), F.lit(":")), dsts.cast("array<string>")
    )


def _source_token(line: Column) -> Column:
    return F.substring_index(line, ":", 1)


def _target_text(line: Column) -> Column:
    return F.coalesce(F.get(F.split(line, ":", 3), 1), F.lit(""))


def _target_tokens(line: Column) -> Column:
    return F.array_remove(F.split(_target_text(line), " "), "")
