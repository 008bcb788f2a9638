"""Detect license notices by exact phrase matching and by template containment in text blocks.

Template matching is an exact set-similarity join with prefix, length and positional filters
(C. Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only Spark's
built-in functions are used.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.runtime import stage_to_storage, select_texts

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# License names mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive sentences from the standard notices of common licenses, mapped to their labels.
TEMPLATES = {
    "All rights reserved.": "all-rights-reserved",
    "Affero General Public License": "agpl",
    "Apache License, Version 2": "apache",
    "you may not use this file except in compliance with the License."
    " You may obtain a copy of the License at": "apache",
    "Redistribution and use in source and binary forms, with or without modification,"
    " are permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "CC0 Public Domain Dedication": "cc0",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose"
    " with or without fee is hereby granted": "isc",
    "Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain. Anyone is free to"
    " copy, modify, publish, use, compile, sell, or distribute this software": "unlicense",
}

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_INDEX_SCHEMA = (
    "array<struct<token: int, template_place: int, template: int, label: string, needed: int,"
    " template_tokens: array<int>>>"
)


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Scan for license notices and return one result row per ``(doc_id, text)`` input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Blocks
    are sliding windows of ``2 * stride`` words with step ``stride``, so a notice of up to
    ``stride`` words fits within one block regardless of line breaks. A block matches a template if
    it contains at least a ``threshold`` fraction of the template's distinct words.

    * ``n_words``: word count. ``n_base``: number of phrase matches.
    * ``first_word``, ``last_word``: minimum and maximum start position of a phrase match, or null.
    * ``base_labels``: sorted labels of the phrase matches.
    * ``matches``: ``(first_word, template, label, containment)`` for each block-template match,
      where ``template`` is the template's index in ``templates``.
    * ``labels``: union of the phrase and template labels.
    * ``score``: 1 if a phrase matches, otherwise the highest containment, or 0 with no matches.

    Null or empty texts have no words or matches. Duplicate rows and null ids are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not {threshold}."
        )
    if (
        not phrases
        or not templates
        or not all(map(_tokenize_words, [*phrases, *templates]))
    ):
        raise ValueError(
            "Phrases and templates are needed, each with at least one word."
        )
    if max(len(_tokenize_words(text)) for text in templates) > stride:
        raise ValueError(
            f"A template has more than {stride} words; choose a longer stride."
        )
    vocabulary = sorted({word for text in templates for word in _tokenize_words(text)})
    scanned_df = stage_to_storage(
        _scan(documents, phrases, vocabulary, stride), "license-words"
    )
    matches_df = _find_matching_blocks(
        scanned_df, templates, _sort_by_frequency(scanned_df, vocabulary), threshold
    )
    first_word = (F.col("block") * stride).alias("first_word")
    match = F.struct(first_word, "template", "label", "containment")
    row_matches_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    joined_df = scanned_df.join(row_matches_df, "row", "left")
    return joined_df.withColumn("matches", F.coalesce("matches", F.array())).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "sort_array(array_distinct(places.label)) AS base_labels",
        "sort_array(array_union(places.label, matches.label)) AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
        "matches",
    )


def _tokenize_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _scan(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: list[str], stride: int
) -> DataFrame:
    """Extract phrase matches (``places``) and each stride's template words in a single pass."""
    lowercased = F.translate("text", _UPPER_CASE, _UPPER_CASE.lower())
    tokenized_df = select_texts(documents).select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    words = F.col("words")

    def extract_template_words(start: Column) -> Column:
        template_words = F.filter(
            F.slice(words, start, stride), lambda word: word.isin(vocabulary)
        )
        return F.array_distinct(template_words)

    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(stride))
    return tokenized_df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).alias("n_words"),
        F.concat(
            *(_find_phrase_matches(words, *phrase) for phrase in phrases.items())
        ).alias("places"),
        F.transform(starts, extract_template_words).alias("strides"),
    )


def _find_phrase_matches(words: Column, phrase: str, label: str) -> Column:
    """Return ``(start, label)`` for each exact occurrence of ``phrase`` in ``words``."""
    phrase_words = _tokenize_words(phrase)
    first_pos = F.array_position(words, phrase_words[0]).cast("int")

    def matches_at(pos: Column) -> Column:
        first_word_matches = F.element_at(words, pos) == phrase_words[0]
        return first_word_matches & (
            F.slice(words, pos, len(phrase_words)) == F.lit(phrase_words)
        )

    starts = F.when(
        first_pos > 0, F.filter(F.sequence(first_pos, F.size(words)), matches_at)
    )
    return F.transform(
        starts.otherwise(F.array()),
        lambda pos: F.struct((pos - 1).alias("start"), F.lit(label).alias("label")),
    )


def _sort_by_frequency(scanned_df: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template words by the number of corpus strides that contain them, rarest first."""
    words_df = scanned_df.select(F.explode(F.flatten("strides")).alias("word"))
    counts = dict(words_df.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: counts.get(word, 0))


def _find_matching_blocks(
    scanned_df: DataFrame,
    templates: Mapping[str, str],
    ranked_words: list[str],
    threshold: float,
) -> DataFrame:
    """Return ``(row, block, template, label, containment)`` for blocks that meet the threshold.

    A token is a word's index in ``ranked_words``. If two sorted sets share ``needed`` tokens, the
    first common token must be followed by at least ``needed - 1`` more in both. The prefix, length
    and positional filters follow from this. Each pair is verified once, at that first token.
    """
    entries = _build_prefix_index(templates, ranked_words, threshold)
    indexed_words = sorted({ranked_words[entry["token"]] for entry in entries})
    min_overlap = min(entry["needed"] for entry in entries)
    # Spark map lookups are linear scans, so put the most frequent words first.
    frequent_first = {
        word: rank for rank, word in reversed(list(enumerate(ranked_words)))
    }
    ranks = _typed_literal(frequent_first, "map<string, int>")

    block_starts_expr = "sequence(1, greatest(size(strides) - 1, 1))"
    blocks_expr = f"transform({block_starts_expr}, n -> flatten(slice(strides, n, 2)))"
    tokens = F.sort_array(
        F.array_distinct(F.transform("words", lambda word: ranks[word]))
    )
    prefix_expr = f"slice(tokens, 1, greatest(size(tokens) - {min_overlap - 1}, 0))"
    probes_df = (
        scanned_df.selectExpr("row", f"posexplode({blocks_expr}) AS (block, words)")
        .filter(F.exists("words", lambda word: word.isin(indexed_words)))
        .select("row", "block", tokens.alias("tokens"))
        .selectExpr("*", f"posexplode({prefix_expr}) AS (place, token)")
    )
    return (
        probes_df.join(
            F.broadcast(_create_index_df(scanned_df.sparkSession, entries)), "token"
        )
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - place, size(template_tokens) - template_place) >= needed"
        )
        .withColumn("shared", F.array_intersect("tokens", "template_tokens"))
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .withColumn("containment", F.size("shared") / F.size("template_tokens"))
        .select("row", "block", "template", "label", "containment")
    )


def _build_prefix_index(
    templates: Mapping[str, str], ranked_words: list[str], threshold: float
) -> list[dict]:
    """Index each template's rarest tokens, at least one of which must appear in any match."""
    ranks = {word: rank for rank, word in enumerate(ranked_words)}
    entries = []
    for template_id, (text, label) in enumerate(templates.items()):
        tokens = sorted({ranks[word] for word in _tokenize_words(text)})
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        metadata = {
            "template": template_id,
            "label": label,
            "needed": min_overlap,
            "template_tokens": tokens,
        }
        for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1]):
            entries.append({"token": token, "template_place": pos, **metadata})
    return entries


def _create_index_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Create the prefix index DataFrame, whose size is bounded by the templates, not the corpus."""
    return spark.range(1, numPartitions=1).select(
        F.inline(_typed_literal(entries, _INDEX_SCHEMA))
    )


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
