"""Check search term corrections against a brute-force all-pairs comparison on synthetic typos."""

import random

from linkloom.operators.spelling import find_similar_terms, suggest_term_corrections
from tests.brute_force import levenshtein
from tests.support import make_df, make_pages_df, collect_sorted_rows

ALPHABET = "ab \U0001f600"


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_finds_all_terms_within_edit_distance_at_any_length(spark):
    rng = random.Random(0)
    vocabulary = {
        "".join(rng.choices(ALPHABET, k=size)) for size in [*range(1, 30), 70]
    }
    query_terms = {
        add_typos(rng, text) for text in sorted(vocabulary) for _ in range(12)
    }
    distances = ((a, b, levenshtein(a, b)) for a in query_terms for b in vocabulary)
    matches_df = find_similar_terms(
        make_df(spark, list(zip(query_terms)), "term string"),
        make_df(spark, list(zip(vocabulary)), "suggestion string"),
        max_edits=2,
    )
    assert collect_sorted_rows(matches_df.distinct()) == sorted(
        row for row in distances if row[2] <= 2
    )


def test_suggestions_rank_by_edit_distance_then_request_count_then_alphabetically(
    spark,
):
    pages = make_pages_df(spark, enumerate(["cart", "card", "card", "care", "barn"]))
    terms = [
        "cart",
        "card",
        "care",
        "barn",
        "barn",
        "carx",
        "carx",
        "xart",
        "zarz",
        "q",
        "",
        None,
    ]
    requests = make_df(
        spark, [*enumerate(terms), (0, "cart"), (5, "carx")], "search_requests"
    )
    assert collect_sorted_rows(suggest_term_corrections(requests, pages)) == [
        ("carx", 2, "card", 1, 2),
        ("q", 1, None, None, None),
        ("xart", 1, "cart", 1, 1),
        ("zarz", 1, "barn", 2, 1),
    ]
