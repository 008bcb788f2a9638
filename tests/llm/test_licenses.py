"""Test license findings against a brute-force comparison of every block and template."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from linkloom.llm import queries
from linkloom.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_multiset,
    make_documents_df,
    generate_prose,
    read_sample_rows,
)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_findings(text, threshold=Fraction(4, 5)):
    words = split_license_words(text)
    phrase_hits = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    matches = []
    for template_id, (template, label) in enumerate(TEMPLATES.items()):
        template_words = set(split_license_words(template))
        for start in range(0, max(len(words) - 32, 1), 32):
            containment = Fraction(
                len(template_words.intersection(words[start : start + 64])),
                len(template_words),
            )
            if containment >= threshold:
                matches.append((start, template_id, label, float(containment)))
    starts = [start for start, _ in phrase_hits]
    base_labels = {label for _, label in phrase_hits}
    return (
        len(words),
        len(phrase_hits),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {match[2] for match in matches})),
        1.0 if phrase_hits else max((match[3] for match in matches), default=0.0),
        tuple(sorted(matches)),
    )


def make_corrupted_notices(seed):
    """Generate synthetic prose interleaved with license notices that have random words dropped."""
    rng, parts = random.Random(seed), []
    for template in rng.sample([*TEMPLATES, *PHRASES], 4):
        retained_words = (word for word in template.split() if rng.random() > 0.15)
        parts += [
            generate_prose(rng.random(), rng.randint(0, 70)),
            rng.choice([" ", "\n * "]).join(retained_words),
        ]
    return "\n".join(parts)


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, make_corrupted_notices(seed)) for seed in range(60)),
    ]
    rows += [(50, "cc CC-by_cc by; MIT licenseé mit mit LICENSE"), (51, "apache")]
    findings = scan_licenses(
        make_documents_df(spark, rows), threshold=float(threshold)
    ).collect()
    actual = [
        (*r[:5], ",".join(r[5]), ",".join(r[6]), r.score, tuple(r.matches))
        for r in findings
    ]
    expected = [
        (doc_id, *expected_findings(text, Fraction(threshold))) for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_detects_line_wrapped_notice_without_license_name(spark, capsys):
    header = (
        "# Permission is hereby granted, free of charge, to anyone obtaining\n"
        "# a copy of this software and associated documentation files"
    )
    findings_df = scan_licenses(
        make_documents_df(spark, [(1, f"{generate_prose(1, 55)}\n{header}")])
    )
    assert collect_multiset(
        findings_df.selectExpr("n_base", "array_join(labels, ',')")
    ) == {(0, "mit"): 1}
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", capsys.readouterr().out)


def test_empty_input_returns_no_rows(no_documents):
    assert scan_licenses(no_documents).isEmpty()


def test_license_findings_on_sample_corpus(spark, medium_site):
    expected = Counter(
        (doc_id, *expected_findings(text)[:-1])
        for doc_id, text in read_sample_rows(medium_site)
    )
    assert (
        collect_multiset(queries.license_findings(spark, medium_site).drop("matches"))
        == expected
    )
