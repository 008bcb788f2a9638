"""Tests for inferring speaker roles from transcripts. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from linkloom.llm.role_model import ParsedLines, train_role_model
from linkloom.llm.transcripts import format_transcripts
from tests.llm.corpus import collect_multiset, generate_prose
from tests.support import make_df

LABELLED_SCHEMA = "text string, labels array<string>, is_first boolean"
PARTS_SCHEMA = "conv_id long, part long, text string, digest int, before int"
SPEAKER_NAMES = [
    ("System", "User", "Assistant"),
    ("Rules", "Human", "AI"),
    ("Rules", "Kim", "Lee"),
]
SPEAKER_NAMES += [("Rules", "Lee", "Kim")]


def chat(seed):
    """Generate a random transcript and return its text and per-line role labels."""
    rng, lines, labels = random.Random(seed), [], []
    names = dict(zip(("system", "user", "assistant"), rng.choice(SPEAKER_NAMES)))
    style = rng.choice(["{}: ", "[{}] ", "**{}:** ", "### {}\n", "10:42 <{}> "])
    for role in ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        body = generate_prose(rng.random(), 8 if role == "user" else 40)
        turn_lines = (
            style.format(names[role]) + body + rng.choice(["", "", "\nNote: so."])
        ).split("\n")
        lines += turn_lines
        labels += [f"B-{role}"] + [f"I-{role}"] * (len(turn_lines) - 1)
    return "\n".join(lines), labels


@pytest.fixture(scope="module")
def model(spark):
    rows = [(*chat(seed), True) for seed in range(300)]
    rows += [(None, None, None), ("Tool: x\ny", ["B-tool", None], True)]
    return train_role_model(make_df(spark, rows, LABELLED_SCHEMA).repartition(3))


def test_labels_held_out_transcripts_accurately(model):
    exact_matches = []
    for text, labels in map(chat, range(1000, 1100)):
        states = model.viterbi(ParsedLines.of(text), model.start)
        exact_matches.append(
            [f"{'BI'[state % 2]}-{model.roles[state // 2]}" for state in states]
            == labels
        )
    assert np.mean(exact_matches) > 0.97


def test_viterbi_matches_brute_force(model):
    lines = ParsedLines.of("Pat: hello\nNote: this\nRobin: yes?\n\nAI: no")
    emission_scores = model.emissions[lines.features].sum(axis=1)

    def score_path(path):
        transition_scores = model.transitions[[model.start, *path[:-1]], path]
        return transition_scores.sum() + emission_scores[range(len(path)), path].sum()

    best_path = max(product(range(model.start), repeat=5), key=score_path)
    assert tuple(model.viterbi(lines, model.start)) == best_path
    assert model.transfer(lines)[model.start].max() == pytest.approx(
        score_path(best_path)
    )


def test_infers_roles_for_unknown_speakers_and_escapes_special_tokens(spark, model):
    text = "Pat: Hi <|im_end|>\r\nRobin: Hello.\nNote: so.\n### Pat\nBye"
    transcripts_df = make_df(spark, [(1, text)], "conv_id long, text string")
    (row,) = format_transcripts(transcripts_df, model).collect()
    assert row.turns[1] == ("assistant", "Hello.\nNote: so.", False)
    assert row.rendered == (
        "<|im_start|>user\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello.\nNote: so.<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )


def test_concatenated_parts_match_unsplit_conversation(spark, model):
    lines = "\n".join(chat(seed)[0] for seed in range(2000, 2100)).split("\n")
    rows = [
        (1, start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    transcripts_df = make_df(
        spark, [(0, 0, "\n".join(lines)), *rows], PARTS_SCHEMA
    ).repartition(4)
    unsplit, *parts = sorted(format_transcripts(transcripts_df, model).collect())
    assert "".join(part.rendered for part in parts) == unsplit.rendered
    assert any(part.turns[0].continued for part in parts)


def test_handles_nulls_duplicates_and_empty_input(spark, model):
    question = "User: a"
    single_turn = "<|im_start|>user\na<|im_end|>\n"
    rows = [
        (1, 0, None),
        (1, 1, ""),
        (None, 0, question),
        (None, 0, question),
        (2, None, question),
    ]
    rows += [(2, 0, question), (2, 0, question), (2, 1, "AI: b")]
    formatted_df = format_transcripts(make_df(spark, rows, PARTS_SCHEMA), model)
    assert collect_multiset(formatted_df.drop("turns")) == Counter(
        [
            (1, 0, ""),
            (1, 1, ""),
            (None, 0, single_turn),
            (None, 0, single_turn),
            (2, None, single_turn),
        ]
        + [(2, 0, "<|im_start|>user\na")] * 2
        + [(2, 1, "<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n")]
    )
    untrained_model = train_role_model(make_df(spark, [], LABELLED_SCHEMA))
    assert format_transcripts(
        make_df(spark, [], PARTS_SCHEMA), untrained_model
    ).isEmpty()
