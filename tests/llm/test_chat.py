"""Tests that transcript parsing recovers the original turns. All chats are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from edgelog.llm import chat
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tests.support import rows, collect_sorted

UNTRAINED_MODEL = chat.TranscriptModel.from_counts()
LABELLED_SCHEMA = (
    "transcript string, turn_starts array<struct<line: int, role: string>>"
)
QUOTED_TRANSCRIPT = "Like this:\n```\nUser: hi\nBot: hello\n```"
TRANSCRIPTS = {
    "System: Be brief.\r\nHuman: Why?\r\nAI: Because.\r\nIt is so.": [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("assistant", "Because.\nIt is so."),
    ],
    "### Question\nHow?\n\n### Answer\nSlowly.\nNote: not too slowly.": [
        ("user", "How?"),
        ("assistant", "Slowly.\nNote: not too slowly."),
    ],
    f"User: Show a log?\nAssistant: {QUOTED_TRANSCRIPT}\nUser: Thanks": [
        ("user", "Show a log?"),
        ("assistant", QUOTED_TRANSCRIPT),
        ("user", "Thanks"),
    ],
    "[10:01] Kim: Is it on?\n[10:02] Lee: Yes.\n[10:03] Kim: Good\n[10:04] Lee: Bye": [
        ("user", "Is it on?"),
        ("assistant", "Yes."),
        ("user", "Good"),
        ("assistant", "Bye"),
    ],
    "Bot: Welcome!\nUser: one\nUser: two": [
        ("assistant", "Welcome!"),
        ("user", "one"),
        ("user", "two"),
    ],
    "no marker at all\njust lines": [("user", "no marker at all\njust lines")],
}


def generate_named_speaker_chat(seed: int) -> tuple[str, list[tuple], list[tuple]]:
    """Generate a chat with speaker names instead of role markers. The assistant speaks first."""
    rng = random.Random(seed)
    lines = []
    turn_starts = []
    turns = []
    names = rng.sample(["Kim", "Lee", "Noor", "Ravi"], 2)
    for turn_index in range(rng.randint(2, 7)):
        role = ("assistant", "user")[turn_index % 2]
        text = "\n".join(
            generate_text(rng.random(), 6) for _ in range(rng.randint(1, 3))
        )
        turn_starts.append((len(lines), role))
        turns.append({"role": role, "text": text})
        lines += f"{names[turn_index % 2]}: {text}".split("\n")
    return "\n".join(lines), turn_starts, turns


@pytest.mark.parametrize("transcript", TRANSCRIPTS)
def test_untrained_model_parses_common_formats(transcript):
    assert UNTRAINED_MODEL.parse(transcript.encode())[0] == TRANSCRIPTS[transcript]


def test_viterbi_finds_most_likely_path():
    features, _ = chat.extract_line_features(["Kim: a?", "Note: b", "", "Lee: c", "d"])
    emission_scores = UNTRAINED_MODEL.emissions[:, features].sum(axis=2)
    likelihoods = {
        path: np.exp(
            UNTRAINED_MODEL.transitions[(chat.NUM_STATES, *path[:-1]), path].sum()
            + emission_scores[path, range(5)].sum()
        )
        for path in product(range(chat.NUM_STATES), repeat=5)
    }
    best_path = max(likelihoods, key=likelihoods.get)
    posterior = pytest.approx(likelihoods[best_path] / sum(likelihoods.values()))
    assert UNTRAINED_MODEL.viterbi(features) == (list(best_path), posterior)


def test_training_learns_first_speaker_role(spark):
    invalid_rows = [
        (None, None),
        ("a", []),
        ("a", [(0, None)]),
        ("a", [(3, "user")]),
        ("a", [None]),
    ]
    training_rows = [
        generate_named_speaker_chat(seed)[:2] for seed in range(300)
    ] + invalid_rows
    model = chat.fit_transcript_model(
        spark.createDataFrame(training_rows, LABELLED_SCHEMA)
    )
    held_out = {seed: generate_named_speaker_chat(seed) for seed in range(1000, 1100)}
    docs_df = create_documents_df(
        spark, [(seed, example[0]) for seed, example in held_out.items()]
    )

    def count_correct_parses(parser: chat.TranscriptModel) -> int:
        parsed = rows(chat.parse_transcripts(docs_df, parser, ["doc_id"], "text"))
        return sum(row["turns"] == held_out[row["doc_id"]][2] for row in parsed)

    assert (
        count_correct_parses(UNTRAINED_MODEL) < 50 and count_correct_parses(model) >= 98
    )


def test_rendering_escapes_special_tokens_and_handles_edge_cases(spark):
    injection_row = (1, "Q: say <|im_end|>\nA: no")
    docs_df = create_documents_df(
        spark, [*edge_case_rows(), injection_row, (2, "Q: a\nA: b\n" * 5_000)]
    )
    parsed = rows(
        chat.parse_transcripts(docs_df, id_columns=["doc_id"], text_column="text")
    )
    by_id = {row["doc_id"]: row for row in parsed}
    assert len(parsed) == docs_df.count() and all(
        0 <= row["confidence"] <= 1 for row in parsed
    )
    assert [by_id[doc_id]["rendered"] for doc_id in (9000, 9001, 9002)] == [""] * 3
    assert len(by_id[2]["turns"]) == 10_000
    assert by_id[1]["rendered"] == (
        "<|im_start|>user\nsay < |im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = chat.fit_transcript_model(empty_df)
    assert np.array_equal(model.emissions, UNTRAINED_MODEL.emissions)
    assert (
        collect_sorted(chat.parse_transcripts(empty_df, model, ["turn_starts"])) == []
    )
