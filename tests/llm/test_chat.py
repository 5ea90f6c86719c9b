"""Example-based and round-trip tests for chat windows. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cellmart.llm.chat import (
    CONTROL_STRINGS,
    WindowBudget,
    escape,
    format_windows,
    parse_windows,
    unescape,
)
from cellmart.llm.queries import compute_conversation_digests
from cellmart.operators import skew
from cellmart.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import get_physical_plan, rows_of

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["ordinary", "too large for a task"])
def any_size(request, monkeypatch):
    if request.param != "ordinary":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    turns = [("system", "S"), ("user", "q1"), ("assistant", "a1"), ("user", "q2")]
    turns += [("assistant", "a2"), ("user", "q3"), ("assistant", "long " * 30)]
    df = create_small_dataframe(
        spark, SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)]
    )
    windows = format_windows(df, WindowBudget(window_tokens=20, history_turns=2))
    assert (
        "Python" not in get_physical_plan(windows)
        and get_physical_plan(windows).count("Exchange") == 1
    )
    system = "<|system|>\nS</s>\n"
    a1 = "<|assistant|>\na1</s>\n"
    q2 = "<|user|>\nq2</s>\n"
    a2 = "<|assistant|>\na2</s>\n"
    a3 = f"<|assistant|>\n{'long ' * 30}</s>\n"
    assert [row[1:] for row in rows_of(windows)] == [
        (0, f"{system}<|user|>\nq1</s>\n{a1}{q2}", 20, 0, [{"start": 47, "length": 2}]),
        (4, f"{system}{a1}{q2}{a2}", 20, 3, [{"start": 68, "length": 2}]),
        (5, f"{system}{q2}{a2}<|user|>\nq3</s>\n", 20, 3, []),
        (6, f"{system}{a3}", 39, 1, [{"start": 31, "length": 150}]),
    ]


def test_long_conversation_round_trips_across_blocks(spark, any_size):
    turns = [("system", "Be brief.")]
    turns += [
        (("user", "assistant")[n % 2], generate_text(n, n % 17)) for n in range(400)
    ]
    df = create_small_dataframe(
        spark, SCHEMA, [(1, 37 * n - 99, *turn) for n, turn in enumerate(turns)]
    )
    windows = parse_windows(format_windows(df, WindowBudget(80, 2, 30, block_turns=16)))
    actual = windows.toArrow().sort_by("first_turn").to_pylist()
    assert [
        tuple(turn.values()) for window in actual for turn in window["turns"]
    ] == turns
    assert "".join(w["loss_text"] for w in actual) == "".join(t for _, t in turns[2::2])
    assert all(
        w["n_tokens"] <= 80 and w["text"].count("Be brief.") == 1 for w in actual
    )
    assert {window["repeated_turns"] for window in actual[1:]} == {2, 3}


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, "&#60;", "&#38;", "&#", "$1", *"&#<|>[\n\\"]
    texts = [("".join(rng.choices(fragments, k=6)),) for _ in range(2000)]
    df = create_small_dataframe(spark, "text string", texts).withColumn(
        "escaped", escape("text")
    )
    for text, escaped, restored in rows_of(
        df.withColumn("back", unescape(F.col("escaped")))
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_edge_case_turns_round_trip_in_sort_order(spark, any_size):
    ordered_turns = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "x"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "last"),
        ],
        3: [
            (0, "system", "<|"),
            (0, "system", "|>"),
            (1, "|>\n</s>\n", "</s>\n<|assistant|>\n"),
        ],
        None: [(5, "system", "alone")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    df = create_small_dataframe(spark, SCHEMA, rows).withColumns(
        {"position": F.lit(1), "block": F.lit(2)}
    )
    actual = {row[0]: row[1:5] for row in rows_of(compute_conversation_digests(df))}
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert actual.pop(conv_id) == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    assert not actual


def test_rejects_history_longer_than_block():
    with pytest.raises(ValueError, match="history_turns"):
        WindowBudget(history_turns=5, block_turns=4)
