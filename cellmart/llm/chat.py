"""Format conversations as training windows with loss masks, using only DataFrame functions.

Each turn is rendered as ``<|role|>\\n`` + text + ``</s>\\n``. Conversations over the token budget
are split at turn boundaries. Each window repeats the system turn and some recent history. Only new
assistant messages contribute to a window's loss, so each is trained on exactly once.

Turns are only collected in blocks of bounded size. Typical conversations are shuffled once. A
conversation too large for one task is numbered in buckets, and its blocks are spread across tasks.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.operators.sequences import LagLeadWindow, apply_ordered_transform

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# Special-token markers from this chat template and from others that tokenizers recognize.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TOKENS_PER_MARKER = 2

_TURN_BUCKET_SIZE = 4096
_MAX_LONG = 2**63 - 1
_SYSTEM_TEXT_EXPR = "if(role = 'system', text, NULL)"
_CHAR_REFERENCES = {control[0]: f"&#{ord(control[0])};" for control in CONTROL_STRINGS}


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a training window and on the history it repeats."""

    window_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    # Maximum number of turns before a new window is forced, which bounds the data per task.
    block_turns: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns <= self.block_turns or self.block_turns < 1:
            raise ValueError(
                "block_turns must be positive, and history_turns from 0 up to it"
            )


def escape(text: Column | str) -> Column:
    """Replace the first character of each control string with a numeric character reference."""
    escaped = F.replace(text, F.lit("&#"), F.lit("&#38;#"))
    for char, reference in _CHAR_REFERENCES.items():
        suffix_pattern = "|".join(
            re.escape(control[1:]) for control in CONTROL_STRINGS if control[0] == char
        )
        escaped = F.regexp_replace(
            escaped, f"{re.escape(char)}(?={suffix_pattern})", reference
        )
    return escaped


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    for char, reference in (*_CHAR_REFERENCES.items(), ("&", "&#38;")):
        text = F.replace(text, F.lit(reference), F.lit(char))
    return text


def rough_tokens(text: Column) -> Column:
    """Estimate tokens without a tokenizer: one per symbol or run of up to eight alphanumerics."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,8}|\S"))


def format_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = rough_tokens,
) -> DataFrame:
    """Convert turns ``(conv_id, turn, role, text)`` into one row per training window.

    The output columns are ``conv_id``; ``first_turn``, the zero-based position of the first new
    turn; ``text``; ``n_tokens``; ``repeated_turns``, the number of leading context-only turns; and
    ``loss_spans``, each with a zero-based ``start`` and a ``length`` in code points. The first turn
    is the system turn if its role is ``system``. Turns are never truncated: one that does not fit
    alongside the system turn gets its own window, whose ``n_tokens`` exceeds the budget.

    Turns are sorted by turn number (nulls last), then role and text. A null role or text is treated
    as an empty string. Duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored.
    """

    def build_windows(df: DataFrame, window: LagLeadWindow) -> DataFrame:
        numbered = _number_turns_bucketed(df) if window.split else _number_turns(df)
        escaped = numbered.withColumns(
            {name: escape(name) for name in ("role", "text")}
        )
        return _split_into_windows(escaped, budget, count_tokens)

    non_null_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    return apply_ordered_transform(
        conversations.select("conv_id", "turn", *non_null_cols),
        "conv_id",
        build_windows,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` (role and text) and the ``loss_text`` of its loss spans."""

    def parse_turn(rendered: Column) -> Column:
        role = F.substring_index(
            F.substr(rendered, F.lit(len(ROLE_START) + 1)), ROLE_END, 1
        )
        text = F.substring_index(rendered, ROLE_END, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substr(F.col("text"), span["start"] + 1, span["length"]))

    rendered_turns = F.split("text", re.escape(TURN_END))
    new_turns = F.filter(
        rendered_turns,
        lambda rendered, i: (i >= F.col("repeated_turns")) & (rendered != ""),
    )
    loss_text = F.array_join(F.transform("loss_spans", extract_span_text), "")
    return windows.withColumns(
        {"turns": F.transform(new_turns, parse_turn), "loss_text": loss_text}
    )


def _split_into_windows(
    numbered: DataFrame, budget: WindowBudget, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    def build_turn_struct(position: Column, role: Column, text: Column) -> Column:
        tokens = count_tokens(text).cast("long") + 2 * TOKENS_PER_MARKER
        fields = {"position": position, "role": role, "text": text, "tokens": tokens}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # Replicate each block's last turns into the next block as history. The first turn of each
    # block carries the system turn.
    block_size = budget.block_turns
    position = F.col("position")
    block_ids_expr = f"sequence(position DIV {block_size}, (position + {budget.history_turns}) DIV {block_size})"
    system_turn = build_turn_struct(
        F.lit(0).cast("long"), F.lit("system"), escape("system")
    )
    turns = numbered.select(
        "conv_id",
        F.explode(F.expr(block_ids_expr)).alias("block"),
        build_turn_struct(position, F.col("role"), F.col("text")).alias("turn"),
        F.when((position % block_size == 0) & F.isnotnull("system"), system_turn).alias(
            "system"
        ),
    )
    turn_tokens = F.expr("if(turn.position = 0 AND system IS NOT NULL, 0, turn.tokens)")
    running_window = Window.partitionBy("conv_id", "block").orderBy("turn.position")
    turn_with_sums = F.struct(
        "turn", (F.col("after") - turn_tokens).alias("before"), "after"
    )
    blocks = (
        turns.withColumn("after", F.sum(turn_tokens).over(running_window))
        .groupBy("conv_id", "block")
        .agg(
            F.sort_array(F.collect_list(turn_with_sums)).alias("sums"),
            F.max("system").alias("system"),
        )
    )
    windows = blocks.withColumn("spans", _choose_spans(budget)).select(
        "conv_id", F.inline(F.transform("spans", _build_window))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.array_join(F.transform("turns", _render_turn), "").alias("text"),
        F.expr("aggregate(turns.tokens, 0L, (sum, tokens) -> sum + tokens)").alias(
            "n_tokens"
        ),
        F.expr("size(filter(turns.position, n -> n < first_turn))").alias(
            "repeated_turns"
        ),
        _loss_spans().alias("loss_spans"),
    )


def _number_turns(turns: DataFrame) -> DataFrame:
    """Add each turn's consecutive ``position`` and its conversation's ``system`` text, if any."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    system_text = F.first(F.expr(_SYSTEM_TEXT_EXPR)).over(turn_window)
    position = F.row_number().over(turn_window).cast("long") - 1
    return turns.withColumns({"position": position, "system": system_text})


def _number_turns_bucketed(df: DataFrame) -> DataFrame:
    """Number turns like ``_number_turns``, using per-bucket row numbers plus bucket offsets."""
    bucket_id = F.coalesce(F.floor(F.col("turn") / _TURN_BUCKET_SIZE), F.lit(_MAX_LONG))
    turns = df.withColumn("stretch", F.struct("conv_id", bucket_id.alias("number")))
    sortable_turn = F.struct("turn", "role", F.expr(_SYSTEM_TEXT_EXPR).alias("system"))
    running_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.number")
    bucket_offsets = (
        turns.select("stretch", sortable_turn.alias("opening"))
        .groupBy("stretch")
        .agg(F.count("*").alias("turns"), F.min("opening").alias("opening"))
        .select(
            "stretch",
            (F.sum("turns").over(running_window) - F.col("turns")).alias(
                "turns_before"
            ),
            F.first("opening.system").over(running_window).alias("system"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("stretch").orderBy("turn", "role", "text")
    )
    position = F.col("turns_before") + row_number - 1
    return turns.join(bucket_offsets, "stretch").withColumn("position", position)


def _choose_spans(budget: WindowBudget) -> Column:
    """Pack turns into windows greedily, using prefix sums to count the tokens in a range."""
    available_tokens = budget.window_tokens - F.coalesce("system.tokens", F.lit(0))

    def assign_turn(spans: Column, current: Column) -> Column:
        def can_start_window(candidate: Column) -> Column:
            distance = current["turn"]["position"] - candidate["turn"]["position"]
            return (distance == 0) | (
                distance.between(1, budget.history_turns)
                & (current["before"] - candidate["before"] <= budget.history_tokens)
                & (current["after"] - candidate["before"] <= available_tokens)
            )

        start_offset = F.try_element_at(spans, F.lit(-1))["before"]
        fits = (current["after"] - start_offset <= available_tokens) | (
            current["before"] == start_offset
        )
        oldest = F.filter("sums", can_start_window)[0]
        new_span = F.struct(
            oldest["turn"]["position"].alias("oldest"),
            current["turn"]["position"].alias("first_turn"),
            oldest["before"].alias("before"),
        )
        return F.when(fits, spans).otherwise(F.concat(spans, F.array(new_span)))

    new_turns = F.expr(
        f"filter(sums, one -> one.turn.position >= block * {budget.block_turns})"
    )
    empty_spans = F.array().cast(
        "array<struct<oldest: long, first_turn: long, before: long>>"
    )
    return F.aggregate(new_turns, empty_spans, assign_turn)


def _build_window(span: Column, number: Column) -> Column:
    end = F.coalesce(F.get("spans", number + 1)["first_turn"], F.lit(_MAX_LONG))
    turns = F.filter(
        "sums.turn", lambda turn: turn["position"].between(span["oldest"], end - 1)
    )
    system_prefix = F.array_compact(
        F.array(F.when(span["oldest"] > 0, F.col("system")))
    )
    return F.struct(
        span["first_turn"].alias("first_turn"),
        F.concat(system_prefix, turns).alias("turns"),
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(ROLE_START), turn["role"], F.lit(ROLE_END), turn["text"], F.lit(TURN_END)
    )


def _loss_spans() -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["written"] + F.length(turn["role"]) + len(ROLE_START + ROLE_END)
        length = F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        is_target = (turn["role"] == "assistant") & (
            turn["position"] >= F.col("first_turn")
        )
        spans = F.when(is_target, F.concat(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(
            (start + length + len(TURN_END)).alias("written"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("written"), empty_spans.alias("spans"))
    return F.aggregate(
        "turns", initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
