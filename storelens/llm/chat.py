r"""Chat formatting: split conversations into training windows of whole turns within a token budget.

A turn is serialized as ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by inserting a backslash between any
``<`` and ``|`` separated by zero or more backslashes, so it can never contain a marker and the escaping is reversible.
Roles are URL-encoded for the same reason.

Window boundaries are derived from prefix sums of the turns' token counts. To avoid loading a long conversation into
one task, prefix sums are computed per slice (a range of turn numbers) and windows per section (a range of tokens).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from storelens.functions.expressions import bind
from storelens.llm.columns import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Covers both markers and the role, assuming the tokenizer has no special tokens for the markers.
TURN_OVERHEAD_TOKENS = 16
BUDGETS_PER_SECTION = 32
_SLICE_BITS = 12
_MARGIN = 1.05


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count of a text conservatively.

    Counts one token per three ASCII letters of a word, one per other non-whitespace character, and half a token per
    UTF-8 continuation byte. With the safety margin, this is slightly more than a 50,000-token BPE vocabulary needs
    for unseen words and scripts. Typical English needs about half as many.
    """
    piece_count = regexp_count(text, lit(r"[A-Za-z]{1,3}|\S"))
    return ceil(_MARGIN * (piece_count + (octet_length(text) - F.length(text)) / 2))


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window back into an array of ``(role, text)`` turns."""

    def parse_turn(block: Column) -> Column:
        return bind(
            split(substr(block, lit(len(TURN_START) + 1)), "\n", 2),
            lambda parts: struct(
                url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_targets(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def format_windows(
    conversations: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turn_tokens: int = TURN_OVERHEAD_TOKENS,
    section_budgets: int = BUDGETS_PER_SECTION,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of at most ``budget`` tokens.

    Each turn appears as a new turn in exactly one window. Later windows start with repeated context: the initial
    system turn, if any, and as many immediately preceding turns as fit in ``history`` tokens. Repeated turns are
    excluded from the loss. Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``.
    A turn's size is ``count_tokens`` of its text plus ``turn_tokens`` for its markers.

    Windows are packed greedily within sections of ``section_budgets * budget`` tokens, each collected by one task.
    The first turn that starts in a section always starts a new window, so one window per section may be underfilled.

    Output columns: ``conv_id``; ``first_turn``, the zero-based position of the first new turn; ``n_repeated``, the
    number of leading context turns; ``is_last``; ``n_tokens``; ``over_budget``; ``text``; and ``loss_spans``, the
    zero-based ``(start, length)`` in code points of each new assistant text.

    A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows count as separate turns. Empty input produces no windows.
    """
    if not 0 <= history < budget:
        raise ValueError("The history has to be smaller than the budget")
    if section_budgets < 1:
        raise ValueError("A section holds at least one budget")
    turns = conversations.dropna(subset="conv_id").select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (count_tokens(escape(null_to_empty("text"))) + turn_tokens)
        .cast("long")
        .alias("tokens"),
        coalesce(shiftright("turn", _SLICE_BITS), lit(1 << 62)).alias("slice"),
    )
    windows = _split_into_sections(turns, budget * section_budgets, history).select(
        "conv_id",
        inline(_build_windows(col("turns"), col("section_start"), budget, history)),
    )
    n_repeated = size(F.filter("turns", lambda turn: turn["start"] < col("new_from")))
    n_tokens = aggregate(
        "turns",
        lit(0).cast("long"),
        lambda acc, turn: acc + turn["end"] - turn["start"],
    )
    return windows.select(
        "conv_id",
        col("turns")[n_repeated]["position"].alias("first_turn"),
        n_repeated.alias("n_repeated"),
        element_at("turns", -1)["closes"].alias("is_last"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        concat_ws("", transform("turns", _format_turn)).alias("text"),
        _loss_spans(col("turns"), col("new_from")).alias("loss_spans"),
    )


def _split_into_sections(
    turns: DataFrame, section_size: int, history: int
) -> DataFrame:
    """Group turns by starting token offset into ``(conv_id, section_start, turns)`` rows.

    Each section's turns are preceded by the earlier turns that its windows may repeat as context.
    """
    conv_window = Window.partitionBy("conv_id")
    preceding_slices = conv_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = turns.groupBy("conv_id", "slice").agg(
        count("*").alias("turns"), F.sum("tokens").alias("tokens")
    )
    slices = slices.select(
        "conv_id",
        "slice",
        coalesce(F.sum("turns").over(preceding_slices), lit(0)).alias("turns_before"),
        coalesce(F.sum("tokens").over(preceding_slices), lit(0)).alias("tokens_before"),
        F.sum("tokens").over(conv_window).alias("all_tokens"),
        (F.sum("tokens").over(conv_window) <= least("tokens", lit(section_size))).alias(
            "short"
        ),
    )
    sorted_turns = sort_array(collect_list("entry")).alias("turns")
    # A conversation that fits in one slice and one section is already colocated, so its text is not reshuffled.
    short_df = (
        _with_prefix_sums(turns, slices.filter("short"))
        .groupBy("conv_id", "slice")
        .agg(sorted_turns)
    )
    context_end = when(col("entry.pinned"), col("all_tokens")).otherwise(
        col("entry.start") + history
    )
    sections = sequence(
        col("entry.start") - col("entry.start") % section_size,
        context_end,
        lit(section_size),
    )
    long_df = _with_prefix_sums(turns, slices.filter("NOT short")).withColumn(
        "section_start", explode(sections)
    )
    return short_df.select(
        "conv_id", lit(0).alias("section_start"), "turns"
    ).unionByName(long_df.groupBy("conv_id", "section_start").agg(sorted_turns))


def _with_prefix_sums(turns: DataFrame, slices: DataFrame) -> DataFrame:
    """Build an ``entry`` struct with the position, token range and formatted parts of each turn in ``slices``."""
    slice_window = Window.partitionBy("conv_id", "slice").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = turns.join(slices, ["conv_id", "slice"]).withColumns(
        {
            "position": col("turns_before") + row_number().over(slice_window) - 1,
            "end": col("tokens_before") + F.sum("tokens").over(cumulative_window),
        }
    )
    entry = struct(
        "position",
        expr("end - tokens").alias("start"),
        "end",
        expr("position = 0 AND role = 'system'").alias("pinned"),
        expr("role = 'assistant'").alias("learned"),
        expr("end = all_tokens").alias("closes"),
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
    )
    return with_offsets.select("conv_id", "slice", "all_tokens", entry.alias("entry"))


def _build_windows(
    turns: Column, section_start: Column, budget: int, history: int
) -> Column:
    """Greedily pack a section into ``(new_from, turns)`` windows. Turns starting before ``new_from`` are context."""
    pinned_tokens = when(turns[0]["pinned"], turns[0]["end"]).otherwise(0)
    capacity = budget - pinned_tokens

    def assign_turn(spans: Column, turn: Column) -> Column:
        window_start = try_element_at(spans, lit(-1))["begin"]
        in_current_window = (turn["end"] - window_start <= capacity) | (
            turn["start"] == window_start
        )
        min_start = greatest(turn["start"] - history, turn["end"] - capacity)
        context_start = array_min(
            F.filter(turns["start"], lambda start: start >= min_start)
        )
        new_span = struct(
            greatest(pinned_tokens, least(context_start, turn["start"])).alias("begin"),
            turn["start"].alias("new_from"),
        )
        return when(in_current_window, spans).otherwise(array_append(spans, new_span))

    def spans_to_windows(spans: Column) -> Column:
        def build_window(span: Column, i: Column) -> Column:
            end = coalesce(get(spans, i + 1)["new_from"], element_at(turns, -1)["end"])
            window_turns = F.filter(
                turns,
                lambda turn: turn["pinned"]
                | turn["start"].between(span["begin"], end - 1),
            )
            return struct(
                span["new_from"].alias("new_from"), window_turns.alias("turns")
            )

        return transform(spans, build_window)

    new_turns = F.filter(turns, lambda turn: turn["start"] >= section_start)
    return bind(
        aggregate(
            new_turns,
            array().cast("array<struct<begin: bigint, new_from: bigint>>"),
            assign_turn,
        ),
        spans_to_windows,
    )


def _format_turn(turn: Column) -> Column:
    return concat(turn["head"], turn["body"], lit(TURN_END))


def _loss_spans(turns: Column, new_from: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["learned"] & (turn["start"] >= new_from), appended).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + len(TURN_END)).alias("chars"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        turns,
        struct(lit(0).alias("chars"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
