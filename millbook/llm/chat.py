"""Format conversations as training windows under a token budget, using only built-in Spark functions.

Prefix sums of per-turn token counts determine how many whole turns fit in a window. Every window starts with the
conversation's leading system turn, if it has one, followed by a limited history of earlier turns. The loss mask
covers assistant text only in new turns, so each response is a training target exactly once.

Edge cases: a null text or role is treated as empty, and rows with a null conv_id form one conversation. Turns are
sorted by turn (nulls last), role and text, and duplicate rows are kept as separate turns. Turns are never truncated:
an oversized turn gets its own window, flagged `over_budget`. Empty input gives an empty result, and extra
columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from millbook.llm.chat_template import (
    TURN_END,
    TURN_START,
    parse_turns,
    format_turn_body,
    format_turn_header,
    unescape_text,
)
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import with_exclusive_running_sum
from millbook.plans.scratch import materialize, materialize_with_metrics
from millbook.plans.session import enable_skew_join_optimization

# The start marker, role, end marker and two newlines, assuming the tokenizer treats the markers as special tokens.
TURN_OVERHEAD_TOKENS = 5
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: `tokens` in total, with the repeated history capped by `history_tokens` and `history_turns`.

    Conversations are split into sections of `section_turns` turns, so no task has to hold a very long one in full.
    Windows can cross section boundaries, so the section size does not affect the output.
    """

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 2
    section_turns: int = 1024


def token_upper_bound(role: Column, text: Column) -> Column:
    """Return a formatted turn's UTF-8 byte length, an upper bound on its token count for any byte-level tokenizer."""
    return (
        octet_length(format_turn_header(role))
        + octet_length(format_turn_body(text))
        + len(TURN_END)
    )


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training windows.

    `tokens` is the exact token count of a turn's text, to which `TURN_OVERHEAD_TOKENS` is added. If omitted,
    `token_upper_bound` is used, so windows stay within the budget for any tokenizer but may fall well below it.

    Returns one row per window: conv_id; `first_turn`, the zero-based index of its first new turn; `n_repeated`, the
    number of repeated turns before that one; `n_tokens`; `over_budget`; `text`; and `loss_spans` (start, end) in code
    points, end exclusive.
    """
    enable_skew_join_optimization(turns.sparkSession)
    text = coalesce(col("text").cast("string"), lit(""))
    role = coalesce(col("role").cast("string"), lit(""))
    turn_tokens = (
        token_upper_bound(role, text)
        if tokens is None
        else greatest(tokens, lit(0)) + TURN_OVERHEAD_TOKENS
    )
    min_turn_tokens = (
        len(TURN_START + TURN_END) if tokens is None else TURN_OVERHEAD_TOKENS
    )
    rows = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        turn_tokens.cast("long").alias("tokens"),
    )
    sections = _build_sections(
        rows, budget, most_turns=max(budget.tokens // min_turn_tokens, 2)
    )
    windows = transform(_plan_windows(budget), lambda span: _build_window(span, budget))
    return sections.select("conversation.conv_id", inline(windows))


def new_turns(window: Column) -> Column:
    """Parse a window into (role, text) turns, excluding those repeated from earlier windows."""
    return F.filter(
        parse_turns(window["text"]), lambda _, index: index >= window["n_repeated"]
    )


def loss_text(window: Column) -> Column:
    """Return the unescaped, concatenated text of a window's loss spans."""

    def extract_span_text(span: Column) -> Column:
        return unescape_text(
            substr(window["text"], span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(window["loss_spans"], extract_span_text), "")


def _build_sections(
    rows: DataFrame, budget: WindowBudget, most_turns: int
) -> DataFrame:
    """Return the `_collect_section_turns` sections in which a window starts, with the first window's start as `entry`.

    Sections of a long conversation overlap. Each has copies of the earlier (`carried`) turns that its windows may
    repeat, and of the later (`beyond`) turns that a window of `most_turns` turns can reach. The first of a section's
    `opening` turns is the first turn of the conversation.
    """
    size = budget.section_turns
    section_counts = rows.groupBy("conversation").agg(
        ceil(count("*") / size).alias("sections")
    )
    long_conversations, metrics = materialize_with_metrics(
        section_counts.filter("sections > 1"), most_sections="max(sections)"
    )
    unsplit = join_skewed(rows, long_conversations, "conversation", "left_anti")
    unsplit = _collect_section_turns(
        unsplit.selectExpr(
            "*",
            "0L AS section",
            "false AS carried",
            "false AS beyond",
            "true AS opening",
        )
    )
    unsplit = unsplit.withColumn("entry", lit(0))
    if not metrics["most_sections"]:
        return unsplit

    numbered = join_skewed(
        rows, long_conversations, "conversation", "inner"
    ).withColumn("one", lit(1))
    numbered = with_exclusive_running_sum(
        numbered, ["conversation"], _TURN_ORDER, "one", "place"
    )
    first_section = f"greatest(place - {most_turns - 1}, 0) DIV {size}"
    last_section = f"IF(place = 0 AND role = 'system', sections, (place + {budget.history_turns}) DIV {size})"
    section_range = f"sequence({first_section}, least({last_section}, sections - 1))"
    replicated = numbered.selectExpr("*", f"explode({section_range}) AS section")
    flags = (
        f"section > place DIV {size} AS carried",
        f"section < place DIV {size} AS beyond",
        "place = 0 AS opening",
    )
    sections = materialize(
        _collect_section_turns(replicated.selectExpr(*rows.columns, "section", *flags))
    )
    starts = _compute_window_starts(
        sections, budget, most_turns, metrics["most_sections"]
    )
    active_sections = sections.join(starts, ["conversation", "section"]).filter(
        "skipped < own"
    )
    return unsplit.unionByName(
        active_sections.withColumn("entry", expr("carried + int(skipped)")).drop(
            "skipped"
        )
    )


def _compute_window_starts(
    sections: DataFrame, budget: WindowBudget, most_turns: int, max_sections: int
) -> DataFrame:
    """Count the turns in each section that are `skipped` because a window from an earlier section covers them.

    For every possible entry turn, each section computes a jump to the first window that starts after the section. The
    jumps are followed from the conversation's first turn by pointer doubling, in log2(`max_sections`) iterations.
    """
    end = col("carried") + col("own")
    section_offset = f"section * {budget.section_turns}"
    stops = transform(
        sequence(end - 1, "carried"), lambda turn: _window_span_at(turn, budget)["stop"]
    )

    def prepend_exit(acc: Column, stop: Column) -> Column:
        return array_prepend(
            acc, when(stop >= end, stop).otherwise(try_element_at(acc, stop - end))
        )

    exits = F.slice(
        aggregate(stops, array().cast("array<int>"), prepend_exit), 1, most_turns
    )
    jumps = sections.select(
        "conversation", "section", "carried", posexplode(exits).alias("skipped", "exit")
    )
    jumps = jumps.selectExpr(
        "conversation",
        f"{section_offset} + skipped AS place",
        f"{section_offset} + exit - carried AS target",
    )
    reached = sections.filter("section = 0").selectExpr("conversation", "0L AS place")
    for _ in range((max_sections - 1).bit_length()):
        jumps = materialize(jumps)
        join_keys = ["conversation", "place"]
        reached = materialize(
            reached.union(
                reached.join(jumps, join_keys).select("conversation", "target")
            )
        )
        first_jumps = jumps.selectExpr(
            "conversation", "place AS origin", "target AS place"
        )
        jumps = first_jumps.join(jumps, join_keys).selectExpr(
            "conversation", "origin AS place", "target"
        )
    per_section = reached.groupBy(
        "conversation", expr(f"place DIV {budget.section_turns} AS section")
    )
    return per_section.agg(expr(f"min(place % {budget.section_turns}) AS skipped"))


def _collect_section_turns(rows: DataFrame) -> DataFrame:
    """Collect each section's sorted `turns`, token prefix `sums` from 0, and `carried`, `own` and `system` counts."""
    window_spec = Window.partitionBy("conversation", "section").orderBy(
        desc("opening"), desc("carried"), *_TURN_ORDER
    )
    with_totals = rows.withColumn(
        "total",
        F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    turn = struct(
        "total",
        format_turn_header(col("role")).alias("header"),
        format_turn_body(col("text")).alias("body"),
        (col("role") == "assistant").alias("target"),
    )
    sections = with_totals.groupBy("conversation", "section").agg(
        sort_array(collect_list(turn)).alias("turns"),
        count_if("carried").cast("int").alias("carried"),
        count_if(expr("NOT carried AND NOT beyond")).cast("int").alias("own"),
        count_if(expr("opening AND role = 'system' AND total = tokens"))
        .cast("int")
        .alias("system"),
    )
    return sections.withColumn(
        "sums", array_prepend(col("turns.total"), lit(0).cast("long"))
    )


def _tokens_between(start: Column, stop: Column) -> Column:
    return get("sums", stop) - get("sums", start)


def _window_tokens(context: Column, stop: Column) -> Column:
    return get("sums", col("system")) + _tokens_between(context, stop)


def _window_span_at(turn: Column, budget: WindowBudget) -> Column:
    """Return (context, start, stop) for the window at `turn`. History begins at `context` and new turns at `start`."""

    def fits_budget(context: Column) -> Column:
        history_fits = _tokens_between(context, turn) <= budget.history_tokens
        return (
            (context >= col("system"))
            & history_fits
            & (_window_tokens(context, turn + 1) <= budget.tokens)
        )

    def build_span(context: Column) -> Column:
        def advance_stop(stop: Column, stride: Column) -> Column:
            return when(
                _window_tokens(context, stop + stride) <= budget.tokens, stop + stride
            ).otherwise(stop)

        # Binary search over the prefix sums. The system turn is never split off into its own window.
        strides = lit(
            [1 << bit for bit in range(min(budget.tokens.bit_length(), 30), -1, -1)]
        )
        stop = aggregate(
            strides, least(greatest(turn, context) + 1, F.size("turns")), advance_stop
        )
        return struct(context.alias("context"), turn.alias("start"), stop.alias("stop"))

    history_start = array_min(
        F.filter(sequence(turn - budget.history_turns, turn), fits_budget)
    )
    # Bind the context through a single-element array so it is evaluated only once.
    return transform(
        array(coalesce(history_start, greatest(turn, "system"))), build_span
    )[0]


def _plan_windows(budget: WindowBudget) -> Column:
    """Return the spans of the windows that start in the section. Each starts where the previous one stops."""

    def append_span(spans: Column, turn: Column) -> Column:
        is_covered = turn < try_element_at(spans, lit(-1))["stop"]
        return when(is_covered, spans).otherwise(
            array_append(spans, _window_span_at(turn, budget))
        )

    empty_spans = array().cast("array<struct<context: int, start: int, stop: int>>")
    return aggregate(
        sequence("entry", col("carried") + col("own") - 1), empty_spans, append_span
    )


def _build_window(span: Column, budget: WindowBudget) -> Column:
    def accumulate_loss_spans(acc: Column, index: Column) -> Column:
        turn = get("turns", index)
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        loss_span = when(
            turn["target"] & (index >= span["start"]),
            struct(start.alias("start"), end.alias("end")),
        )
        return struct(
            (end + len(TURN_END)).alias("length"),
            array_append(acc["spans"], loss_span).alias("spans"),
        )

    # Reserve the slot before the context for the system turn (index 0), if there is one.
    indices = sequence(span["context"] - col("system"), span["stop"] - 1)
    indices = transform(
        indices, lambda index: when(index >= span["context"], index).otherwise(0)
    )
    turns = transform(indices, lambda index: get("turns", index))
    parts = transform(
        turns, lambda turn: concat(turn["header"], turn["body"], lit(TURN_END))
    )
    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    n_tokens = _window_tokens(span["context"], span["stop"])
    return struct(
        (col("section") * budget.section_turns + span["start"] - col("carried")).alias(
            "first_turn"
        ),
        (span["start"] - span["context"] + col("system")).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        array_join(parts, "").alias("text"),
        array_compact(
            aggregate(indices, initial, accumulate_loss_spans)["spans"]
        ).alias("loss_spans"),
    )
