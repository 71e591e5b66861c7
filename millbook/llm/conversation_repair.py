"""Repair conversation structure with a minimum-cost sequence of the edits defined in `turn_edits`.

Turns are partitioned by conversation, sorted by turn, and streamed through `mapInPandas`, which carries the search
state across Arrow batches without buffering turns. When a batch ends mid-conversation, that conversation's turns in
the batch are spilled to shared storage as a page, with four bytes per turn: its move for each possible exit state of
the page. Only four bytes per page stay in memory. The exit states are resolved when the conversation ends, and a join
selects the matching moves. Conversations of any length therefore stream in bounded memory, without task-local files.

Edge cases: a null role or text is treated as empty, and rows with a null conv_id form one conversation. Turns are
ordered by turn (nulls first), role and text, so a repeated row is flagged as a duplicate of the preceding one. Texts
are not truncated, empty input produces empty output, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lag,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    right,
    row_number,
    when,
)

from millbook.llm import turn_edits
from millbook.llm.arrays import find_runs
from millbook.llm.corpus import sanitized_text
from millbook.llm.tasks import prepare_cluster
from millbook.llm.turn_edits import (
    AFTER_USER,
    BLANK,
    DUPLICATE,
    FAULTS,
    MOVE_BITS,
    MOVES,
    STATES,
    TRUNCATED,
)
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import with_exclusive_running_sum
from millbook.plans.scratch import materialize

VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITESPACE = " \t\n\v\f\r"
_NOT_SPILLED = -1
_REPORT_ROWS = 1000
# Pandas would coerce nullable integers to doubles, so conv_id and turn are passed through as strings.
_PLAN_SCHEMA = """conversation string, turn string, role string, text string, fault string, illegal boolean,
              place long, page long, moves long, is_turn boolean"""


def compute_repair_edits(turns: DataFrame) -> DataFrame:
    """Return one row per `edit` (D, I, K or R) for input (conv_id, turn, role, text). `position` orders the edits.

    `role` and `text` hold the values after the edit, and `cost` is the edit cost. The input turn is described by
    `turn`, `old_role`, its first `fault` and `illegal`, which flags an invalid role transition from the previous turn.
    All four are null for an insert.
    """
    prepare_cluster(turns.sparkSession)
    plan = materialize(_diagnose_turns(turns).mapInPandas(_plan_repairs, _PLAN_SCHEMA))
    exit_states = plan.where(f"NOT is_turn AND page <> {_NOT_SPILLED}").selectExpr(
        "conversation", "page", "moves AS exit"
    )
    spilled = plan.where(f"is_turn AND page <> {_NOT_SPILLED}")
    spilled = join_skewed(spilled, exit_states, ["conversation", "page"], "inner")
    resolved = spilled.withColumn(
        "moves", F.expr("shiftright(moves, int(8 * exit)) & 255")
    ).drop("exit")
    return _explode_edits(plan.where(col("page") == _NOT_SPILLED).unionByName(resolved))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the repaired conversations as (conv_id, turn, role, text), with `turn` renumbered from 0."""
    retained = (
        compute_repair_edits(turns)
        .where("edit <> 'D'")
        .selectExpr("conv_id", "position", "role", "text", "1 AS one")
    )
    return with_exclusive_running_sum(
        retained, ["conv_id"], ["position"], "one", "turn"
    ).select("conv_id", "turn", "role", "text")


def build_repair_report(
    turns: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Summarize faults and repairs per conversation. A conv_id in `expected_ids` with no turns is reported as empty.

    `gaps` counts the missing turn numbers between the minimum and maximum, and `illegal` counts invalid role
    transitions between adjacent turns. `audit` concatenates the edit codes, and `repaired_sha256` is the digest of
    the repaired turns formatted as `role:text` lines.
    """
    edits = compute_repair_edits(turns).withColumn("conversation", _conversation_key())
    metrics = {
        "gaps": F.expr(
            "bigint(CAST(max(turn) AS decimal(20,0)) - min(turn) + 1 - count(DISTINCT turn))"
        ),
        **{fault: count_if(col("fault") == fault) for fault in FAULTS},
        "illegal": count_if("illegal"),
        "cost": F.sum("cost"),
    }
    all_rows = (
        edits
        if expected_ids is None
        else edits.unionByName(expected_ids.select(_conversation_key()), True)
    )
    totals = all_rows.groupBy("conversation").agg(
        *(coalesce(expr, lit(0)).alias(name) for name, expr in metrics.items())
    )
    line_expr = "IF(edit = 'D', NULL, role || ':' || text) AS line"
    sorted_edits = edits.selectExpr("conversation", "position", "edit", line_expr)
    sorted_edits = sorted_edits.repartition("conversation").sortWithinPartitions(
        "conversation", "position"
    )
    digests = sorted_edits.mapInPandas(
        _compute_digests, "conversation string, audit string, digest string"
    )
    return totals.join(digests, "conversation", "left").selectExpr(
        "try_cast(conversation AS long) AS conv_id",
        *metrics,
        "coalesce(audit, '') AS audit",
        "coalesce(digest, sha2('', 256)) AS repaired_sha256",
    )


def _conversation_key() -> Column:
    return coalesce(col("conv_id").cast("long").cast("string"), lit("")).alias(
        "conversation"
    )


def _diagnose_turns(turns: DataFrame) -> DataFrame:
    """Flag faults and sort the turns within each conversation. All steps share one shuffle."""
    role = make_valid_utf8(coalesce(col("role").cast("string"), lit("")))
    normalized = turns.select(
        _conversation_key(),
        col("turn").cast("long"),
        role.alias("role"),
        sanitized_text().alias("text"),
    )
    last_char = right(btrim("text", lit(_WHITESPACE)), lit(1))
    is_duplicate = (
        row_number().over(
            Window.partitionBy("conversation", "role", "text").orderBy("turn")
        )
        > 1
    )
    fault = (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    sort_keys = ("turn", "role", "text", col("fault") == DUPLICATE)
    transition = concat(
        lag("initial").over(Window.partitionBy("conversation").orderBy(*sort_keys)),
        "initial",
    )
    return (
        normalized.repartition("conversation")
        .withColumns(
            {
                "fault": fault.otherwise(""),
                "initial": regexp_extract("role", "^[sua]", 0),
            }
        )
        .withColumn(
            "illegal", coalesce(~transition.isin(*VALID_ROLE_TRANSITIONS), lit(False))
        )
        .sortWithinPartitions("conversation", *sort_keys)
        .withColumn("turn", col("turn").cast("string"))
    )


@dataclass
class _SearchState:
    """Search state carried across batches. `entries` holds the entry state for each spilled page and exit state."""

    conversation: str
    frontier: turn_edits.Frontier = turn_edits.INITIAL_FRONTIER
    length: int = 0
    entries: bytearray = field(default_factory=bytearray)

    def read(self, turns: Iterable[tuple[str, str]]) -> list[int]:
        """Advance the search over (role initial, fault) pairs and return their backpointers."""
        backpointers = []
        for role_initial, fault in turns:
            self.frontier, pointers = turn_edits.advance(
                self.frontier, role_initial, fault
            )
            backpointers.append(pointers)
        self.length += len(backpointers)
        return backpointers

    def spill(self, backpointers: list[int]) -> tuple[int, np.ndarray]:
        """Record the turns just read as a page. Return its index and each turn's moves for all four exit states."""
        paths = [turn_edits.trace_back(backpointers, state) for state in STATES]
        self.entries += bytes(entry_state for _, entry_state in paths)
        packed_moves = sum(
            np.array(moves, np.int64) << 8 * state
            for state, (moves, _) in enumerate(paths)
        )
        return len(self.entries) // len(STATES) - 1, packed_moves

    def finish(self, backpointers: list[int], control_rows: list[dict]) -> list[int]:
        """Return the moves for the turns just read.

        Appends each page's exit state to `control_rows`, along with a trailing insert if one is required.
        """
        state = turn_edits.get_best_final_state(self.frontier)
        base_row = {
            "conversation": self.conversation,
            "place": self.length,
            "is_turn": False,
        }
        if state == AFTER_USER:
            control_rows.append(
                base_row
                | {
                    "page": _NOT_SPILLED,
                    "moves": turn_edits.encode_backpointer(state, "I"),
                }
            )
        moves, state = turn_edits.trace_back(backpointers, state)
        for page in reversed(range(len(self.entries) // len(STATES))):
            control_rows.append(base_row | {"page": page, "moves": state})
            state = self.entries[page * len(STATES) + state]
        return moves


def _plan_repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each turn with its `place`, `page` and `moves`, interleaved with control rows for finished conversations."""

    def emit_control_rows(control_rows: list[dict]) -> Iterator[pd.DataFrame]:
        if control_rows:
            yield pd.DataFrame(control_rows).assign(
                turn=None, role=None, text=None, fault=None, illegal=False
            )

    search = None
    for batch in filter(len, batches):
        conversations = batch["conversation"].to_numpy()
        turns = zip(batch["initial"], batch["fault"], strict=True)
        positions, pages, moves = np.full((3, len(batch)), _NOT_SPILLED, np.int64)
        control_rows: list[dict] = []
        for start, length in zip(*find_runs(conversations), strict=True):
            if search and search.conversation != conversations[start]:
                search.finish([], control_rows)
                search = None
            search = search or _SearchState(conversations[start])
            conv_slice = slice(start, start + length)
            positions[conv_slice] = range(search.length, search.length + length)
            backpointers = search.read(islice(turns, length))
            if conv_slice.stop == len(batch):
                pages[conv_slice], moves[conv_slice] = search.spill(backpointers)
            else:
                moves[conv_slice], search = (
                    search.finish(backpointers, control_rows),
                    None,
                )
        yield batch.drop(columns="initial").assign(
            place=positions, page=pages, moves=moves, is_turn=True
        )
        yield from emit_control_rows(control_rows)
    if search:
        search.finish([], control_rows := [])
        yield from emit_control_rows(control_rows)


def _explode_edits(plan: DataFrame) -> DataFrame:
    """Explode each turn's move into one row per edit."""
    edit_codes = get(
        array(*(lit(list(move)) for move in MOVES)),
        F.expr(f"int(moves % {1 << MOVE_BITS})"),
    )
    expected_role = f"IF((shiftright(moves, {MOVE_BITS}) = {AFTER_USER}) = (step = 0), 'assistant', 'user')"
    cost_cases = " ".join(
        f"WHEN '{edit}' THEN {cost}" for edit, cost in turn_edits.EDIT_COSTS.items()
    )
    truncation_penalty = f"IF(edit IN ('K', 'R') AND fault = '{TRUNCATED}', {turn_edits.TRUNCATED_COST}, 0)"
    source_columns = {
        "turn": "bigint(turn)",
        "old_role": "role",
        "fault": "nullif(fault, '')",
        "illegal": "illegal",
    }
    return plan.select("*", posexplode(edit_codes).alias("step", "edit")).selectExpr(
        "try_cast(conversation AS long) AS conv_id",
        "2 * place + step AS position",
        "edit",
        f"CASE edit WHEN 'D' THEN NULL WHEN 'K' THEN role ELSE {expected_role} END AS role",
        "CASE edit WHEN 'D' THEN NULL WHEN 'I' THEN '' ELSE text END AS text",
        f"bigint(CASE edit {cost_cases} END + {truncation_penalty}) AS cost",
        *(
            f"IF(edit = 'I', NULL, {expr}) AS {name}"
            for name, expr in source_columns.items()
        ),
    )


def _compute_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute each conversation's audit string and SHA-256 digest incrementally from its edits."""

    def summarize(
        conversation: str, edits: Iterable[tuple[str, str, str]]
    ) -> tuple[str, str, str]:
        audit = bytearray()
        digest = hashlib.sha256()
        separator = b""
        for _, edit, line in edits:
            audit += edit.encode()
            if edit != "D":
                digest.update(separator + line.encode())
                separator = b"\n"
        return conversation, audit.decode(), digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["conversation"], batch["edit"], batch["line"], strict=True)
    )
    summaries = (summarize(*group) for group in groupby(rows, itemgetter(0)))
    while chunk := list(islice(summaries, _REPORT_ROWS)):
        yield pd.DataFrame(chunk, columns=["conversation", "audit", "digest"])
