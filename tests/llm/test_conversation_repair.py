"""All chat turns in these tests, including their faults, are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from millbook.llm import turn_edits
from millbook.llm.conversation_repair import (
    repair_conversations,
    compute_repair_edits,
    build_repair_report,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPEAKERS = ("user", "assistant")


def find_faults(turns):
    seen, faults = set(), []
    for turn in turns:
        last_char = turn[1].strip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": turn in seen,
            "truncated": last_char not in ".!?",
            "": True,
        }
        faults.append(next(filter(checks.get, checks)))
        seen.add(turn)
    return faults


def candidate_edits(turn, fault):
    """Return the allowed edits for a turn as (cost, edit code, resulting turns) tuples."""
    penalty = 5 * (fault == "truncated")
    keep_or_relabel = [
        (penalty, "K", [turn]),
        *((penalty + 1, "R", [(role, turn[1])]) for role in SPEAKERS),
    ]
    return [(2, "D", []), *([] if fault in ("blank", "duplicate") else keep_or_relabel)]


def role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def repair_by_brute_force(turns):
    inserts = [
        (5 * n, "I" * n, [(r, "") for r in roles])
        for n in range(3)
        for roles in product(SPEAKERS, repeat=n)
    ]
    inserts = [
        insert for insert in inserts if role_initials(insert[2]) not in ("uu", "aa")
    ]
    choices = [
        options
        for pair in zip(turns, find_faults(turns), strict=True)
        for options in (inserts, candidate_edits(*pair))
    ]
    edit_scripts = (zip(*script, strict=True) for script in product(*choices, inserts))
    results = (
        (sum(costs), "".join(edits), sum(outputs, []))
        for costs, edits, outputs in edit_scripts
    )
    return min(
        result
        for result in results
        if re.fullmatch("(s?(ua)+)?", role_initials(result[2]))
    )


def repair_by_backward_search(turns):
    """Find the minimum-cost repair by backward dynamic programming, keeping a full suffix repair per preceding role."""

    def extend_repairs(prev_role, options, suffix_repairs):
        return [
            (cost + suffix[0], edit + suffix[1], output + suffix[2])
            for cost, edit, output in options
            if not output
            or prev_role + role_initials(output) in ("s", "u", "su", "ua", "au")
            for suffix in [suffix_repairs[role_initials(output) or prev_role]]
        ]

    def with_inserts(best):
        for _ in range(2):
            best = {
                prev_role: min(
                    best[prev_role],
                    *extend_repairs(
                        prev_role, [(5, "I", [(role, "")]) for role in SPEAKERS], best
                    ),
                )
                for prev_role in best
            }
        return best

    best = with_inserts(
        {
            prev_role: (0 if prev_role in ("", "a") else 99, "", [])
            for prev_role in ("", "s", "u", "a")
        }
    )
    for pair in reversed(list(zip(turns, find_faults(turns), strict=True))):
        best = with_inserts(
            {
                prev_role: min(extend_repairs(prev_role, candidate_edits(*pair), best))
                for prev_role in best
            }
        )
    return best[""]


def reference_report(rows, expected_ids=()):
    conversations = {conv_id: [] for conv_id in expected_ids}
    for conv_id, *row in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")
    ):
        conversations.setdefault(conv_id, []).append(row)
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [
            (role or "", text or "") for _, role, text in conv_rows
        ], {row[0] for row in conv_rows} - {None}
        cost, audit, repaired = repair_by_backward_search(turns)
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(find_faults(turns).count, turn_edits.FAULTS),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(role_initials(turns))
            ),
            cost,
            audit,
            hashlib.sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).hexdigest(),
        )


def random_turn(rng):
    role = rng.choice(
        ["user", "user", "assistant", "assistant", "system", "tool", "agent"]
    )
    return role, rng.choice(
        ["", "Same.", f"{rng.random()}", *[f"{rng.random()}? "] * 4]
    )


def test_repairs_duplicate_blank_and_truncated_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("assistant", " "),
    ]
    turns += [("user", "Why?"), ("assistant", "Because the")]
    df = spark.createDataFrame(
        [(7, 2 * i, *turn) for i, turn in enumerate(turns)], SCHEMA
    )
    edits = compute_repair_edits(df).orderBy("position").collect()
    assert [(row.edit, row.fault, row.cost) for row in edits] == [
        ("K", None, 0),
        ("D", None, 2),
        ("D", "duplicate", 2),
        ("K", None, 0),
        ("D", "blank", 2),
        ("R", None, 1),
        ("D", "truncated", 2),
    ]
    assert sorted(repair_conversations(df).collect()) == [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello!"),
        (7, 2, "assistant", "Why?"),
    ]
    # KKDRDDD has the same cost but loses the lexicographic tie-break.
    assert build_repair_report(df).first()[:8] == (7, 6, 1, 1, 1, 2, 9, "KDDKDRD")


def test_reference_backward_search_matches_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        turns = [random_turn(rng) for _ in range(rng.randrange(4))]
        assert repair_by_backward_search(turns) == repair_by_brute_force(turns)


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_repairs_are_optimal_across_arrow_batch_boundaries(
    spark, configure, batch_rows
):
    configure({ARROW_BATCH_SIZE_KEY: str(batch_rows)})
    rng = random.Random(batch_rows)
    n_conversations = min(60 * batch_rows, 1500)
    rows = [
        (conv_id, rng.randrange(40), *random_turn(rng))
        for conv_id in range(n_conversations)
        for _ in range(rng.randrange(14))
    ]
    actual = build_repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sort_rows(actual) == sort_rows(reference_report(rows))


def test_repairs_large_conversations_that_spill_across_pages(spark, configure):
    configure({ARROW_BATCH_SIZE_KEY: "50"})
    rng = random.Random(2)
    rows = [(1, i, *random_turn(rng)) for i in range(2500)]
    # In these conversations, the first turn is kept only if the total turn count is even.
    rows += [
        (n_turns, i, "tool", f"{i}.") for n_turns in (400, 401) for i in range(n_turns)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    actual = build_repair_report(df).collect()
    assert sort_rows(actual) == sort_rows(reference_report(rows))
    assert {row.audit[:2] for row in actual if row.conv_id > 1} == {"RR", "DR"}
    post_repair_report = build_repair_report(
        repair_conversations(df.filter("conv_id > 1"))
    ).collect()
    assert [(row.gaps, row.cost, set(row.audit)) for row in post_repair_report] == [
        (0, 0, {"K"})
    ] * 2


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (2**62 + 1, 2**60 + i, SPEAKERS[i % 2], text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long. " * 300_000])
    ]
    rows += [
        (None, None, "user", "First."),
        (None, -3, None, "b."),
        (None, -3, "", "a"),
    ] * 2
    rows += [(2**62, None, "User", "x.")] * 2
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    df = df.selectExpr("*", "0 AS conversation", "0 AS fault")
    expected_ids_df = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    assert sort_rows(build_repair_report(df, expected_ids_df).collect()) == sort_rows(
        reference_report(rows, [5])
    )
    assert (
        build_repair_report(df.limit(0)).isEmpty()
        and repair_conversations(df.limit(0)).isEmpty()
    )


def test_report_matches_reference_on_sample_conversations(spark, small_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(small_dir, "conversations")]
    report_df = build_repair_report(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 7 + ["string"] * 2
    assert sort_rows(report_df.collect()) == sort_rows(reference_report(rows))
