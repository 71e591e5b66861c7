"""Tests for how file ingestion jobs handle corrected, reverted, resent and touched (mtime-only) files."""

import os
import random
from collections import Counter
from datetime import date
from itertools import count

import pytest

from millbook import RunContext
from millbook.costing import jobs
from millbook.feeds.intake import rejects_table_name, versions_table_name
from millbook.feeds.layouts import DISCRETE_COST, ONHAND, PROCESS_COST
from millbook.feeds.revisions import compare_versions, with_outstanding_withdrawals
from millbook.inventory.jobs import (
    OPENING_STAGING_TABLE,
    OPENING_WITHDRAWALS_TABLE,
    OUTBOX,
    SETTLED_WITHDRAWALS_TABLE,
    load_opening_balances,
    settle_withdrawals,
)
from millbook.manufacturing.jobs import maintain_operations
from millbook.sources.overlays import POSTED_COSTS
from tests.company import (
    COMPANY,
    DEPOT,
    PLANT,
    write_feed_file,
    item,
    process_cost,
    resource,
    collect_sorted_rows,
)
from tests.plans import corrupt_file

WITH_NEW_ITEM = [
    *COMPANY["org_items"],
    *(item(item_id=8, item_number="008", org_id=id_) for id_ in (PLANT, DEPOT)),
]


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a feed file and returns its directory. Each write advances mtime by one second."""
    mtimes = count(1000)

    def write_file(name, *records):
        source = write_feed_file(tmp_path / "drop", name, *records)
        os.utime(tmp_path / "drop" / name, (mtime := next(mtimes), mtime))
        return source

    return write_file


def imported(store, tables, source, period="JUN-24", **options):
    return store.execute(
        jobs.import_process_costs, tables, source=source, period=period, **options
    )


def test_corrected_and_reverted_files_load_and_record_cost_history(
    company, store, drop
):
    tables = company(item_costs=[process_cost(cost_level=0, item_cost=4)])
    totals = []
    for cost in (4, 9, 4, 4):
        counts = imported(
            store, tables, drop("process_cost.csv", f"1,Live,007,M01,,{cost}")
        ).counts
        totals.append((counts["files"], counts["skipped_files"], counts["total"]))
        assert collect_sorted_rows(POSTED_COSTS.read(store), "item_cost") == [(cost,)]
    assert totals == [(1, 0, 1), (1, 0, 1), (1, 0, 1), (0, 1, 0)]
    assert collect_sorted_rows(
        store.read(jobs.COST_HISTORY_TABLE), "old_cost", "new_cost", "line_no"
    ) == [(4, 9, 2), (9, 4, 2)]


def test_unchanged_file_is_posted_once_per_period(company, store, drop):
    tables = company()
    source = drop("process_cost.csv", "1,Live,007,M01,,4")
    file_counts = []
    for day in (date(2024, 5, 30), date(2024, 5, 31), date(2024, 6, 1)):
        counts = store.execute(
            jobs.import_process_costs, tables, RunContext(run_date=day), source=source
        ).counts
        file_counts.append((counts["files"], counts["skipped_files"]))
    assert file_counts == [(1, 0), (0, 1), (1, 0)]
    assert collect_sorted_rows(
        POSTED_COSTS.read(store), "period_code", "item_cost"
    ) == [("JUN-24", 4), ("MAY-24", 4)]


@pytest.mark.parametrize("resent", [True, False])
def test_resend_or_reprocess_revalidates_rejects_without_duplicates(
    company, store, drop, resent
):
    records = [
        f"1,Live,{item_number},K01,,,,,,1" for item_number in ("007", "008", "009")
    ]
    source = drop("discrete_cost.csv", *records)
    updated_tables = company(org_items=WITH_NEW_ITEM)
    assert (
        store.execute(jobs.import_discrete_costs, company(), source=source).counts[
            "errors"
        ]
        == 2
    )
    for expected in [(2, 1), (1, 0)]:
        if resent:
            drop("discrete_cost.csv", *records)
        rerun = store.execute(
            jobs.import_discrete_costs,
            updated_tables,
            source=source,
            reprocess=not resent,
        )
        assert (rerun.counts["total"], rerun.counts["valid"], rerun.return_code) == (
            *expected,
            1,
        )
    assert collect_sorted_rows(
        store.read(jobs.PENDING_OUTBOX_TABLE), "item_id", "line_no"
    ) == [(7, 2), (8, 3)]
    assert collect_sorted_rows(
        store.read(rejects_table_name(DISCRETE_COST)), "item_number"
    ) == [("009",)]


def test_reject_is_superseded_by_new_file_version_or_later_cost(company, store, drop):
    drop("process_cost_1.csv", "1,Live,008,M01,,1", "1,Live,009,M01,,1")
    imported(store, company(), drop("process_cost_2.csv", "1,Live,typo,M01,,2"))
    updated_tables = company(org_items=WITH_NEW_ITEM)
    source = drop("process_cost_2.csv", "1,Live,008,M01,,2")
    imported(store, updated_tables, source)
    assert collect_sorted_rows(
        store.read(rejects_table_name(PROCESS_COST)), "item_number"
    ) == [("009",)]
    assert imported(store, updated_tables, source, reprocess=True).counts["total"] == 1
    assert collect_sorted_rows(POSTED_COSTS.read(store), "item_id", "item_cost") == [
        (8, 2)
    ]


def test_rejected_operation_and_update_apply_once_item_exists(company, store, drop):
    resources = [resource(oprn_no="MX-007", resource_usage=1)]
    drop("update_operation.csv", "008,CREW,5", "007,CREW,2")
    source = drop("create_operation.csv", "MX-008,Mix,008,01-JUN-24,M01,BLEND,CREW,1,3")
    assert (
        store.execute(
            maintain_operations, company(operation_resources=resources), source=source
        ).counts["errors"]
        == 1
    )
    updated_tables = company(operation_resources=resources, org_items=WITH_NEW_ITEM)
    assert (
        store.execute(
            maintain_operations, updated_tables, source=source, reprocess=True
        ).counts["created"]
        == 1
    )
    usages = collect_sorted_rows(
        store.current(updated_tables).operation_resources, "oprn_no", "resource_usage"
    )
    assert usages == [("MX-007", 2), ("MX-008", 5)]


def balance(item_number, quantity):
    return f"KG,01-JAN-24{',' * 11}{item_number},RAW MTL,1,{quantity},{quantity}"


def test_versions_are_compared_as_multisets(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    values = [None, "", "a", *["hot"] * 6]
    before, after = (
        [
            (name, line_no, rng.choice(values), rng.choice(values))
            for name in names
            for line_no in range(300)
        ]
        for names in ("xy", "yz")
    )

    def flag_unmatched(records, other_records):
        remaining = Counter((name, *fields) for name, _, *fields in other_records)
        for name, line_no, *fields in records:
            remaining[name, *fields] -= 1
            yield name, line_no, remaining[name, *fields] < 0

    expected = [
        (*key, "ADDED" if unmatched else "UNCHANGED")
        for *key, unmatched in flag_unmatched(after, before)
    ]
    expected += [
        (*key, "WITHDRAWN")
        for *key, unmatched in flag_unmatched(before, after)
        if unmatched
    ]
    schema = "file_name string, line_no long, a string, b string"
    actual = compare_versions(
        spark.createDataFrame(before, schema),
        spark.createDataFrame(after, schema),
        "ab",
    )
    assert sorted(actual.select("file_name", "line_no", "change").collect()) == sorted(
        expected
    )


def test_corrected_onhand_file_sends_only_changes_and_warns_of_withdrawals(
    company, store, drop
):
    tables = company()
    store.execute(
        load_opening_balances,
        tables,
        source=drop("onhand.csv", balance("A", 5), balance("B", 2)),
    )
    source = drop("onhand.csv", balance("B", "2.0"), balance("A", 7), balance("B", 2))
    result = store.execute(load_opening_balances, tables, source=source)
    outbox_rows = collect_sorted_rows(
        store.read(OUTBOX, written_by=result), "line_no", "item_number", "quantity"
    )
    assert outbox_rows == [(3, "A", 7), (4, "B", 2)]
    assert collect_sorted_rows(
        store.read(OPENING_WITHDRAWALS_TABLE), "line_no", "item_number", "quantity"
    ) == [(2, "A", 5)]
    assert collect_sorted_rows(
        store.read(OPENING_STAGING_TABLE), "line_no", "change"
    ) == [(2, "UNCHANGED"), (3, "ADDED"), (4, "ADDED")]
    assert (
        result.counts["unchanged"],
        result.counts["unreversed"],
        result.return_code,
    ) == (1, 1, 1)


def test_outbox_with_reversals_sums_to_latest_file_versions(
    company, store, drop, tmp_path
):
    tables = company()
    store.execute(
        load_opening_balances, tables, source=drop("onhand_1.csv", balance("A", 100))
    )
    # This file is never superseded, so corrupt its stored records to verify that they are never read.
    (version_file,) = (tmp_path / "store" / versions_table_name(ONHAND)).rglob(
        "*.parquet"
    )
    corrupt_file(version_file)
    for quantities, expected_count in [
        ((4, 4, 1), 3),
        ((1, 9, 4), 2),
        ((4, 4, 1), 2),
        ((), 3),
    ]:
        source = drop(
            "onhand_2.csv", *(balance("A", quantity) for quantity in quantities)
        )
        result = store.execute(
            load_opening_balances, tables, source=source, reverse=True
        )
        assert (store.read(OUTBOX, written_by=result).count(), result.return_code) == (
            expected_count,
            0,
        )
        assert collect_sorted_rows(
            store.read(OUTBOX), "sum(quantity)", "sum(primary_qty)"
        ) == [(100 + sum(quantities),) * 2]


def test_record_restored_before_reversal_is_not_reposted(company, store, drop):
    tables = company()
    for quantities in [(5, 2), (2,), (2, 5, 5)]:
        source = drop(
            "onhand.csv", *(balance("A", quantity) for quantity in quantities)
        )
        result = store.execute(load_opening_balances, tables, source=source)
    assert collect_sorted_rows(store.read(OUTBOX), "quantity") == [(2,), (5,), (5,)]
    assert collect_sorted_rows(store.read(OPENING_STAGING_TABLE), "change") == [
        ("ADDED",),
        ("RESTORED",),
        ("UNCHANGED",),
    ]
    assert (result.counts["restored"], result.return_code) == (1, 0)


def test_record_restores_only_oldest_matching_withdrawal_in_same_file(spark):
    schema = (
        "file_name string, line_no long, value string, changed_in int, change string"
    )
    outstanding = [
        ("x", 2, None, 2, "WITHDRAWN"),
        ("x", 2, None, 3, "WITHDRAWN"),
        ("x", 3, "a", 3, "WITHDRAWN"),
    ]
    unaffected = [
        ("x", 4, "a", 4, "UNCHANGED"),
        ("x", 5, "b", 4, "ADDED"),
        ("y", 2, "a", 4, "ADDED"),
    ]
    changes = spark.createDataFrame([("x", 9, None, 4, "ADDED"), *unaffected], schema)
    actual = with_outstanding_withdrawals(
        changes, spark.createDataFrame(outstanding, schema), ["value"]
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [("x", 9, None, 4, "RESTORED"), *unaffected, *outstanding[1:]]
    )


def test_withdrawals_can_be_settled_later_per_file_and_only_once(company, store, drop):
    tables = company()
    assert store.execute(settle_withdrawals, tables).version == 0
    for quantity in (5, 7):
        drop("onhand_1.csv", balance("A", quantity))
        store.execute(
            load_opening_balances,
            tables,
            source=drop("onhand_2.csv", balance("B", quantity)),
        )
    settlement_options = [dict(file_name="onhand_1.csv", by_hand=True), {}, {}]
    totals = [
        store.execute(settle_withdrawals, tables, **options).counts
        for options in settlement_options
    ]
    assert [
        (counts["closed"], counts["reversed"], counts["standing"]) for counts in totals
    ] == [(1, 0, 1), (0, 1, 0), (0,) * 3]
    expected = [
        ("A", 5, False),
        ("A", 7, False),
        ("B", -5, True),
        ("B", 5, False),
        ("B", 7, False),
    ]
    assert (
        collect_sorted_rows(
            store.read(OUTBOX), "item_number", "quantity", "is_reversal"
        )
        == expected
    )
    assert collect_sorted_rows(
        store.read(SETTLED_WITHDRAWALS_TABLE), "item_number", "reversed"
    ) == [("A", False), ("B", True)]
