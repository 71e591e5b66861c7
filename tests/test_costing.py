import re
from datetime import date
from decimal import Decimal

import pytest

from millbook import RunContext, Store
from millbook.costing import jobs, queries
from millbook.costing.rollup import roll_up_costs
from millbook.costing.unit_costs import COST_BASIS_FILTERS, unit_costs
from millbook.operators import distinct
from millbook.plans.statements import get_plain_sql
from millbook.sources.overlays import POSTED_COSTS
from millbook.sources.setup import UnknownPeriodError
from tests.company import (
    COMPANY,
    DEPOT,
    MASTER,
    PLANT,
    write_feed_file,
    frozen_cost,
    item,
    lookup,
    with_sequential_ids,
    process_cost,
    collect_sorted_rows,
    txn,
)
from tests.comparison import assert_matches_sql
from tests.plans import explain_plan


def items_in_category(category):
    return [
        item(org_id=org_id, process_category=category)
        for org_id in (PLANT, DEPOT, MASTER)
    ]


def test_unit_costs_deduplicate_details_across_cost_levels(company):
    costs = [
        process_cost(item_cost=5, cost_level=0),
        process_cost(item_cost=5),
        process_cost(item_cost=2, cost_class="MAT_OH", cost_level=0),
        process_cost(item_cost=100, delete_mark=1),
        frozen_cost(item_cost=3),
        frozen_cost(item_cost=3),
        frozen_cost(item_cost=100, org_id=PLANT),
    ]
    unit_costs_df = unit_costs(company(item_costs=costs))
    assert collect_sorted_rows(
        unit_costs_df,
        "org_id",
        "period_code",
        "accounting_cost",
        "component_cost",
        "lower_cost",
    ) == [
        (PLANT, "JUN-24", None, 7, 5),
        (DEPOT, "ALL", 3, 3, None),
    ]


def test_discrete_import_expands_records_by_populated_cost_fields(
    company, store, tmp_path
):
    cost_fields = ["200,5", ",,8,1.5", ",,,,0", "200", "0.000001,49.999999"]
    records = [f"1,Live,007,K01,,{costs}" for costs in cost_fields]
    source = write_feed_file(
        tmp_path / "drop", "discrete_cost_1.csv", *records, "1,Live,7,K01,,1,1", "one"
    )
    result = store.execute(jobs.import_discrete_costs, company(), source=source)
    ingest_counts = {"files": 1, "skipped_files": 0, "records": 7, "quarantined": 1}
    assert result.counts == ingest_counts | {
        "total": 6,
        "valid": 5,
        "errors": 1,
        "shapeless": 1,
    }
    rejected_df = store.read(jobs.DISCRETE_STAGING_TABLE, written_by=result).filter(
        "status = 'ERROR'"
    )
    assert re.search(
        r"PartitionFilters: \[.*status#\d+ = ERROR",
        explain_plan(rejected_df, "formatted"),
    )
    assert collect_sorted_rows(
        store.read(jobs.PENDING_OUTBOX_TABLE), "line_no", "resource_code", "cost"
    ) == [
        (2, "Item", 200),
        (2, "MAT_OH", 10),
        (3, "CON_RES", 8),
        (3, "RES_OH", 12),
        (4, "YIELD_RES", 0),
        (6, "Item", Decimal("0.000001")),
        (6, "MAT_OH", 0),
    ]


def test_process_cost_files_are_ingested_once_and_replayable_from_archive(
    spark, company, store, tmp_path
):
    tables = company()
    archive_dir = tmp_path / "archive"
    source = write_feed_file(
        tmp_path / "drop",
        "june.txt",
        "1,Live,007,M01,,3",
        "1,Live,007,M01,,4",
        "1,Live,007,M01,,",
    )
    options = dict(period="JUN-24", pattern="*.txt")
    expected_costs = [(0, 4), (1, 10)]

    first_run = store.execute(
        jobs.import_process_costs,
        tables,
        source=source,
        archive=str(archive_dir),
        **options,
    )
    second_run = store.execute(
        jobs.import_process_costs, tables, source=source, **options
    )
    assert (first_run.counts["inserted"], second_run.counts["records"]) == (1, 0)
    costs_df = store.current(tables).item_costs
    assert (
        collect_sorted_rows(
            costs_df.filter("cost_kind = 'PROCESS'"), "cost_level", "item_cost"
        )
        == expected_costs
    )
    assert costs_df.count() == tables.item_costs.count() + 1

    replay_store = Store(spark)
    replay_store.execute(
        jobs.import_process_costs,
        tables,
        source=str(next(archive_dir.iterdir())),
        **options,
    )
    assert collect_sorted_rows(
        replay_store.current(tables).item_costs
    ) == collect_sorted_rows(store.current(tables).item_costs)


def test_cost_copy_overwrites_previous_copies_and_preserves_imported_rows(
    company, store, tmp_path
):
    level_costs = [(0, 3), (0, 5), (1, 2), (1, 4)]
    costs = [
        process_cost(cost_level=level, item_cost=cost) for level, cost in level_costs
    ]
    tables = company(org_items=items_in_category("Mix_Bulk_Tank"), item_costs=costs)
    source = write_feed_file(
        tmp_path / "drop", "discrete_cost_1.csv", "1,Live,007,K01,,,,,,1"
    )
    store.execute(jobs.import_discrete_costs, tables, source=source)

    copy_result = store.execute(jobs.copy_process_to_discrete, tables, period="JUN-24")
    outbox_df = store.read(jobs.PENDING_OUTBOX_TABLE, written_by=copy_result)
    assert collect_sorted_rows(outbox_df, "org_id", "resource_code", "cost") == [
        (DEPOT, "Item", 7)
    ]
    assert store.read(jobs.DISCRETE_STAGING_TABLE).count() == 2

    store.execute(jobs.copy_process_to_discrete, tables, period="MAY-24")
    assert collect_sorted_rows(
        store.read(jobs.DISCRETE_STAGING_TABLE), "file_name"
    ) == [("discrete_cost_1.csv",)]


@pytest.mark.parametrize(
    ("job", "cost_class", "cost"),
    [
        (jobs.copy_discrete_to_process, "FG_MTL", 6),
        (jobs.copy_discrete_by_element, "RMW", 12),
    ],
)
def test_copy_to_process_orgs_is_idempotent(company, store, job, cost_class, cost):
    costs = [
        frozen_cost(item_cost=12),
        frozen_cost(item_cost=1, resource_code="UNLISTED"),
        frozen_cost(item_cost=6, cost_type="Pending"),
    ]
    tables = company(org_items=items_in_category("Discrete_Kit"), item_costs=costs)
    for action in ("inserted", "updated"):
        assert store.execute(job, tables, period="JUN-24").counts[action] == 1
        plant_costs_df = store.current(tables).item_costs.filter(f"org_id = {PLANT}")
        assert collect_sorted_rows(
            plant_costs_df, "cost_class", "cost_level", "item_cost"
        ) == [(cost_class, 0, cost)]


def test_copy_by_element_filters_by_org_or_item(company, store):
    tables = company(org_items=items_in_category("Discrete_Kit"))
    for filters, expected in [
        ({"org": "K01"}, 0),
        ({"item": "008"}, 0),
        ({"org": "M01", "item": "007"}, 1),
    ]:
        result = store.execute(
            jobs.copy_discrete_by_element, tables, period="JUN-24", **filters
        )
        assert result.counts["total"] == expected


def test_rollup_includes_rework_cost_recursively(company):
    txns = with_sequential_ids(
        "txn_id",
        txn(batch_id="B1", type_code="ISSUE", quantity=-5),
        txn(batch_id="B1", type_code="ISSUE", quantity=-5, item_id=8),
        txn(batch_id="B1", type_code="OUTPUT", quantity=10, item_id=8),
    )
    # The purchased item is valued at its maximum cost across orgs (12, from the depot).
    assert collect_sorted_rows(
        roll_up_costs(company(material_txns=txns), "JUN-24", levels=3)
    ) == [(8, 10, 6 + 3 + 1.5)]


def test_source_cost_changes_are_visible_after_import(company, store, tmp_path):
    source = write_feed_file(
        tmp_path / "drop", "process_cost_1.csv", "1,Live,007,M01,,4"
    )
    store.execute(
        jobs.import_process_costs,
        company(),
        RunContext(run_date=date(2024, 5, 31)),
        source=source,
    )
    assert collect_sorted_rows(
        POSTED_COSTS.read(store), "period_code", "item_cost"
    ) == [("MAY-24", 4)]
    updated_tables = company(
        item_costs=[process_cost(item_cost=11), process_cost(item_id=8, item_cost=2)]
    )
    assert collect_sorted_rows(
        store.current(updated_tables).item_costs, "item_id", "item_cost"
    ) == [(7, 4), (7, 11), (8, 2)]


@pytest.mark.parametrize("period", ["JUNE-24", None])
def test_unknown_period_raises_without_committing(company, store, period):
    with pytest.raises(UnknownPeriodError):
        store.execute(
            jobs.copy_discrete_to_process,
            company(),
            RunContext(run_date=date(2024, 7, 1)),
            period=period,
        )
    assert store.version == 0


def test_repeated_import_does_not_duplicate_outbox_rows(spark, company_dir, store):
    lines = [
        dict(file_name="discrete_cost_1.csv", line_text=text)
        for text in ("HEADER", "1,Live,007,K01,,,,,,1")
    ]
    data_dir = company_dir(feed_lines=with_sequential_ids("line_no", *lines))
    result_dfs = [
        queries.import_discrete_costs(
            spark, data_dir, output=store.root.uri, run_id=id_
        )
        for id_ in ("a", None, "a")
    ]
    assert [df.count() for df in result_dfs] == [1, 0, 1]
    store.refresh()
    assert store.read(jobs.PENDING_OUTBOX_TABLE).count() == 1


def test_cost_update_copies_only_items_without_imported_costs(
    spark, company_dir, store, tmp_path, caplog
):
    item_numbers = {7: "007", 8: "008"}
    items = [
        row | dict(item_id=id_, item_number=item_numbers[id_])
        for row in items_in_category("Discrete_1")
        for id_ in item_numbers
    ]
    data_dir = company_dir(
        org_items=items,
        item_costs=[
            frozen_cost(item_id=id_, item_cost=6, cost_type="Pending")
            for id_ in item_numbers
        ],
        material_txns=with_sequential_ids(
            "txn_id",
            *(
                txn(item_id=id_, subinventory="BULK", onhand_qty=0.5)
                for id_ in item_numbers
            ),
        ),
    )
    source = write_feed_file(
        tmp_path / "drop", "process_cost_1.csv", "1,Live,007,M01,,4"
    )
    options = dict(source=source, output=store.root.uri)
    assert queries.cost_update_valuation(
        spark, data_dir, run_date=date(2024, 7, 1), **options
    ).isEmpty()
    assert "No period covers 2024-07-01" in caplog.text
    for _ in range(2):
        revalued_df = queries.cost_update_valuation(spark, data_dir, **options)
        assert collect_sorted_rows(
            revalued_df, "item_number", "old_cost", "new_cost", "value_change"
        ) == [
            ("007", 0, 4, 2),
            ("008", 0, 6, 3),
        ]


def test_error_list_numbers_invalid_records_and_reports_all_missing_flags(
    spark, company_dir
):
    def make_feed_lines(file_name, *keys):
        lines = ["HEADER", *(f"1,Live,{key},,1" for key in keys)]
        return with_sequential_ids(
            "line_no", *(dict(file_name=file_name, line_text=text) for text in lines)
        )

    invalid_item = item(
        costing_enabled=None,
        in_rollup="N",
        asset="y",
        process_costed="N",
        recipe_enabled=None,
    )
    lines = make_feed_lines(
        "discrete_cost_1.csv", "007,K01", "007,M01", ",m01"
    ) + make_feed_lines("process_cost_1.csv", "007,M01")
    data_dir = company_dir(
        org_items=[invalid_item, item(org_id=DEPOT)], feed_lines=lines
    )
    assert collect_sorted_rows(
        queries.cost_import_error_list(spark, data_dir).drop("file_name")
    ) == [
        ("discrete_cost", 1, 3, "M01-007=NOT_COSTED;NOT_IN_ROLLUP;NOT_ASSET"),
        ("discrete_cost", 2, 4, "m01-=NO_ITEM_ORG"),
        ("process_cost", 1, 2, "M01-007=NOT_PROCESS_COSTED;NOT_RECIPE"),
    ]


def test_cost_method_gap_flags_drift_above_five_percent(spark, company_dir):
    cost_pairs = {1: (100, 105), 2: (100, 105.000001), 3: (100, None), 4: (0, 7)}
    costs = [
        process_cost(item_id=id_, item_cost=cost)
        for id_, (cost, _) in cost_pairs.items()
    ]
    costs += [
        frozen_cost(item_id=id_, item_cost=cost)
        for id_, (_, cost) in cost_pairs.items()
    ]
    assert collect_sorted_rows(
        queries.cost_method_gap(spark, company_dir(item_costs=costs)),
        "item_id",
        "gap",
        "verdict",
    ) == [
        (1, 5, "ALIGNED"),
        (2, Decimal("5.000001"), "DRIFTED"),
        (3, None, "ONLY_PROCESS"),
        (4, None, "ONLY_DISCRETE"),
    ]


def test_pending_cost_revaluation_uses_net_onhand_quantity(spark, company_dir):
    pending_costs = [frozen_cost(cost_type="Pending", item_cost=12.5)] * 2 + [
        frozen_cost(cost_type="Pending", item_id=8)
    ]
    layers = [
        (7, "BULK", 5),
        (7, "YARD", -1),
        (7, "YIELD COMP", 100),
        (7, None, 100),
        (8, "BULK", 1),
    ]
    txns = [
        txn(org_id=DEPOT, item_id=id_, subinventory=subinventory, onhand_qty=qty)
        for id_, subinventory, qty in layers
    ]
    data_dir = company_dir(
        item_costs=[frozen_cost(item_cost=12), *pending_costs],
        material_txns=with_sequential_ids("txn_id", *txns),
    )
    revalued_df = queries.pending_cost_revaluation(spark, data_dir)
    assert collect_sorted_rows(revalued_df) == [
        (7, DEPOT, 4, 12, 12.5, 2),
        (8, DEPOT, 1, 0, 0, 0),
    ]


def test_cost_sheet_pivots_by_class_and_skips_periods_without_costs(spark, company_dir):
    details_by_period = {
        "APR-24": [
            ("RMW", 5),
            ("RMW", 5),
            ("RMW", 2),
            ("MAT_OH", 1),
            ("OTHER", 10),
            (None, 20),
            ("FG_MTL", None),
        ],
        "JUN-24": [("RES_COST", 3), ("RES_OH", 4), ("YIELD_RES", -0.5), ("FG_MTL", 6)],
        "ADJ-2": [("RMW", 1)],
        "ADJ-1": [("RMW", None)],
        "UNLISTED": [("RMW", 100)],
    }
    costs = [
        process_cost(period_code=p, cost_class=c, item_cost=n)
        for p, details in details_by_period.items()
        for c, n in details
    ]
    costs += [
        costs[0] | {"cost_level": 0},
        process_cost(period_code="MAY-24", item_cost=100, delete_mark=1),
    ]
    undated_periods = [lookup("PERIOD", "ADJ-2"), lookup("PERIOD", "ADJ-1")]
    data_dir = company_dir(
        item_costs=costs, lookups=COMPANY["lookups"] + undated_periods
    )
    cost_sheet_df = queries.item_cost_sheet(spark, data_dir)
    assert collect_sorted_rows(cost_sheet_df) == [
        (7, PLANT, "ADJ-1", None, None, None, None, None, None, 0, -12.5),
        (7, PLANT, "ADJ-2", 1, None, None, None, None, None, 1, 1),
        (7, PLANT, "APR-24", 7, 1, None, None, None, None, 38, None),
        (7, PLANT, "JUN-24", None, None, 3, 4, -0.5, 6, 12.5, -25.5),
    ]
    assert_matches_sql(cost_sheet_df, get_plain_sql("item_cost_sheet"), data_dir)


@pytest.fixture(
    params=[distinct.HOT_ROWS, 20, 0],
    ids=["no_hot_item", "one_hot_item", "any_item_may_be_hot"],
)
def hot_rows(request, monkeypatch):
    """Run a test with decreasing skew thresholds so that more items are treated as hot keys."""
    monkeypatch.setattr(distinct, "HOT_ROWS", request.param)


def test_cost_sheet_preserves_null_keys_and_deduplicates(spark, company_dir, hot_rows):
    costs = [process_cost(item_cost=cost) for cost in (1, 2, None)] * 10
    costs += [
        process_cost(item_id=None, period_code=code, item_cost=4)
        for code in ("APR-24", "JUN-24", "JUN-24")
    ]
    costs += [process_cost(item_id=8, org_id=None, cost_class=None, item_cost=6)] * 2
    costs += [process_cost(item_id=9, period_code=None, item_cost=100)]
    data_dir = company_dir(item_costs=costs, lookups=COMPANY["lookups"] * 2)
    cost_sheet_df = queries.item_cost_sheet(spark, data_dir)
    assert collect_sorted_rows(
        cost_sheet_df,
        "item_id",
        "org_id",
        "period_code",
        "rmw",
        "total_cost",
        "cost_change",
    ) == [
        (None, PLANT, "APR-24", 4, 4, None),
        (None, PLANT, "JUN-24", 4, 4, 0),
        (7, PLANT, "JUN-24", 3, 3, None),
        (8, None, "JUN-24", None, 6, None),
    ]
    assert queries.item_cost_sheet(spark, company_dir(item_costs=[])).isEmpty()


def test_unit_costs_with_gather_preserve_null_keys_and_deduplicate(company, hot_rows):
    costs = [
        process_cost(item_cost=5, cost_class=None, cost_level=level)
        for level in (0, 1, None)
    ] * 10
    costs += [
        process_cost(item_cost=5, cost_kind="ACCOUNTING", cost_class=name)
        for name in (None, "RMW")
    ]
    costs += [
        process_cost(item_cost=2, cost_level=None),
        process_cost(item_cost=100, period_code=None),
    ]
    costs += [
        process_cost(item_id=None, item_cost=4),
        process_cost(item_id=8, item_cost=None),
    ] * 2
    costs += [process_cost(org_id=None, item_cost=100)]
    costs += [
        frozen_cost(item_cost=3, rate=rate, cost_level=level)
        for rate, level in [(None, 1), (None, 2), (1, 1)]
    ]
    tables = company(item_costs=costs, orgs=COMPANY["orgs"] * 2)
    for gather in (False, True):
        assert collect_sorted_rows(
            unit_costs(tables, gather=gather),
            "item_id",
            "org_id",
            "period_code",
            *COST_BASIS_FILTERS,
        ) == [
            (None, PLANT, "JUN-24", None, 4, 4),
            (7, PLANT, "JUN-24", 5, 7, 5),
            (7, DEPOT, "ALL", 6, 6, 3),
            (8, PLANT, "JUN-24", None, None, None),
        ]
    for basis in COST_BASIS_FILTERS:
        assert collect_sorted_rows(
            unit_costs(tables, [basis], gather=True)
        ) == collect_sorted_rows(unit_costs(tables, [basis]))
    assert unit_costs(company(item_costs=[]), gather=True).isEmpty()
