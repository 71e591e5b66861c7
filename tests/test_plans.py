"""Tests for physical plan properties that only matter at scale and would go unnoticed on small data."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millbook import Tables
from millbook.catalog import QUERIES
from millbook.manufacturing.batches import (
    compute_batch_yields,
    find_unsigned_batches,
    get_wip_activity,
)
from millbook.operators.joins import join_skewed
from millbook.sources import tables as tables_module
from millbook.sources.overlays import OVERLAYS
from millbook.stock.valuation import valued_stock
from tests.company import lookup, collect_sorted_rows
from tests.plans import explain_plan, shuffle_keys

# Queries fully covered by a single physical plan. For receipt lines, the plan covers everything after order matching.
SINGLE_PLAN_QUERIES = [
    "absorption_totals",
    "batch_yield",
    "cost_txns_by_period",
    "derive_inventory_fields",
    "feed_load_summary",
    "inventory_rejects_by_rule",
    "invoice_variance_totals",
    "listed_supplier_flag",
    "open_wip_aging",
    "receiving_register_summary",
    "subledger_journal_reconciliation",
    "three_way_match",
]


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_nested_loop_window_or_python_operators(spark, tiny_dir, name):
    plan = explain_plan(QUERIES[name](spark, tiny_dir))
    assert not re.search(
        "NestedLoop|Cartesian|Exchange SinglePartition|Window|Python", plan
    )


def test_skewed_partitions_are_split_in_chained_joins_with_aggregates(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    facts = spark.range(0, 120_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 1, id % 1000) AS k"
    )
    grouped = spark.range(5000).groupBy(expr("id % 1000 AS k"))
    joined = join_skewed(
        join_skewed(facts, grouped.count(), "k"),
        grouped.agg(F.max("id").alias("top")),
        "k",
    )
    result = joined.agg(F.sum("count"), F.sum("top"), F.sum("id"))
    assert result.collect()[0][0] == 5 * 120_000
    assert explain_plan(result).count("skew=true") == 2


def test_setup_tables_are_broadcast_only_within_size_threshold(
    spark, tiny_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with_broadcast = QUERIES["cost_txns_by_period"](spark, tiny_dir)
    monkeypatch.setattr(tables_module, "SETUP_BROADCAST_BYTES", 0)
    without_broadcast = QUERIES["cost_txns_by_period"](spark, tiny_dir)
    assert "Broadcast" in explain_plan(with_broadcast)
    assert "Broadcast" not in explain_plan(without_broadcast)
    assert collect_sorted_rows(without_broadcast) == collect_sorted_rows(with_broadcast)


@pytest.mark.parametrize("name", ["item_cost_sheet", "unit_costs"])
def test_cost_details_are_shuffled_once_and_sorted_once(spark, tiny_dir, name):
    result = QUERIES[name](spark, tiny_dir)
    assert shuffle_keys(result) == [["item_id", "org_id"]]
    post_shuffle_plan = explain_plan(result).partition("Exchange")[0]
    assert post_shuffle_plan.count("Sort [") == 1
    assert "HashAggregate" not in post_shuffle_plan


def test_roll_forward_shuffles_cost_details_once_and_never_shuffles_opening_qty(
    spark, tiny_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    roll_forward = QUERIES["stock_roll_forward"](spark, tiny_dir)
    shuffles = shuffle_keys(roll_forward)
    assert len(shuffles) == 5
    assert not any("item_cost" in keys for keys in shuffles)
    assert "opening_qty" not in explain_plan(roll_forward).partition("Exchange")[2]


def test_report_filters_are_pushed_down_to_scans(spark, tiny_dir):
    plan = explain_plan(
        valued_stock(Tables(spark, tiny_dir), "MAY-24", item_from="0000005"),
        "formatted",
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "EqualTo(period_code,MAY-24)" in pushed_filters
    assert "GreaterThanOrEqual(item_number,0000005)" in pushed_filters
    assert "IsNotNull(onhand_qty)" in pushed_filters


def test_open_ended_period_causes_no_shuffle(spark, company, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    periods = {
        "OLD": (date(1700, 1, 1), date(1800, 1, 1)),
        "PAST": (date(1850, 1, 1), date(2023, 12, 30)),
        "DAY": (date(2024, 1, 1), date(2024, 1, 1)),
        "EVER": (date(2024, 1, 2), date(9999, 12, 30)),
        "BACKWARDS": (date(2024, 1, 1), date(2023, 1, 1)),
        "UNDATED": (None, None),
    }
    tables = company(
        lookups=[
            lookup("PERIOD", code, start_date=start, end_date=end)
            for code, (start, end) in periods.items()
        ]
    )
    cases = [
        (None, None),
        (datetime(1750, 1, 1), "OLD"),
        (datetime(1820, 1, 1), None),
        (datetime(1969, 1, 1), "PAST"),
    ]
    cases += [
        (datetime(2023, 12, 31), None),
        (datetime(2024, 1, 1, 23, 59), "DAY"),
        (datetime(2024, 1, 2), "EVER"),
    ]
    cases += [(datetime(9999, 12, 30, 23), "EVER"), (datetime(9999, 12, 31), None)]
    result = tables.setup.with_period(
        spark.createDataFrame([case[:1] for case in cases], "at timestamp_ntz"), "at"
    )
    assert not re.search(r"\bExchange|NestedLoop", explain_plan(result))
    assert collect_sorted_rows(result, "at", "period_code") == cases


def make_skewed_pool(spark, struct_name, num_rows, label_expr):
    columns = (
        "1 AS pool",
        f"struct(id) AS {struct_name}",
        f"string({label_expr}) AS label",
        "2.0 AS quantity",
    )
    return spark.range(num_rows).selectExpr(*columns)


@pytest.mark.parametrize("table", OVERLAYS)
def test_bucketed_overlays_are_never_shuffled(spark, company, store, configure, table):
    def upsert_overlays(run):
        for overlay in OVERLAYS[table]:
            overlay.upsert(run, spark.createDataFrame([{}], overlay.schema))

    for _ in range(2):
        store.execute(upsert_overlays, Tables(spark))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def check_scans(node):
        """Return whether each scan under the node is bucketed, asserting that no shuffle reads only bucketed scans."""
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        bucketed = (
            [flag for child in children for flag in check_scans(child)]
            if children
            else [node.bucketedScan()]
        )
        assert node.nodeName() != "Exchange" or not all(bucketed)
        return bucketed

    plan = (
        store.current(company())
        .read(table)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    assert sum(check_scans(plan)) >= len(OVERLAYS[table])
