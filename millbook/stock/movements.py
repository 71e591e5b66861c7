"""Stock movement reports: roll-forward, in-transit aging and activity counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from millbook.costing.unit_costs import ITEM_ORG, with_unit_cost
from millbook.functions.money import extended_cost
from millbook.operators.aggregates import aggregate_with_subtotals
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import with_exclusive_running_sum
from millbook.sources.tables import Tables
from millbook.stock.layers import IN_TRANSIT, IS_PHYSICAL_MOVEMENT

# 2^14 registers per sketch give a standard error below one percent.
_SKETCH_BITS = 14


def roll_forward(tables: Tables, as_of_date: date) -> DataFrame:
    """Return opening, inbound, outbound and closing quantities and closing value per item, org and period.

    Each item and org covers every period, active or not, from its first movement to the last started by `as_of_date`.
    """
    setup = tables.setup
    calendar = (
        setup.codes("PERIOD")
        .filter(col("start_date") <= as_of_date)
        .selectExpr(
            "code AS period_code",
            "row_number() OVER (PARTITION BY lookup_type ORDER BY start_date, code) AS period_no",
            "int(count(*) OVER (PARTITION BY lookup_type)) AS periods",
        )
    )
    movements = setup.with_period(
        tables.material_txns.filter(IS_PHYSICAL_MOVEMENT), "txn_ts", how="inner"
    )
    period_totals = (
        setup.attach(movements, calendar, "period_code", "inner")
        .groupBy(*ITEM_ORG, F.expr("period_no AS active_no"), "periods")
        .agg(
            F.expr("sum(greatest(quantity, 0)) AS added"),
            F.expr("sum(least(quantity, 0)) AS removed"),
        )
    )
    # Each window partition has at most one row per period. Balances are then forward-filled into inactive periods.
    period_window = "OVER (PARTITION BY item_id, org_id ORDER BY active_no)"
    balances = (
        period_totals.selectExpr(
            "*",
            f"CAST(sum(added + removed) {period_window} AS decimal(37,3)) AS balance",
            f"coalesce(lead(active_no) {period_window} - 1, periods) AS idle_until",
        )
        .selectExpr("*", "explode(sequence(active_no, idle_until)) AS period_no")
        .selectExpr(
            *ITEM_ORG,
            "period_no",
            "IF(period_no = active_no, added, 0) AS qty_in",
            "IF(period_no = active_no, removed, 0) AS qty_out",
            "balance AS closing_qty",
        )
    )
    period_balances = setup.attach(
        balances, calendar.drop("periods"), "period_no", "inner"
    )
    costed_balances = with_unit_cost(
        period_balances, tables, "component_cost", gather=True
    )
    # Derive the opening quantity after the join to avoid shuffling an extra column.
    return costed_balances.withColumn(
        "opening_qty", F.expr("closing_qty - (qty_in + qty_out)")
    ).select(
        *ITEM_ORG,
        "period_code",
        *(
            col(name).cast("decimal(38,3)")
            for name in ("opening_qty", "qty_in", "qty_out", "closing_qty")
        ),
        extended_cost("closing_qty", "coalesce(unit_cost, 0)")
        .cast("decimal(38,9)")
        .alias("closing_value"),
    )


def open_transfers(txns: DataFrame, run_date: date) -> DataFrame:
    """Return dispatches still open after applying receipts in FIFO order, with `open_qty` and `age_days`.

    The net in-transit quantity is allocated to the most recent dispatches.
    """
    movements = txns.filter(f"subinventory = '{IN_TRANSIT}'").select(
        "txn_id", *ITEM_ORG, "txn_ts", "quantity"
    )
    in_transit = (
        movements.groupBy(*ITEM_ORG)
        .agg(F.expr("sum(quantity) AS on_road"))
        .filter("on_road > 0")
    )
    dispatches = join_skewed(
        movements.filter("quantity > 0"), in_transit, ITEM_ORG, "inner"
    )
    return (
        with_exclusive_running_sum(
            dispatches, ITEM_ORG, [desc("txn_ts"), desc("txn_id")], "quantity", "newer"
        )
        .filter("newer < on_road")
        .select(
            "txn_id",
            *ITEM_ORG,
            F.expr(
                "CAST(least(quantity, on_road - newer) AS decimal(18,3)) AS open_qty"
            ),
            datediff(lit(run_date), "txn_ts").alias("age_days"),
        )
    )


def approx_distinct_activity(txns: DataFrame) -> DataFrame:
    """Estimate distinct item, lot and batch counts by org and month, by org, by month and overall.

    HyperLogLog sketches are built once per org and month, then merged for the coarser grouping sets.
    """
    sketch_inputs = {
        "item_count": "item_id",
        "lot_count": "IF(lot IS NULL, NULL, xxhash64(item_id, lot))",
        "batch_count": "IF(batch_id IS NULL, NULL, xxhash64(batch_id))",
    }
    sketches = txns.groupBy(
        "org_id", F.expr("trunc(CAST(txn_ts AS date), 'MM') AS txn_month")
    ).agg(
        F.expr("count(*) AS txns"),
        *(
            F.expr(f"hll_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}")
            for name, expr in sketch_inputs.items()
        ),
    )
    scopes = {
        "ORG_MONTH": ("org_id", "txn_month"),
        "ORG": ("org_id",),
        "MONTH": ("txn_month",),
        "ALL": (),
    }
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in sketch_inputs
    ]
    return aggregate_with_subtotals(
        sketches,
        "scope",
        scopes,
        [F.expr("coalesce(sum(txns), 0) AS txns"), *estimates],
    )
