"""Period-end accruals for goods and services received but not yet invoiced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lead, lit, sort_array

from millbook.functions.money import extended_cost, total
from millbook.purchasing.orders import PO_PRICE
from millbook.purchasing.receiving import get_deliveries_and_invoices
from millbook.sources.tables import Tables

_GROUP_KEYS = ("org_id", "vendor_num")


def compute_accruals(tables: Tables, run_date: date) -> DataFrame:
    """Compute the count and value of open shipments by org and supplier, for each period ended by the run date.

    A shipment's balance changes only in periods with activity. Each balance is valued once and aggregated
    by org and supplier, then exploded across the periods in which it is effective.
    """
    periods = tables.setup.codes("PERIOD").filter(col("end_date") <= run_date)
    # This array and each shipment's window below are bounded by the number of calendar periods.
    period_ends = periods.agg(sort_array(collect_set("end_date"))).scalar()
    balance_changes = (
        get_deliveries_and_invoices(tables)
        .filter(col("day") <= run_date)
        .withColumn("ends", period_ends)
        .groupBy(
            "shipment_id", expr("get(filter(ends, end -> end >= day), 0) AS since")
        )
        .agg(total("coalesce(delivered, -invoiced)", 3).alias("change"))
        .filter("since IS NOT NULL")
    )
    shipment_window = Window.partitionBy("shipment_id").orderBy("since")
    balance_cols = {
        "excess": F.sum("change").over(shipment_window),
        "until": lead("since").over(shipment_window),
    }
    shipment_cols = (
        "shipment_id",
        "ship_to_org_id AS org_id",
        "vendor_num",
        f"{PO_PRICE} AS price",
    )
    aggregates = (
        F.sum("open_shipments").alias("open_shipments"),
        F.sum("unpriced").alias("unpriced"),
        total("accrued_value", 2).alias("accrued_value"),
    )
    accruals = (
        balance_changes.withColumns(balance_cols)
        .filter("excess > 0")
        .join(tables.po_shipments.selectExpr(*shipment_cols), "shipment_id")
        .withColumns({"open_shipments": lit(1), "unpriced": expr("int(price IS NULL)")})
        .withColumn("accrued_value", F.round(extended_cost("excess", "price"), 2))
        .groupBy(*_GROUP_KEYS, "since", "until")
        .agg(*aggregates)
        .withColumn("ends", period_ends)
        .withColumn(
            "end_date",
            expr(
                "explode(filter(ends, end -> end >= since AND NOT (end >= until) <=> true))"
            ),
        )
        .groupBy(*_GROUP_KEYS, "end_date")
        .agg(*aggregates)
    )
    by_period = tables.setup.attach(
        accruals,
        periods.selectExpr("code AS period_code", "end_date"),
        "end_date",
        "inner",
    )
    return tables.setup.with_vendor_name(by_period).select(
        "period_code",
        *_GROUP_KEYS,
        "vendor_name",
        "open_shipments",
        "unpriced",
        "accrued_value",
        "end_date",
    )
