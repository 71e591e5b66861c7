"""Yields, WIP activity and cost variances for production batches.

A batch consumes materials (WIP ISSUE), produces products (WIP COMP) and is signed off per product and
lot (BATCH COMP). On a sign-off, `quantity` is the actual yield and `batch_size` is the planned quantity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from millbook.accounting.lines import (
    DISCRETE_STOCK_LINE,
    FINAL_JOURNAL,
    PROCESS_STOCK_LINE,
    STOCK_LINE,
    get_lines_for_txns,
)
from millbook.costing.unit_costs import ITEM_ORG, with_unit_cost
from millbook.functions.accounts import format_account
from millbook.functions.filters import equal_to, in_date_range
from millbook.functions.money import extended_cost, total
from millbook.operators.aggregates import last_per_key
from millbook.operators.joins import join_skewed
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import materialize
from millbook.sources.tables import Tables

PRODUCT_KEY = ("batch_id", "item_id")
PRODUCT_LOT_KEY = (*PRODUCT_KEY, "lot")
VARIANCE_COLUMNS = (
    "yield_qty",
    "batch_size",
    "unit_cost",
    "status",
    "total_difference",
    "yield_var",
    "usage_var",
)
ACTIVITY_COLUMNS = (
    "txn_id",
    *PRODUCT_KEY,
    "txn_class",
    "quantity",
    "amount",
    "wip_account",
)
REPORT_ORDER = ("batch_id", "section", "item_number", "item_id", "txn_id")


def get_batch_txns(tables: Tables, *txn_classes: str) -> DataFrame:
    """Return batch transactions of the given classes, with a `txn_class` column."""
    return tables.setup.of_class(
        tables.material_txns.filter("batch_id IS NOT NULL"), *txn_classes
    )


def compute_batch_yields(
    tables: Tables,
    date_from: date | None = None,
    date_to: date | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Compute the yield, planned size and lower-level unit cost of each batch product signed off in the date range.

    The latest sign-off for a lot supersedes earlier ones; sign-offs with the same `updated_ts` are summed.
    """
    sign_offs = (
        get_batch_txns(tables, "BATCH COMP")
        .filter(in_date_range("txn_ts", date_from, date_to) & equal_to(batch_id=batch))
        .selectExpr(
            *PRODUCT_LOT_KEY,
            "updated_ts",
            "quantity AS yield_qty",
            "batch_size",
            "struct(txn_id, org_id, txn_ts AS completed_ts, batch_complete) AS last_entry",
        )
    )
    measures = [
        expr("sum(yield_qty) AS yield_qty"),
        expr("sum(batch_size) AS batch_size"),
        expr("max(last_entry) AS last_entry"),
    ]
    lot_versions = sign_offs.groupBy(*PRODUCT_LOT_KEY, "updated_ts").agg(*measures)
    products = (
        last_per_key(lot_versions, PRODUCT_LOT_KEY, ["updated_ts"])
        .groupBy(*PRODUCT_KEY)
        .agg(*measures)
    )
    products_with_period = tables.setup.with_period(
        products.select("*", "last_entry.*"), "completed_ts"
    )
    return with_unit_cost(products_with_period, tables, "lower_cost").selectExpr(
        *PRODUCT_KEY,
        "org_id",
        "completed_ts",
        "batch_complete",
        "yield_qty",
        "batch_size",
        "coalesce(unit_cost, 0) AS unit_cost",
    )


def get_wip_activity(tables: Tables, yields: DataFrame) -> DataFrame:
    """Return issues and completions for the batches in `yields`, regardless of date, with amount and WIP account.

    An issue adds its posted value to WIP. A completion relieves WIP at the product's unit cost.
    """
    on_wip_account = expr(
        f"{FINAL_JOURNAL} AND accounting_class IN ('IVA', 'OFFSET')"
    ) & (col("account.segment4") == tables.settings.batch_wip_account)
    measures = {
        "process_value": expr(f"IF({PROCESS_STOCK_LINE}, base_value, NULL)"),
        "discrete_value": expr(f"IF({DISCRETE_STOCK_LINE}, abs(base_value), NULL)"),
        "account": when(on_wip_account, format_account()),
    }
    wip_txns = get_batch_txns(tables, "WIP ISSUE", "WIP COMP")
    wip_txns = join_skewed(
        wip_txns, yields.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    posted_values = (
        get_lines_for_txns(
            tables.acct_lines.filter(expr(STOCK_LINE) | on_wip_account),
            wip_txns,
            **measures,
        )
        .groupBy("txn_id")
        .agg(
            expr(
                "coalesce(abs(sum(process_value)), 0) + coalesce(sum(discrete_value), 0) AS booked_value"
            ),
            expr("min(account) AS wip_account"),
        )
    )
    amount_expr = "IF(txn_class = 'WIP ISSUE', coalesce(booked_value, 0), -abs(quantity * unit_cost))"
    return (
        join_skewed(wip_txns, yields.select(*PRODUCT_KEY, "unit_cost"), PRODUCT_KEY)
        .join(posted_values, "txn_id", "left")
        .withColumn("amount", expr(f"CAST({amount_expr} AS decimal(38,9))"))
        .select(
            *ACTIVITY_COLUMNS, "txn_ts", "type_code", "org_id", "producing_org", "uom"
        )
    )


def compute_batch_variances(yields: DataFrame, activity: DataFrame) -> DataFrame:
    """Split each batch's remaining WIP balance into yield and usage variances per product.

    The yield variance is the value of the shortfall against plan. The remainder is attributed to material
    usage and allocated by planned size. Amounts are null unless the status is OK. The status is ERROR if
    sign-off and completion quantities differ, or N/A if the product is flagged as incomplete.
    """
    products = yields.withColumn(
        "shortfall", extended_cost("batch_size - yield_qty", "unit_cost")
    )
    wip_amounts = activity.selectExpr(
        "batch_id", "amount", "IF(txn_class = 'WIP COMP', quantity, NULL) AS completed"
    )
    batch_totals = (
        union_by_name(
            [
                products.select("batch_id", "yield_qty", "batch_size", "shortfall"),
                wip_amounts,
            ]
        )
        .groupBy("batch_id")
        .agg(
            expr("coalesce(sum(completed), 0) = sum(yield_qty) AS balanced"),
            total("amount", 9).cast("decimal(37,9)").alias("difference"),
            total("shortfall", 9).cast("decimal(37,9)").alias("all_shortfall"),
            expr("sum(batch_size) AS all_planned"),
        )
    )
    status_expr = "CASE WHEN NOT balanced THEN 'ERROR' WHEN batch_complete <> 'Y' THEN 'N/A' ELSE 'OK' END"
    usage_variance_expr = """
        CASE WHEN status <> 'OK' OR batch_size IS NULL THEN NULL
             WHEN all_planned = 0 THEN 0
             ELSE double(difference - all_shortfall) * double(batch_size) / double(all_planned)
        END"""
    return (
        join_skewed(products, batch_totals, "batch_id", "inner")
        .withColumn("status", expr(status_expr))
        .selectExpr(
            *yields.columns,
            "status",
            "CAST(IF(status = 'OK', difference, NULL) AS decimal(38,9)) AS total_difference",
            "CAST(IF(status = 'OK', shortfall, NULL) AS decimal(38,9)) AS yield_var",
            f"{usage_variance_expr} AS usage_var",
        )
    )


def build_variance_report(
    tables: Tables,
    date_from: date | None = None,
    date_to: date | None = None,
    batch: str | None = None,
    txn_class: str | None = None,
    item: str | None = None,
    complete: str | None = None,
) -> DataFrame:
    """Union the activity and variance rows. Sorting by `REPORT_ORDER` lists each batch's activity first.

    `txn_class` and `item` filter the output rows without affecting the variances. `complete` keeps batches
    that have a product with that `batch_complete` flag, treating a null flag as N.
    """
    setup = tables.setup
    yields = materialize(compute_batch_yields(tables, date_from, date_to, batch))
    activity = materialize(get_wip_activity(tables, yields))
    variances = compute_batch_variances(yields, activity).selectExpr(
        "*",
        "'VARIANCE' AS section",
        "'BATCH COMP' AS txn_class",
        "completed_ts AS txn_ts",
    )
    report = union_by_name(
        [activity.selectExpr("*", "'ACTIVITY' AS section"), variances]
    )
    if complete is not None:
        matching_products = yields.filter(
            coalesce("batch_complete", lit("N")) == complete
        )
        report = join_skewed(
            report,
            matching_products.select("batch_id").distinct(),
            "batch_id",
            "left_semi",
        )
    report = join_skewed(
        report, tables.org_items.select(*ITEM_ORG, "item_number"), ITEM_ORG
    )
    report = setup.look_up(
        report,
        "type_code",
        setup.codes("TXN_TYPE").selectExpr("code", "description AS type_name"),
    )
    txn_cols = (
        "txn_id",
        "txn_ts",
        "txn_class",
        "type_name",
        "org_code",
        "producing_org",
        "item_id",
        "item_number",
    )
    movement_cols = ("uom", "quantity", "amount", "wip_account")
    return (
        setup.with_org(report, "org_code", how="left")
        .filter(equal_to(txn_class=txn_class, item_number=item))
        .select(
            "batch_id",
            "section",
            *txn_cols,
            *movement_cols,
            "batch_complete",
            *VARIANCE_COLUMNS,
        )
    )


def find_unsigned_batches(tables: Tables, run_date: date) -> DataFrame:
    """Return batches that have WIP transactions but no sign-off, with their open WIP value."""
    signed_off_ids = get_batch_txns(tables, "BATCH COMP").select("batch_id").distinct()
    wip_txns = join_skewed(
        get_batch_txns(tables, "WIP ISSUE", "WIP COMP"),
        signed_off_ids,
        "batch_id",
        "left_anti",
    )
    lines = get_lines_for_txns(
        tables.acct_lines.filter(STOCK_LINE), wip_txns, base_value=col("base_value")
    )
    stock_values = lines.groupBy("txn_id").agg(
        total("base_value", 6).alias("stock_value")
    )
    return (
        wip_txns.join(stock_values, "txn_id", "left")
        .groupBy("batch_id")
        .agg(
            expr("count_if(txn_class = 'WIP ISSUE') AS issues"),
            expr("count_if(txn_class = 'WIP COMP') AS completions"),
            expr("count_if(stock_value IS NULL) AS uncosted"),
            total("-stock_value", 6).alias("wip_value"),
            expr("max(txn_ts) AS last_ts"),
        )
        .withColumn("idle_days", datediff(lit(run_date), "last_ts"))
    )
