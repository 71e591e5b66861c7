"""Inventory transaction attributes that accounting rules use to select accounts. Account id 0 means no account."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from millbook.operators.joins import (
    join_skewed,
    build_unique_lookup,
    unique_value_or_null,
)
from millbook.operators.merge import union_by_name
from millbook.sources.tables import Tables
from millbook.stock.layers import RAW_MATERIALS


def _subinventory_accounts(tables: Tables) -> DataFrame:
    """Return the material `account_id` for each org and subinventory."""
    subinventories = tables.setup.orgs.selectExpr(
        "org_id", "org_code", "inline(subinventories) AS (subinventory, account_id)"
    )
    return build_unique_lookup(
        subinventories, ["org_id", "org_code", "subinventory"]
    ).drop("matches")


def derive_txn_attributes(tables: Tables) -> DataFrame:
    """Return each transaction's subinventory account, producing org's absorption account, class and item form."""
    setup = tables.setup
    accounts = _subinventory_accounts(tables)
    absorption_accounts = accounts.filter(
        col("subinventory") == RAW_MATERIALS
    ).selectExpr("org_code AS producing_org", "account_id AS absorbing_id")
    txn_types = setup.codes("TXN_TYPE").selectExpr(
        "code AS type_code", "txn_class", "true AS known_type"
    )
    txns = setup.attach(
        tables.material_txns, accounts.drop("org_code"), ["org_id", "subinventory"]
    )
    txns = setup.attach(
        setup.attach(txns, absorption_accounts, "producing_org"), txn_types, "type_code"
    )
    return join_skewed(
        txns, tables.master_items.select("item_id", "item_form"), "item_id"
    ).selectExpr(
        "txn_id",
        "coalesce(account_id, 0) AS subinventory_account",
        "coalesce(absorbing_id, 0) AS absorption_account",
        "txn_class",
        "IF(known_type, producing_org, NULL) AS producing_org",
        "item_form",
    )


def get_revaluation_accounts(tables: Tables) -> DataFrame:
    """Count the distinct stock accounts of each process-costed transaction, and return the account if it is unique."""
    lines = tables.acct_lines.filter("costing = 'PROCESS'")
    return (
        tables.setup.attach(
            lines,
            _subinventory_accounts(tables).drop("org_code"),
            ["org_id", "subinventory"],
        )
        .selectExpr(
            "txn_id", "IF(line_type = 'INV', account_id, NULL) AS stock_account"
        )
        .distinct()
        .groupBy("txn_id")
        .agg(
            expr("count(stock_account) AS accounts"),
            expr("IF(count(stock_account) = 1, max(stock_account), 0) AS account_id"),
        )
    )


def flag_listed_suppliers(tables: Tables, run_date: date) -> DataFrame:
    """Return each transaction's PO supplier and whether it was on the special-accounting list on the transaction date.

    Both are null unless the PO has exactly one supplier, and both the supplier and the transaction type are known.
    A listing's null end date defaults to the day after `run_date`.
    """
    setup = tables.setup
    suppliers = setup.attach(
        tables.po_shipments.groupBy("po_id").agg(
            unique_value_or_null("vendor_num").alias("vendor_num")
        ),
        setup.codes("SUPPLIER").selectExpr("code AS vendor_num"),
        "vendor_num",
        "left_semi",
    )
    listings = setup.codes("LISTED_SUPPLIER").select(
        expr("code AS vendor_num"),
        coalesce("end_date", lit(run_date + timedelta(days=1))).alias("listed_to"),
    )
    txn_types = setup.codes("TXN_TYPE").selectExpr(
        "code AS type_code", "true AS known_type"
    )
    po_txns = join_skewed(
        tables.material_txns.filter("po_id IS NOT NULL"), suppliers, "po_id"
    )
    po_txns = setup.attach(po_txns, txn_types, "type_code").withColumn(
        "vendor_num", expr("IF(known_type, vendor_num, NULL)")
    )
    flagged_txns = setup.attach(po_txns, listings, "vendor_num").selectExpr(
        "txn_id",
        "vendor_num",
        "CASE WHEN listed_to >= CAST(txn_ts AS date) THEN 'Y' WHEN vendor_num IS NOT NULL THEN 'N' END AS listed",
    )
    # Most transactions have no PO. They bypass the join to avoid skew on the null join key.
    return union_by_name(
        [flagged_txns, tables.material_txns.filter("po_id IS NULL").select("txn_id")]
    )
