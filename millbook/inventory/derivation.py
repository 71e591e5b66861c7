"""Map the legacy codes of staged stock movements to orgs, item, transaction type and account.

A code that matches zero or multiple setup rows resolves to null. Validation then rejects only that movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from millbook.functions.accounts import split_account
from millbook.functions.dates import parse_iso_date
from millbook.functions.text import trim_to_null
from millbook.operators.joins import join_skewed, build_unique_lookup
from millbook.operators.merge import union_by_name
from millbook.sources.setup import Setup

IS_NEW = "upper(status_flag) <=> 'NEW'"

# The legacy system has no fields for these values and sends them in item and account segments.
LEGACY_FIELD_MAPPING = {
    "item_segment1": "item_number",
    "dsp_segment1": "legacy_type",
    "dsp_segment3": "producing_org",
    "dsp_segment4": "legacy_reason",
    "dst_segment1": "sending_warehouse",
    "dst_segment2": "receiving_warehouse",
    "dst_segment5": "pallet",
}

# Columns looked up from the setup and item tables for posting.
LOOKUP_COLUMNS = (
    "org_id",
    "dest_org_id",
    "item_id",
    "subinventory",
    "type_code",
    "txn_class",
    "account_segments",
)


def clean_text(df: DataFrame) -> DataFrame:
    """Trim the source string columns, converting blanks to null, and give the legacy fields descriptive names."""
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in LOOKUP_COLUMNS
    ]
    return df.withColumns(
        {name: trim_to_null(name) for name in string_cols}
    ).withColumnsRenamed(LEGACY_FIELD_MAPPING)


def _get_txn_types(setup: Setup) -> DataFrame:
    return setup.codes("TXN_TYPE").selectExpr(
        "reason_code",
        "txn_code AS transaction_code",
        "status_code",
        "code AS type_code",
        "txn_class",
    )


def get_wildcard_status_types(setup: Setup) -> DataFrame:
    """Return the wildcard type for each reason and transaction code. Its null status matches any status."""
    return build_unique_lookup(
        _get_txn_types(setup).filter("status_code IS NULL"),
        ["reason_code", "transaction_code"],
    )


def _with_txn_type(df: DataFrame, setup: Setup) -> DataFrame:
    """Add `type_code` and `txn_class` if exactly one type matches, by exact or wildcard status."""
    join_keys = ["reason_code", "transaction_code"]
    type_struct = "struct(type_code, txn_class)"
    wildcard_types = get_wildcard_status_types(setup).selectExpr(
        *join_keys, f"{type_struct} AS general"
    )
    exact_types = build_unique_lookup(
        _get_txn_types(setup), [*join_keys, "status_code"]
    )
    exact_types = exact_types.selectExpr(
        *join_keys, "status_code", f"{type_struct} AS specific"
    )
    joined = setup.attach(
        setup.attach(df, wildcard_types, join_keys),
        exact_types,
        [*join_keys, "status_code"],
    )
    match_expr = "CASE WHEN specific IS NULL THEN general WHEN general IS NULL THEN specific END AS fitting"
    return (
        joined.selectExpr("*", match_expr)
        .select("*", "fitting.*")
        .drop("general", "specific", "fitting")
    )


def _with_location(
    df: DataFrame, setup: Setup, items: DataFrame, warehouse: str, prefix: str
) -> DataFrame:
    """Add the warehouse's `org_id`, that org's `item` struct and its `subinventory`, each prefixed with `prefix`."""
    org_col = f"{prefix}org_id"
    orgs = setup.orgs.selectExpr("org_code", f"org_id AS {org_col}")
    warehouses = setup.attach(
        setup.caseless("WAREHOUSE", "org_code"), orgs, "org_code"
    ).drop("org_code")
    item_lookup = items.selectExpr(
        f"org_id AS {org_col}", "item_number", f"item AS {prefix}item"
    )
    joined = join_skewed(
        setup.look_up(df, f"upper({warehouse})", warehouses),
        item_lookup,
        [org_col, "item_number"],
    )
    subinventories = setup.caseless("SUBINV", f"{prefix}subinventory")
    return setup.look_up(joined, f"upper({prefix}item.catalog_group)", subinventories)


def derive_fields(
    staged: DataFrame, setup: Setup, org_items: DataFrame, *item_columns: str
) -> DataFrame:
    """Clean the staged rows and enrich them with the setup and item fields required for posting.

    The `item` and `dest_item` structs also include `item_columns` from `org_items`.
    """
    items = org_items.withColumn(
        "item", struct("item_id", "catalog_group", *item_columns)
    )
    # Most movements have no destination, so they skip the destination join.
    cleaned = clean_text(staged)
    transfers = _with_location(
        cleaned.filter("dest_warehouse IS NOT NULL"),
        setup,
        items,
        "dest_warehouse",
        "dest_",
    )
    movements = union_by_name([transfers, cleaned.filter("dest_warehouse IS NULL")])
    movements = _with_location(movements, setup, items, "source_warehouse", "")
    accounts = setup.codes("REASON").select(
        "code", split_account("description").alias("account_segments")
    )
    movements = setup.look_up(_with_txn_type(movements, setup), "reason_code", accounts)
    return with_batch_details(movements.withColumn("item_id", col("item.item_id")))


def with_batch_details(cleaned: DataFrame) -> DataFrame:
    """Parse numeric and date strings; invalid values become null. A BATCH COMP row always completes its batch."""
    return cleaned.withColumns(
        {
            "batch_size": expr("try_cast(batch_size AS decimal(18,3))"),
            "pallet": expr(
                r"IF(pallet RLIKE r'^\d{1,18}\z', try_cast(pallet AS bigint), NULL)"
            ),
            "batch_complete": expr("IF(txn_class = 'BATCH COMP', 'Y', batch_complete)"),
            "completion_date": parse_iso_date("batch_completion_date"),
        }
    )
