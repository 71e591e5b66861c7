"""Forward traceability of lots on quality hold through production."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millbook.functions.money import total
from millbook.operators.joins import join_skewed
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import materialize
from millbook.sources.exports import write_partitioned
from millbook.sources.tables import Tables
from millbook.stock.layers import IS_PHYSICAL_MOVEMENT

LOT = ("item_id", "lot")

_IS_QUALITY_HOLD = "txn_class = 'QUALITY HOLD'"
_IS_WIP_ISSUE = "txn_class = 'WIP ISSUE' AND quantity < 0 AND batch_id IS NOT NULL"
_IS_WIP_COMPLETION = "txn_class = 'WIP COMP' AND quantity > 0 AND batch_id IS NOT NULL"
_IS_LOT = "batch_id IS NULL"

# After this many hops, the lots found so far are rewritten as one table to keep the query plan small.
_HOPS_PER_MERGE = 16


def find_affected_lots(tables: Tables) -> DataFrame:
    """Return held lots and their downstream lots, with `hops`, the minimum number of batches from a held lot.

    A breadth-first search traverses from lots to the batches that consumed them, then to those batches' output
    lots, which avoids cross-joining a batch's inputs and outputs. Edges are deduplicated and partitioned by
    transaction class, and no batch is visited twice. The search ends when a hop finds no new lots.
    """
    lot_txns = tables.material_txns.filter("lot IS NOT NULL")
    movements = tables.setup.of_class(lot_txns, "QUALITY HOLD", "WIP ISSUE", "WIP COMP")
    edges = movements.filter(
        f"({_IS_QUALITY_HOLD}) OR ({_IS_WIP_ISSUE}) OR ({_IS_WIP_COMPLETION})"
    ).select("batch_id", *LOT, "txn_class")
    edges = write_partitioned(edges.distinct(), None, by="txn_class")
    issues = edges.filter("txn_class = 'WIP ISSUE'")
    outputs = edges.filter("txn_class = 'WIP COMP'")
    # Each node is either a lot or a batch. Storing both in one table requires only one write per hop.
    new_nodes = (
        edges.filter(_IS_QUALITY_HOLD)
        .selectExpr(*LOT, "string(NULL) AS batch_id")
        .distinct()
    )
    visited_dfs: list[DataFrame] = []
    for hops in count():
        visited_dfs.append(materialize(new_nodes.withColumn("hops", lit(hops))))
        frontier = visited_dfs[-1].filter(_IS_LOT)
        if frontier.isEmpty():
            break
        if len(visited_dfs) > _HOPS_PER_MERGE:
            visited_dfs = [materialize(union_by_name(visited_dfs))]
        visited = union_by_name(visited_dfs)
        batches = (
            join_skewed(issues, frontier.select(*LOT), LOT, "left_semi")
            .select("batch_id")
            .distinct()
        )
        batches = batches.join(visited.select("batch_id"), "batch_id", "left_anti")
        output_lots = (
            join_skewed(outputs, batches, "batch_id", "left_semi")
            .select(*LOT)
            .distinct()
        )
        new_nodes = union_by_name(
            [output_lots.join(visited.select(*LOT), list(LOT), "left_anti"), batches]
        )
    return union_by_name(visited_dfs).filter(_IS_LOT).drop("batch_id")


def with_stock_on_hand(lots: DataFrame, txns: DataFrame) -> DataFrame:
    """Add `onhand_qty`, each lot's on-hand quantity across all orgs."""
    layers = txns.filter(
        f"lot IS NOT NULL AND onhand_qty IS NOT NULL AND {IS_PHYSICAL_MOVEMENT}"
    )
    on_hand = layers.groupBy(*LOT).agg(total("onhand_qty", 3).alias("onhand_qty"))
    return lots.join(on_hand, list(LOT), "left").fillna({"onhand_qty": 0})
