"""A Merkle manifest of a corpus: one root digest, plus a witness (inclusion proof) for every document.

Given the root, a single document can be verified without the rest of the corpus. Each source has its own tree over
its documents, and a top-level tree combines these subroots.

A tree is partitioned into aligned blocks, each a whole subtree, so a large source is distributed over many tasks.
A task appends a block's nodes to an `IncrementalMerkleTree`. The block roots are then appended in the same way, tier
by tier, and each block's witness is appended to the witnesses of all its nodes.

Edge cases: null is encoded differently from every value, including the empty string. Sources are sorted by their
UTF-8 bytes, nulls first. Within a source, leaves are sorted by doc_id, nulls first, and then by digest; duplicate
rows produce duplicate leaves. Texts are hashed in full, an empty table gives an empty manifest, and extra columns
may have any name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from millbook.llm.tasks import prepare_cluster
from millbook.llm.witnesses import IncrementalMerkleTree
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import with_exclusive_running_sum
from millbook.plans.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


@dataclass(frozen=True)
class TreeShape:
    """Every `arity` consecutive nodes share a parent. `block_height` (levels per block) does not affect digests."""

    arity: int = 3
    block_height: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "A tree needs an arity of at least 2 and blocks of at least one level"
            )


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or as `-` if null."""
    values = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def folded_root(leaf: Column, witness: Column | str) -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def build_manifest(
    docs: DataFrame, shape: TreeShape = TreeShape(), **extra_cols: Column
) -> DataFrame:
    """Return doc_id, source, `leaf`, `subroot`, `root`, `witness` and `extra_cols` for each row of `docs`.

    `docs` must contain the `LEAF_FIELDS`. The witness has one (left, right) pair of sibling digests per level,
    from the leaf up to the root.
    """
    return _build_manifest_from_leaves(
        _build_leaves(docs, leaf_digest(), extra_cols), shape, list(extra_cols)
    )


def extend_manifest(
    manifest: DataFrame, docs: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Rebuild the manifest with `docs` added. Existing leaf digests are reused, so existing texts are not read."""
    leaves = _build_leaves(manifest, col("leaf"), {}).unionByName(
        _build_leaves(docs, leaf_digest(), {})
    )
    return _build_manifest_from_leaves(leaves, shape, [])


def verify_copy(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify a copy of a corpus against a manifest, trusting only the `root`. Return each doc_id and its `finding`.

    An id is `intact` if its rows match its leaves exactly, including duplicates, and `altered` if they don't. It is
    `missing` if it has no row, `unlisted` if it has no leaf, and `unproven` if a witness doesn't reproduce the root.
    Null ids form one group. A row deleted from both tables is not detected; use `build_manifest` to check for that.
    """
    is_proven = folded_root(col("leaf"), "witness").eqNullSafe(root)
    expected = manifest.select(
        "doc_id", "leaf", lit(True).alias("listed"), is_proven.alias("proven")
    )
    combined = expected.union(
        docs.select("doc_id", leaf_digest(), lit(False), lit(True))
    )
    agg_exprs = (
        "count_if(listed) AS leaves",
        "count_if(NOT listed) AS copies",
        "bool_and(proven) AS proven",
    )
    finding_expr = """
        CASE WHEN NOT bool_and(proven) THEN 'unproven'
             WHEN bool_and(leaves = copies) THEN 'intact'
             WHEN sum(copies) = 0 THEN 'missing'
             WHEN sum(leaves) = 0 THEN 'unlisted'
             ELSE 'altered' END AS finding"""
    return (
        combined.groupBy("doc_id", "leaf")
        .agg(*map(expr, agg_exprs))
        .groupBy("doc_id")
        .agg(expr(finding_expr))
    )


def _build_leaves(
    df: DataFrame, leaf: Column, extra_cols: dict[str, Column]
) -> DataFrame:
    entry = struct("doc_id", *(value.alias(name) for name, value in extra_cols.items()))
    # Wrap the source in a struct to make the join key null-safe.
    tree_key = struct(col("source").cast("string").alias("source"))
    return df.select(tree_key.alias("tree"), leaf.alias("node"), entry.alias("entry"))


def _build_manifest_from_leaves(
    leaves: DataFrame, shape: TreeShape, extra_cols: Sequence[str]
) -> DataFrame:
    prepare_cluster(leaves.sparkSession)
    blocks = _with_block_witnesses(
        _with_position(materialize(leaves), ["entry.doc_id", "node"]), shape
    )
    block_roots = _with_root_witnesses(_get_block_roots(blocks), shape)

    subroots = block_roots.filter("place = 0").selectExpr(
        "0 AS tree", "top AS node", "tree AS entry"
    )
    sources = _with_root_witnesses(_with_position(subroots, ["entry"]), shape)
    upper_tier = join_skewed(
        block_roots,
        sources.selectExpr("entry AS tree", "witness AS rest", "top AS root"),
        "tree",
    )
    upper_tier = upper_tier.selectExpr(
        "tree",
        "place",
        "concat(witness, rest) AS witness",
        "struct(top AS subroot, root) AS top",
    )
    return _extend_witnesses(blocks, materialize(upper_tier)).select(
        "entry.doc_id",
        "tree.source",
        col("node").alias("leaf"),
        "top.*",
        "witness",
        *(f"entry.{n}" for n in extra_cols),
    )


def _with_position(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `place`, each node's 0-based position in its tree."""
    return with_exclusive_running_sum(
        nodes.withColumn("one", lit(1)), ["tree"], order_by, "one", "place"
    ).drop("one")


def _with_block_witnesses(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Add each node's `block`, that block's root digest (`top`), and the node's `witness` up to that root."""

    def build_block_tree(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("place"), IncrementalMerkleTree(shape.arity)
        witnesses = [tree.append(node) for node in block["node"].to_pylist()]
        # The first block is either full or the whole tree. Later blocks must reach the full block height.
        block_root = tree.finish(shape.block_height if block["block"][0].as_py() else 0)
        block = block.append_column(
            "witness", pa.array(witnesses, pa.list_(_WITNESS_STEP_TYPE))
        )
        return block.append_column("top", pa.repeat(block_root, len(block)))

    nodes = nodes.withColumn(
        "block", expr(f"place DIV {shape.arity**shape.block_height}")
    )
    added_fields = StructType.fromDDL(
        "witness array<struct<left: string, right: string>>, top string"
    )
    schema = StructType([*nodes.schema, *added_fields])
    return materialize(
        nodes.groupBy("tree", "block").applyInArrow(build_block_tree, schema)
    )


def _get_block_roots(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("tree", "block AS place", "top AS node").distinct()


def _with_root_witnesses(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Apply `_with_block_witnesses` recursively until `top` is the root of each node's tree."""
    blocks = _with_block_witnesses(nodes, shape)
    if blocks.filter("block > 0").isEmpty():
        return blocks
    return materialize(
        _extend_witnesses(blocks, _with_root_witnesses(_get_block_roots(blocks), shape))
    )


def _extend_witnesses(blocks: DataFrame, upper_tier: DataFrame) -> DataFrame:
    """Append each block's witness to the witnesses of its nodes, and replace their `top` with the upper tier's."""
    block_witnesses = upper_tier.selectExpr(
        "tree", "place AS block", "witness AS rest", "top"
    )
    joined = join_skewed(
        blocks.drop("top"), block_witnesses, ["tree", "block"], "inner"
    )
    return joined.withColumn("witness", concat("witness", "rest")).drop("rest")
