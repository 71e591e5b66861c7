import hashlib
from functools import reduce
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from millbook.llm.manifest import (
    LEAF_FIELDS,
    TreeShape,
    build_manifest,
    verify_copy,
    extend_manifest,
    folded_root,
    leaf_digest,
)
from millbook.llm.queries import manifest_audit
from millbook.llm.witnesses import IncrementalMerkleTree
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_root_from_witness(leaf, witness):
    return reduce(
        lambda node, siblings: digest(siblings[0], node, siblings[1]), witness, leaf
    )


def build_merkle_tree(nodes, arity):
    """Build the full Merkle tree level by level and return its root and the witness of every leaf."""
    witnesses, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for witness, position in zip(witnesses, positions, strict=True):
            start = position - position % arity
            witness.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], witnesses


def reference_manifest(rows, arity=3):
    """Return (row, leaf, subroot, root, witness) for each row of `LEAF_FIELDS` values."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            hash_leaf(r),
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in source_rows], arity)
        for source_rows in source_groups
    ]
    root, subroot_witnesses = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, hash_leaf(row), subroot, root, witness + subroot_witness)
        for source_rows, (subroot, witnesses), subroot_witness in zip(
            source_groups, subtrees, subroot_witnesses, strict=True
        )
        for row, witness in zip(source_rows, witnesses, strict=True)
    ]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_incremental_tree_matches_full_build(arity):
    for n_leaves in range(1, 90):
        nodes, tree = [digest(str(i)) for i in range(n_leaves)], IncrementalMerkleTree(
            arity
        )
        witnesses = [tree.append(node) for node in nodes]
        assert (tree.finish(), witnesses) == build_merkle_tree(nodes, arity)


def test_witness_is_extended_when_sibling_group_completes():
    tree = IncrementalMerkleTree(3)
    first_witness, lengths = tree.append("a"), []
    for node in "bcdefghij":
        tree.append(node)
        lengths.append(len(first_witness))
    assert lengths == [0, 1, 1, 1, 1, 1, 1, 2, 2]
    assert first_witness == [("", "bc"), ("", digest("def") + digest("ghi"))]


@pytest.mark.parametrize("shape", [TreeShape(), TreeShape(3, 1), TreeShape(2, 3)])
def test_manifest_of_edge_case_rows_matches_reference_for_any_block_size(
    spark, configure, shape
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source_sizes = {
        "hot": 82,
        "full": 9,
        "one more": 10,
        "lone": 1,
        "": 2,
        None: 4,
        "Ａ": 3,
        "𝔸": 1,
        "Z": 1,
        "é": 1,
    }
    rows = [
        (-7 * i, source, "en", i, "text")
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    rows += [
        (None, "odd", None, None, text)
        for text in [*EDGE_CASE_TEXTS, "-", "1:a", "long " * 400_000]
    ]
    rows += [(5, "odd", "en", -1, "twice")] * 2 + [(None,) * 5]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    df = df.withColumns(
        {name: lit(0) for name in ("tree", "node", "entry", "leaf", "witness", "top")}
    )
    actual = [
        (*row[:5], list(map(tuple, row.witness)))
        for row in build_manifest(df, shape).collect()
    ]
    expected = [
        (*row[:2], *rest) for row, *rest in reference_manifest(rows, shape.arity)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    row = (1, "web", "en", 1, "a")
    df = spark.createDataFrame([row], SCHEMA)
    assert build_manifest(df).collect() == [(1, "web", *[hash_leaf(row)] * 3, [])]
    assert build_manifest(df.limit(0)).isEmpty()


def test_witnesses_detect_altered_rows_in_copy(spark):
    rows = [(doc_id, f"source {doc_id % 2}", "en", 4, "text") for doc_id in range(8)]
    manifest_df = build_manifest(spark.createDataFrame(rows, SCHEMA)).drop("source")
    # Deliberately altered: one row has different text, the other has a character moved across a field boundary.
    altered_rows = [(0, "source 0", "en", 4, "next"), (1, "source 1e", "n", 4, "text")]
    copy_df = spark.createDataFrame([*altered_rows, *rows[2:]], SCHEMA)
    altered_df = copy_df.join(manifest_df, "doc_id").filter(
        folded_root(leaf_digest(), "witness") != col("root")
    )
    assert sorted(row.doc_id for row in altered_df.collect()) == [0, 1]


def test_extended_manifest_matches_full_rebuild(spark):
    rows = [
        (doc_id, ["web", None][doc_id % 2], "en", 4, "text")
        for doc_id in range(0, 60, 3)
    ]
    new_rows = [
        (100, "web", None, 0, ""),
        (1, None, "en", None, None),
        (None, "books", "en", 1, "a"),
        rows[0],
    ]
    manifest_df = build_manifest(spark.createDataFrame(rows, SCHEMA))
    extended_df = extend_manifest(
        manifest_df, with_conflicting_columns(spark.createDataFrame(new_rows, SCHEMA))
    )
    actual = [
        (*row[:5], list(map(tuple, row.witness))) for row in extended_df.collect()
    ]
    expected = [(*row[:2], *rest) for row, *rest in reference_manifest(rows + new_rows)]
    assert sort_rows(actual) == sort_rows(expected)


def test_verifies_copy_against_untrusted_manifest(spark):
    rows = [(doc_id, "web", "en", 4, None) for doc_id in (None, 1, 1, 2, 3, 4, 5)]
    reference_entries = reference_manifest(rows)
    # Deliberately corrupted: doc 2 is edited, 3 duplicated, 4 dropped, 5 forged along with its leaf hash, and 6 added.
    edited, forged, added = ((doc_id, "web", "en", 4, "") for doc_id in (2, 5, 6))
    entries = [
        (row[0], hash_leaf(forged) if row[0] == 5 else leaf, witness)
        for row, leaf, *_, witness in reference_entries
    ]
    witness_type = "array<struct<left: string, right: string>>"
    manifest_df = spark.createDataFrame(
        entries, f"doc_id long, leaf string, witness {witness_type}"
    )
    copy_df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows[:3], edited, rows[4], rows[4], forged, added], SCHEMA
        )
    )
    root = reference_entries[0][3]
    expected = {
        None: "intact",
        1: "intact",
        2: "altered",
        3: "altered",
        4: "missing",
        5: "unproven",
        6: "unlisted",
    }
    assert dict(verify_copy(copy_df, manifest_df, root).collect()) == expected
    assert verify_copy(copy_df.limit(0), manifest_df.limit(0), root).isEmpty()


def test_manifest_audit_matches_reference(spark, small_dir):
    rows = [
        tuple(row[name] for name in LEAF_FIELDS) for row in read_sample_rows(small_dir)
    ]
    claimed_leaf = when(col("doc_id") % 3 == 0, "forged").otherwise(leaf_digest())
    actual = manifest_audit(
        spark.read.parquet(f"{small_dir}/documents.parquet"), claimed_leaf
    ).collect()
    expected = [
        (
            doc_id,
            leaf,
            subroot,
            root,
            digest(*map("".join, witness)),
            compute_root_from_witness(leaf if doc_id % 3 else "forged", witness),
            doc_id % 3 > 0,
        )
        for (doc_id, *_), leaf, subroot, root, witness in reference_manifest(rows)
    ]
    assert sort_rows(actual) == sort_rows(expected)
