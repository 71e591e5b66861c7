import math

import duckdb
import numpy as np
import pytest

from millbook.llm import cover_tree, top_k
from millbook.llm.cover_tree import CoverTree, DualTreeSearch
from millbook.llm.queries import nearest_embeddings
from millbook.llm.top_k import BLOCK_COMPONENTS, rows_per_block, top_k_search
from millbook.plans.statements import get_plain_sql
from tests.llm.samples import sort_rows, read_sample_rows, with_conflicting_columns


def reference_top_k(queries, candidates, k, skip_own=True):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector, strict=False)), id_)
            for id_, vector in candidates
        ]
        top_matches = sorted(
            (-score, id_) for score, id_ in scores if not (skip_own and id_ == query_id)
        )[:k]
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(top_matches, 1)
        ]
    return results


def make_clustered_vectors(seed, count, dimensions, spread):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (12, dimensions))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, dimensions)
    )


@pytest.mark.parametrize(
    ("dimensions", "spread", "leaf_size"),
    [(1, 3, 1), (2, 0, 4), (3, 9, 4), (40, 300, 16)],
)
def test_dual_tree_search_matches_brute_force(dimensions, spread, leaf_size):
    vectors = make_clustered_vectors(dimensions, 400, dimensions, spread)
    ids = np.arange(400) - 200
    trees = CoverTree(ids[::7], vectors[::7], leaf_size), CoverTree(
        ids, vectors, leaf_size
    )
    actual = zip(
        *(column.tolist() for column in DualTreeSearch(*trees, 5, skip_own=True).run()),
        strict=True,
    )
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    assert sorted(actual) == sorted(
        (query, id_, score)
        for query, _, id_, score in reference_top_k(rows[::7], rows, 5)
    )


def test_child_nodes_satisfy_nesting_and_covering_invariants():
    tree = CoverTree(np.arange(300), make_clustered_vectors(1, 300, 3, 40), leaf_size=2)
    for node in np.flatnonzero(tree.size > 2):
        children = np.concatenate(tree.divide(node))
        assert tree.start[children[0]] == tree.start[node]
        assert (
            tree.members(children).tolist() == tree.members(np.array([node])).tolist()
        )
        assert (tree.radius[children] < tree.radius[node]).all()


def test_prunes_most_pairs_on_clustered_data(monkeypatch):
    def count_scored_pairs():
        search = DualTreeSearch(
            CoverTree(ids[::20], vectors[::20], 64),
            CoverTree(ids, vectors, 64),
            5,
            skip_own=True,
        )
        search.run()
        return search.pairs_scored

    vectors = make_clustered_vectors(2, 20_000, 16, 5)
    ids = np.arange(20_000)
    assert 0 < count_scored_pairs() < 0.25 * 1000 * 20_000
    monkeypatch.setattr(cover_tree, "_ROUNDING_MARGIN", 10)
    assert count_scored_pairs() == 1000 * 20_000


def test_block_pruning_limits_candidate_pairs_on_clustered_data(spark, monkeypatch):
    def search_spy(query_blocks, candidate_blocks, block_pairs, *args):
        pair_counts.append(query_blocks.sizes @ block_pairs @ candidate_blocks.sizes)
        return original_search(query_blocks, candidate_blocks, block_pairs, *args)

    pair_counts = []
    original_search = top_k._searched
    vectors = make_clustered_vectors(5, 6000, 16, 5)
    monkeypatch.setattr(top_k, "_searched", search_spy)
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    actual = top_k_search(
        df.filter("vec_id % 50 = 0"), df, 5, block_rows=400, leaf_size=32
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_top_k(rows[::50], rows, 5))
    assert sum(pair_counts) < 0.15 * 120 * 6000


def test_handles_multiple_blocks_ties_and_many_duplicate_vectors(spark):
    rows = list(
        enumerate(
            make_clustered_vectors(3, 200, 4, 2).tolist() + [[90, 90, 90, 90]] * 100
        )
    )
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    )
    actual = top_k_search(
        df.filter("vec_id % 3 = 0"), df, 4, block_rows=40, leaf_size=4
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_top_k(rows[::3], rows, 4))


def test_high_dimensional_vectors_use_smaller_blocks_without_changing_results(
    spark, monkeypatch
):
    dimensions = (0, 64, 4096, 2 * BLOCK_COMPONENTS)
    assert [rows_per_block(dim, 32_768) for dim in dimensions] == [
        32_768,
        32_768,
        1024,
        1,
    ]
    monkeypatch.setattr("millbook.llm.top_k.BLOCK_COMPONENTS", 600)
    rows = list(enumerate(make_clustered_vectors(4, 70, 60, 50).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    assert sort_rows(top_k_search(df, df, 3).collect()) == sort_rows(
        reference_top_k(rows, rows, 3)
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25, 7.0])]
    ignored_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
        (1, [0.0, 9.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + ignored_rows + valid_rows, "vec_id long, embedding array<double>"
    )
    actual = top_k_search(df, df, 9, skip_own=False).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_top_k(valid_rows, valid_rows, 9, skip_own=False)
    )
    assert top_k_search(df.limit(0), df, 3).isEmpty()
    assert top_k_search(df, df.limit(0), 3).isEmpty()


def test_large_integer_scores_are_exact():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    trees = CoverTree(np.array([0]), vectors[:1], 2), CoverTree(
        np.arange(3), vectors, 2
    )
    assert DualTreeSearch(*trees, 2, skip_own=True).run()[2].tolist() == [
        2**60 + 3,
        2**60 + 2,
    ]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.execute(get_plain_sql("nearest_embeddings")).fetchall()
    result_df = nearest_embeddings(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_query_matches_brute_force(spark, medium_dir):
    embeddings = read_sample_rows(medium_dir, "embeddings")
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = reference_top_k([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert sort_rows(nearest_embeddings(spark, medium_dir).collect()) == sort_rows(
        expected
    )
