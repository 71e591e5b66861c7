import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millbook.llm.components import connected_components
from millbook.llm.queries import near_duplicates
from millbook.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    unvisited, components = set(fingerprints), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            members += neighbours
            unvisited -= neighbours
        components |= dict.fromkeys(members, members)
    return components


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_fingerprints_within_radius_collide_under_at_least_one_mask(radius):
    masks = np.array(SimHash(radius=radius).masks()).view(np.uint64)
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "One TWO Ünï",
        "a b c d",
        "a b c d e",
        "a a a a a b",
        random_text(random.Random(1), 3000),
    ]:
        assert SimHash().fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


def test_bucket_tiling_preserves_connected_components(spark):
    rng = random.Random(2)
    unsigned = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(400):
        unsigned.append(
            rng.choice(unsigned)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5])))
        )
    fingerprints = {value - 2**63 for value in unsigned}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    actual = dict(connected_components(SimHash(tile_rows=2).links(df)).collect())
    roots = {
        value: min(members)
        for value, members in reference_components(fingerprints).items()
    }
    assert actual == {value: root for value, root in roots.items() if value != root}


@pytest.mark.parametrize("sizes", [[700], [1, 256, 257, 30, 900, 2]])
@pytest.mark.parametrize("flipped", [0.0, 0.03, 0.07, 0.5])
def test_components_match_brute_force_for_large_and_small_tiles(sizes, flipped):
    flips = np.random.default_rng(5).random((sum(sizes), 64)) < flipped
    fingerprints = np.packbits(flips, axis=1).view(np.int64).ravel()
    expected = []
    for tile in map(np.ndarray.tolist, np.split(fingerprints, np.cumsum(sizes)[:-1])):
        components, root_indices = reference_components(tile), {}
        expected += [
            root_indices.setdefault(components[value][0], i)
            for i, value in enumerate(tile, len(expected))
        ]
    assert (
        SimHash().roots(np.repeat(np.arange(len(sizes)), sizes), fingerprints).tolist()
        == expected
    )


def test_connected_components_maps_long_chains_to_minimum_node(spark):
    shuffled = random.Random(3).sample(range(1000, 1100), 100)
    edges = [(i + 1, i) for i in range(100)] + [
        (max(p), min(p)) for p in zip(shuffled, shuffled[1:], strict=False)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 101)] + [
        (node, 1000) for node in range(1001, 1100)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 400_000)
    duplicate_text = random_text(rng, 50)
    null_id_text = random_text(rng, 50)
    rows = [
        (9, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (5, None),
        (4, " "),
        (None, null_id_text),
        (None, null_id_text),
    ]
    df = with_conflicting_columns(documents(spark, rows + [(6, duplicate_text)] * 3))
    expected_groups = [
        (9, 3),
        (3, 3),
        (None, 3),
        (5, 4),
        (4, 4),
        (None, None),
        (None, None),
    ] + [(6, 6)] * 3
    assert sort_rows(
        near_duplicate_groups(df).drop("fingerprint").collect()
    ) == sort_rows(expected_groups)

    result_df = drop_near_duplicates(df)
    actual = result_df.collect()
    assert result_df.dtypes == df.dtypes and has_conflicting_columns(actual)
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [rows[1], (4, " "), (None, null_id_text), (6, duplicate_text)]
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, tiny_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_rows(tiny_dir)
    }
    components = reference_components(fingerprints.values())
    expected = [
        (
            id_,
            f"{value:016x}",
            min(
                other
                for other in fingerprints
                if fingerprints[other] in components[value]
            ),
        )
        for id_, value in fingerprints.items()
    ]
    assert sort_rows(near_duplicates(spark, tiny_dir).collect()) == sort_rows(expected)
