import random
from itertools import pairwise, takewhile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from millbook.llm import line_dedup
from millbook.llm.line_dedup import (
    OverlapRules,
    find_line_overlaps,
    remove_duplicate_lines,
)
from millbook.llm.patience import align, common_blocks
from millbook.llm.queries import copied_lines
from tests.llm.samples import (
    documents,
    has_conflicting_columns,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

A, B, C, D, E = (
    f"{letter}: " + random_text(random.Random(letter), 20)[:60] + "."
    for letter in "ABCDE"
)


def deduplicated_lines(spark, docs, rules=OverlapRules()):
    overlaps_df = find_line_overlaps(
        documents(spark, ["\n".join(lines) for lines in docs]), rules
    ).orderBy("doc_id")
    return [row.text.split("\n") for row in overlaps_df.collect()]


def reference_duplicate_lines(docs, rules=OverlapRules()):
    """Return line indices per doc ID in blocks of at least `block_bytes` seen in an earlier doc, by brute force."""
    occurrences, removed_by_doc_id = {}, {}
    for doc_id, lines in sorted(docs.items()):
        removed_indices = set()
        for start, line in enumerate(lines):
            for earlier_lines, position in occurrences.get(line, []):
                matches = takewhile(
                    lambda pair: pair[0] == pair[1],
                    zip(earlier_lines[position:], lines[start:], strict=False),
                )
                line_sizes = [len(text.strip(" \t\r").encode()) for text, _ in matches]
                if sum(line_sizes) >= rules.block_bytes:
                    removed_indices.update(range(start, start + len(line_sizes)))
        for position, line in enumerate(lines):
            occurrences.setdefault(line, []).append((lines, position))
        removed_by_doc_id[doc_id] = sorted(removed_indices)
    return removed_by_doc_id


def test_patience_diff_aligns_on_unique_lines_first():
    assert align("}}a}b", "a}b}}") == [(2, 0), (3, 1), (4, 2)]
    assert align("abcde", "deabc") == [(0, 2), (1, 3), (2, 4)]
    assert common_blocks("abXcd", "abYZcd") == [range(2), range(4, 6)]


@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
@settings(database=None)
def test_alignment_pairs_equal_elements_in_order(old, new):
    pairs = align(old, new)
    assert all(old[i] == new[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(old, old)) == len(old)


def test_removes_aligned_blocks_from_later_document(spark):
    docs = [
        [A, "", "ok", B, C],
        [D, A, "", "ok", B],
        [C, A, "", "ok", B],
        [E, "ok"],
        [A, "", "ok", B, C],
    ]
    assert deduplicated_lines(spark, docs) == [docs[0], [D], [""], [E, "ok"], [""]]


def test_removes_frequent_lines_unless_below_min_block_size(spark):
    with_footer = [[f"Text number {i}", E] for i in range(120)]
    with_greeting = [[f"Letter number {i}", "Kind regards"] for i in range(120)]
    near_duplicates = [[A, B, f"Edit {i}", C] for i in range(120)]
    actual = deduplicated_lines(spark, with_footer + with_greeting + near_duplicates)
    assert actual[:120] == [with_footer[0]] + [
        [f"Text number {i}"] for i in range(1, 120)
    ]
    assert actual[120:] == with_greeting + [near_duplicates[0]] + [
        [f"Edit {i}"] for i in range(1, 120)
    ]


def test_deduplicates_short_documents_regardless_of_copy_count(spark):
    groups = [([A], 100), ([B], 101), ([C, D], 1000)]
    docs = [lines for lines, n_copies in groups for _ in range(n_copies)]
    assert deduplicated_lines(spark, docs) == [
        [""] if i else lines for lines, n_copies in groups for i in range(n_copies)
    ]


def test_removes_shared_passage_repeated_within_either_document(spark):
    docs = [
        ["a", A, "b", A, "c", B, "d"],
        ["e", A, "f"],
        ["g", A, "h"],
        ["i", B, "j", B, "k"],
    ]
    assert deduplicated_lines(spark, docs) == [
        docs[0],
        ["e", "f"],
        ["g", "h"],
        ["i", "j", "k"],
    ]


def test_removes_reordered_passages(spark):
    docs = [[A, "a", B], [B, "b", A], [B, "c", A]]
    assert deduplicated_lines(spark, docs) == [docs[0], ["b"], ["c"]]


def test_removes_passage_whose_short_lines_first_appear_separately(spark):
    first = "The first half of a verse"
    second = "and the line that ends it"
    texts = [first, second, f"a\n{first}\n{second}", f"{first}\n{second}\nb"]
    actual = (
        find_line_overlaps(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.copied_from) for row in actual] == [
        *((text, []) for text in texts[:3]),
        ("b", [2]),
    ]


def test_matches_brute_force_on_shuffled_repeated_and_blank_lines(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        "",
        "",
        " ",
        *(f"{i} " + "x" * rng.randrange(45) for i in range(25)),
    ]
    docs = {
        doc_id: rng.choices(line_pool, k=rng.randint(1, 12)) for doc_id in range(300)
    }
    df = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in docs.items()]
    )
    for rules in (OverlapRules(), OverlapRules(block_bytes=70)):
        actual = find_line_overlaps(df, rules).collect()
        assert {
            row.doc_id: row.removed_lines for row in actual
        } == reference_duplicate_lines(docs, rules)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {i} of a very long text" for i in range(30_000))
    rows = [
        (1, A),
        (1, A),
        (1, f"{A}\n{B}"),
        (None, A),
        (2, None),
        (3, ""),
        (4, B),
        (4, B),
    ]
    rows += [(5, long_text), (6, long_text + "\nx")]
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    deduplicated_df = remove_duplicate_lines(df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.dtypes == df.dtypes and has_conflicting_columns(actual)
    expected = [*rows[:6], (4, ""), (4, ""), (5, long_text), (6, "x")]
    assert sort_rows((row.doc_id, row.text) for row in actual) == sort_rows(expected)
    assert all(row.n_chars == len(row.text) for row in actual if row.text is not None)
    assert find_line_overlaps(documents(spark, [])).isEmpty()


def test_copied_lines_query_matches_brute_force(spark, small_dir):
    docs = {
        row["doc_id"]: row["text"].split("\n") for row in read_sample_rows(small_dir)
    }
    expected = reference_duplicate_lines(docs)
    actual = copied_lines(spark, small_dir).collect()
    for row in actual:
        removed_indices = expected[row.doc_id]
        assert row.removed_lines == removed_indices
        assert row.text == "\n".join(
            line for i, line in enumerate(docs[row.doc_id]) if i not in removed_indices
        )
    assert len(actual) == len(docs) and any(row.removed_lines for row in actual)


def test_removes_only_aligned_lines(spark, small_dir, monkeypatch):
    monkeypatch.setattr(line_dedup, "common_blocks", lambda old, new: [])
    assert copied_lines(spark, small_dir).filter("n_removed_lines > 0").isEmpty()


def test_rarest_passage_selects_source_document_and_alignment_spans_gaps(spark):
    docs = [
        [A],
        [A, "x"],
        [B],
        [B, "y"],
        [A, "left out", D, C, "also left out", B],
        [A, C, B],
    ]
    actual = (
        find_line_overlaps(documents(spark, ["\n".join(lines) for lines in docs]))
        .filter("doc_id = 5")
        .first()
    )
    assert (actual.removed_lines, actual.copied_from) == ([0, 1, 2], [4])


def test_alignment_cost_is_linear_with_thousands_of_overlapping_documents(
    spark, monkeypatch
):
    lines_compared = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        line_dedup,
        "common_blocks",
        lambda old, new: lines_compared.add(len(old) + len(new))
        or common_blocks(old, new),
    )
    passages = [f"{A} {i}" for i in range(3000)]
    texts = ["\n".join(passages[:1500]), *passages, "\n".join(passages[1500:])]
    actual = (
        find_line_overlaps(documents(spark, texts))
        .filter("size(removed_lines) > 0")
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.removed_lines) for row in actual] == [1] * 1500 + [1500]
    assert actual[-1].copied_from == list(range(1501, 3001))
    assert 3000 < lines_compared.value < 5 * 3000
