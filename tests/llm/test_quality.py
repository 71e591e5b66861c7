import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from millbook.llm import quantiles
from millbook.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from millbook.llm.queries import document_quality
from millbook.llm.text_counts import BASE_COUNTS
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_base_counts_match_regex_reference(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "a ", "a ", "é\n", "#", "\r"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "w " * 8,
        "w " * 8,
        "w " * 9,
        "x" * 3_000_000,
        random_text(rng, 50_000) * 2,
    ]
    df = documents(spark, texts).withColumns({"lang": lit("en"), "source": lit("web")})
    actual = evaluate_quality(df).orderBy("doc_id").select(*BASE_COUNTS).collect()
    assert list(map(tuple, actual)) == [base_counts(text) for text in texts]


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame(
        [("all", i % 7, float(x)) for i, x in enumerate(values)], ["whole", "part", "x"]
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["whole", "part"], "x"), ["whole"]
    )
    assert sort_rows(merged_df.collect()) == sort_rows(
        quantiles.build_sketches(df, ["whole"], "x").collect()
    )
    levels = {"low": 0.1, "median": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(merged_df, ["whole"], levels).first()
    for name, level in levels.items():
        exact = np.quantile(values, level, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    rng = random.Random(2)

    def random_code_text():
        return random_text(rng, 60).replace(" ", "$ ")

    accepted = [(random_text(rng, 60), "en", "web") for _ in range(600)] + [
        (random_code_text(), "en", "code") for _ in range(60)
    ]
    accepted += [(random_text(rng, 60), None, None) for _ in range(60)]
    rejected = [
        (random_code_text(), "en", "web"),
        (random_code_text(), "en", "tiny"),
        (random_code_text(), None, None),
        ("too short", "en", "web"),
    ]
    rejected += [
        (random_text(rng, 60).upper(), "en", "web"),
        (None, "en", "web"),
        (random_text(rng, 10) * 9, "rare", "web"),
    ]
    rejected.append((random_code_text(), "rare", "web"))
    rows = [
        (i % 300 or None, *row)
        for i, row in enumerate(accepted + accepted[:1] + rejected)
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))

    result_df = drop_low_quality(df)
    actual = result_df.collect()
    assert result_df.dtypes == df.dtypes and has_conflicting_columns(actual)
    assert sort_rows(row[:4] for row in actual) == sort_rows(rows[: len(accepted) + 1])
    outlier_rows = evaluate_quality(df).filter("NOT kept AND NOT base_failed").collect()
    assert sorted(row.outliers for row in outlier_rows) == [
        ["capitals"],
        *[["symbols"]] * 4,
    ]


def test_outliers_are_rejected_regardless_of_group_size(spark):
    rng, rows = random.Random(3), []
    for size in (1, 2, 10, 49, 50, 51, 300):
        texts = [
            random_text(rng, 60).replace(" ", "$ "),
            *(random_text(rng, 60) for _ in range(size - 1)),
        ]
        rows += [
            (i, text, lang, f"source {size}")
            for i, text in enumerate(texts)
            for lang in ("en", f"lang {size}")
        ]
    assert all(
        row.kept == (row.doc_id > 0)
        for row in evaluate_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    )


def reference_retained_ids(docs, rules=QualityRules()):
    """Return the retained document IDs, using exact quantiles over values quantized as in the sketch."""
    gamma = (1 + quantiles.RELATIVE_ERROR) / (1 - quantiles.RELATIVE_ERROR)

    def compute_counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return dict(zip(BASE_COUNTS, base_counts(text), strict=True)) | {
            "n_lines": sum(bool(line.strip(" \t\v\f\r")) for line in text.split("\n")),
            "n_echoes": sum(a == b for a, b in zip(words, words[1:], strict=False)),
            "n_capitals": len(re.findall("[A-Z]", text)),
            "n_digits": len(re.findall("[0-9]", text)),
        }

    def exact_quantile(values, level):
        return np.quantile(values, level, method="inverted_cdf")

    doc_counts = [
        (doc["doc_id"], (doc["lang"], doc["source"]), compute_counts(doc["text"]))
        for doc in docs
    ]
    doc_counts = [
        row
        for row in doc_counts
        if row[2]["n_words"] >= max(20, row[2]["n_repeat_words"] * 100 / 30)
    ]
    retained_ids = {id_ for id_, _, _ in doc_counts}
    prior_levels = (np.arange(rules.prior_docs) + 0.5) / rules.prior_docs
    for signal in rules.signals:
        rows = [
            (id_, key, n[signal.numerator] / (n[signal.denominator] + signal.padding))
            for id_, key, n in doc_counts
        ]
        quantized = [
            (key, x and gamma ** math.ceil(math.log(x, gamma)) * 2 / (gamma + 1))
            for _, key, x in rows
        ]
        for group in {key for key, _ in quantized}:
            values = [x for _, x in quantized]
            for depth in (1, 2):
                values = [
                    *exact_quantile(values, prior_levels),
                    *(x for key, x in quantized if key[:depth] == group[:depth]),
                ]
            low, median, high = exact_quantile(
                values, [rules.tail, 0.5, 1 - rules.tail]
            )
            low = (
                low - rules.reach * max(median - low, signal.least_spread)
                if signal.two_sided
                else 0
            )
            high += rules.reach * max(high - median, signal.least_spread)
            retained_ids -= {
                id_ for id_, key, x in rows if key == group and not low <= x <= high
            }
    return retained_ids


def test_retained_documents_match_brute_force(spark, small_dir):
    docs = read_sample_rows(small_dir)
    retained_rows = document_quality(spark, small_dir).filter("kept").collect()
    assert {row.doc_id for row in retained_rows} == reference_retained_ids(docs)
    # With thresholds this close to the bulk of the distribution, any quantile mismatch changes the retained set.
    strict_rules = QualityRules(reach=0.2)
    evaluated_df = evaluate_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet"), strict_rules
    )
    assert {
        row.doc_id for row in evaluated_df.filter("kept").collect()
    } == reference_retained_ids(docs, strict_rules)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert evaluate_quality(empty_df).isEmpty() and drop_low_quality(empty_df).isEmpty()


def test_query_agrees_with_quality_labels(spark, small_dir):
    rows_by_id = {
        row.doc_id: row for row in document_quality(spark, small_dir).collect()
    }
    for doc in read_sample_rows(small_dir):
        row, counts = rows_by_id[doc["doc_id"]], base_counts(doc["text"])
        assert tuple(row[1:7]) == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
        assert not (row.kept and row.base_failed)
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_sample_rows(small_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row.kept for is_high_quality, row in labelled if not is_high_quality])
        < 0.05
    )
