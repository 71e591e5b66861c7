"""Quality filters with adaptive cutoffs per language and source.

Long words are normal in German, and symbols are normal in source code. Each signal is therefore summarized in a
quantile sketch per language and source, cutoffs are set well outside the bulk of each distribution, and documents
are joined to their group's cutoffs. Unlike trimming a fixed fraction from each tail, this rejects nothing from a
group that is entirely clean.

Edge cases: null text is treated as empty, so it fails the base rules. A null language or source forms its own
group. Values exactly on a cutoff pass. Duplicate rows are each counted and get the same result. IDs may be
null or duplicated, since they are not used as join keys. Texts are not truncated, empty input gives empty output,
and extra columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from millbook.llm import quantiles
from millbook.llm.corpus import unique_column_name
from millbook.llm.text_counts import text_counts
from millbook.plans.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two text counts.

    `least_spread` is the minimum spread, for groups where nearly all documents have the same value, usually 0.
    Without it, a single symbol in such a group would be an outlier. `padding` is added to the denominator,
    so that one repeated line or one long number doesn't cause a short text to be rejected.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    padding: int = 0
    two_sided: bool = False

    def of(self, counts: Column) -> Column:
        return try_divide(
            counts[self.numerator], counts[self.denominator] + self.padding
        )


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the adaptive cutoffs.

    A cutoff lies `reach` spreads beyond a tail quantile, where the spread is that quantile's distance from the median.

    Each source's sketch is smoothed with its language's sketch as a prior, weighted as `prior_docs` documents, and each
    language's sketch is likewise smoothed with the corpus sketch. Cutoffs therefore depend mostly on the parent group
    for small groups and on the group's own data for large ones, with a gradual transition in between.
    """

    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.025, padding=20),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.075, padding=3),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.05, padding=50),
        QualitySignal("echoes", "n_echoes", "n_words", 0.04, padding=20),
        QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
        QualitySignal("digits", "n_digits", "word_chars", 0.05, padding=200),
    )
    tail: float = 0.15
    reach: float = 4.0
    prior_docs: int = 100


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text with these `text_counts` is too short or too repetitive, regardless of its group."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _group() -> Column:
    """Return the (lang, source) join key as a struct, which makes the join null-safe."""
    return struct("lang", "source")


def learn_cutoffs(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (lang, source, counts) rows into one row per `group`, with `cutoffs` mapping signals to (low, high).

    Documents that fail the base rules are rejected anyway, so they are excluded to avoid biasing the cutoffs.
    """
    counts = col("counts")
    signal_structs = (
        struct(lit(s.name).alias("signal"), s.of(counts).alias("value"))
        for s in rules.signals
    )
    signal_values = counts_df.filter(~fails_base_rules(counts)).select(
        "lang", "source", inline(array(*signal_structs))
    )
    sketches = materialize(
        quantiles.build_sketches(signal_values, ["lang", "source", "signal"], "value")
    )

    smoothed_df = quantiles.merge(sketches, ["signal"])
    smoothed_keys = ["signal"]
    for keys in (["signal", "lang"], ["signal", "lang", "source"]):
        priors = quantiles.compress_sketches(
            smoothed_df, smoothed_keys, rules.prior_docs
        )
        smoothed_df = materialize(
            quantiles.merge_with_priors(sketches, keys, priors, smoothed_keys)
        )
        smoothed_keys = keys
    quantiles_df = quantiles.estimate_quantiles(
        smoothed_df,
        smoothed_keys,
        {"low": rules.tail, "median": 0.5, "high": 1 - rules.tail},
    )
    min_spread = create_map(
        *(lit(x) for s in rules.signals for x in (s.name, s.least_spread))
    )[col("signal")]
    low = col("low") - rules.reach * greatest(col("median") - col("low"), min_spread)
    high = col("high") + rules.reach * greatest(col("high") - col("median"), min_spread)
    entries = collect_list(
        struct("signal", struct(low.alias("low"), high.alias("high")))
    )
    # Materialize so Spark knows the table size and can broadcast it if small, or split skewed groups otherwise.
    return materialize(
        quantiles_df.groupBy(_group().alias("group")).agg(
            map_from_entries(entries).alias("cutoffs")
        )
    )


def _find_outlier_signals(
    counts: Column, cutoffs: Column, rules: QualityRules
) -> Column:
    def is_outlier(signal: QualitySignal) -> Column:
        value = signal.of(counts)
        cutoff = cutoffs[signal.name]
        return (value > cutoff["high"]) | (
            lit(signal.two_sided) & (value < cutoff["low"])
        )

    return array_compact(
        array(*(when(is_outlier(signal), signal.name) for signal in rules.signals))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, text counts, `base_failed`, `kept` and `outliers` for each (doc_id, text, lang, source) row.

    A text fails the base rules if it has fewer than 20 words or over 30% of its words are in repeats. `outliers` lists
    the signals outside their group's cutoffs. A document is kept if it passes the base rules and has no outliers.
    """
    counts_df = materialize(
        docs.select(
            "doc_id", "lang", "source", text_counts(docs.sparkSession).alias("counts")
        )
    )
    joined_df = counts_df.withColumn("group", _group()).join(
        learn_cutoffs(counts_df, rules), "group", "left"
    )
    base_failed = fails_base_rules(col("counts"))
    outliers = _find_outlier_signals(col("counts"), col("cutoffs"), rules)
    passes_rules = ~base_failed & (size(outliers) == 0)
    return joined_df.select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        outliers.alias("outliers"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns.

    Text counts are computed twice to avoid shuffling the full texts in a join with the evaluation results.
    """
    spark = docs.sparkSession
    counts_col, group_col, cutoffs_col = (
        unique_column_name(docs, base_name)
        for base_name in ("counts", "group", "cutoffs")
    )
    cutoffs_df = learn_cutoffs(
        docs.select("lang", "source", text_counts(spark).alias("counts")), rules
    )
    counts_df = docs.withColumns({counts_col: text_counts(spark), group_col: _group()})
    passes_rules = ~fails_base_rules(col(counts_col)) & (
        size(_find_outlier_signals(col(counts_col), col(cutoffs_col), rules)) == 0
    )
    return (
        counts_df.join(cutoffs_df.toDF(group_col, cutoffs_col), group_col, "left")
        .filter(passes_rules)
        .drop(counts_col, group_col, cutoffs_col)
    )
