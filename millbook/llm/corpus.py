"""Shared helpers for corpus operators: table paths, text sanitization and row join keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_join_key() -> Column:
    """Build the key for joining results back to source rows: a struct of `doc_id` and `version` (the text hash).

    The hash distinguishes rows with the same id but different text. The struct matches even when the id is null.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`, regardless of their case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present. Rows with null text are left unchanged."""
    updated = docs.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def compute_block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return the number of blocks needed to cap each at roughly `block_size` and keep every core busy."""
    return max(
        math.ceil(total_size / block_size), spark.sparkContext.defaultParallelism
    )
