"""User-facing exports: sorted reports, CSV extracts and text listings.

All are written in parallel. A sorted output is a directory whose part files are in order when read by file name.
The output directory must not already exist; nothing is overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millbook.plans.scratch import materialize, new_scratch_path, write_and_read
from millbook.sources.files import Location

PARAMETERS_FILE = "_parameters.json"

# Use standard CSV quoting, and preserve whitespace and timestamp precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write fully quoted CSV with a header in every part file."""
    df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by `write_csv`. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def write_extract(df: DataFrame, path: str | None) -> DataFrame:
    """Write the rows as CSV and return a DataFrame that reads the written files."""
    path = path or new_scratch_path(df.sparkSession, "extract")
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_extract_once(df: DataFrame, output_dir: Location) -> DataFrame:
    """Write a CSV extract idempotently. The directory is published atomically, and only if there are rows."""
    if not output_dir.exists():
        if df.isEmpty():
            return df.limit(0)
        parent, _, name = output_dir.uri.rpartition("/")
        temp_dir = Location(
            df.sparkSession, f"{parent}/.{name}.{uuid.uuid4().hex}.draft"
        )
        write_csv(df, temp_dir.uri)
        temp_dir.rename(name)
    return read_csv(df.sparkSession, output_dir.uri, df.schema)


def write_report(
    df: DataFrame,
    path: str | None,
    sort_cols: Sequence[Column | str],
    parameters: dict[str, object],
    as_csv: bool = False,
) -> DataFrame:
    """Write a sorted report and return its rows without recomputing them.

    The format is Parquet, unless `as_csv` is set or `path` ends in `.csv`.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "report")
    if as_csv or path.endswith(".csv"):
        report_df = materialize(df)
        write_csv(report_df.orderBy(*sort_cols), path)
    else:
        report_df = write_and_read(df.orderBy(*sort_cols), path)
    write_parameters(spark, path, parameters)
    return report_df


def write_partitioned(df: DataFrame, path: str | None, by: str) -> DataFrame:
    """Write Parquet partitioned by one column, and return a DataFrame that reads all partitions."""
    path = path or new_scratch_path(df.sparkSession, "report")
    df.write.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_listing(
    df: DataFrame,
    path: str | None,
    sort_cols: Sequence[Column | str],
    text_col: str,
    parameters: dict[str, object] | None = None,
) -> None:
    """Sort the rows and write `text_col` as lines of text."""
    path = path or new_scratch_path(df.sparkSession, "listing")
    df.orderBy(*sort_cols).select(text_col).write.text(path)
    if parameters is not None:
        write_parameters(df.sparkSession, path, parameters)


def write_parameters(
    spark: SparkSession, path: str, parameters: dict[str, object]
) -> None:
    """Write a report's parameters to a JSON sidecar file."""
    (Location(spark, path) / PARAMETERS_FILE).publish_text(
        json.dumps(parameters, indent=2, default=str)
    )
