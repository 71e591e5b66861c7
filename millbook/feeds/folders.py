"""Read drop folder files as numbered lines, and write numbered lines back to files.

A feed file is either a plain file or a `file_name=<name>` directory of `first_line=<n>/<any name>` chunks.
Spark writes the chunked form so that large files are written in parallel. Both forms are read the same way.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from millbook.operators.joins import join_skewed
from millbook.operators.merge import create_empty_df
from millbook.sources.files import (
    FILE_FIELDS,
    Location,
    file_version_in,
    build_file_stream_reader,
    list_files,
)

LINES_PER_CHUNK = 100_000
_LISTING_SCHEMA = "path string, modified_at timestamp, file_version bigint"
_CHUNK_PATH_REGEX = r"r'/file_name=([^/]+)/first_line=(-?\d+)/[^/]+$'"


def _build_glob(folder: str, patterns: Iterable[str]) -> str:
    return f"{folder}/{{,file_name=}}{{{','.join(patterns)}}}"


def _scan(reader: DataFrameReader | DataStreamReader, glob: str) -> DataFrame:
    lines = reader.text(glob, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        *FILE_FIELDS, "_metadata.file_block_start AS split_start", "value"
    )


def _file_name_expr() -> str:
    """Return a SQL expression that extracts the feed file name from the `path` of a plain file or chunk."""
    chunked_name_expr = _url_decode_expr(
        _url_decode_expr(f"regexp_extract(path, {_CHUNK_PATH_REGEX}, 1)")
    )
    plain_name_expr = _url_decode_expr("substring_index(path, '/', -1)")
    return f"IF(path RLIKE {_CHUNK_PATH_REGEX}, {chunked_name_expr}, {plain_name_expr}) AS file_name"


def list_folder(spark: SparkSession, folder: str, patterns: Iterable[str]) -> DataFrame:
    """List each matching `file_name` with `modified_at`, its chunk versions (`pieces`) and their checksum (`stamp`)."""
    glob = _build_glob(folder, patterns)
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)
    chunks = (
        list_files(spark, [glob])
        if Location(spark, glob).matches()
        else create_empty_df(spark, _LISTING_SCHEMA)
    )
    return chunks.groupBy(expr(_file_name_expr())).agg(
        expr("min(modified_at) AS modified_at"),
        expr("collect_list(file_version) AS pieces"),
        expr("bit_xor(file_version) AS stamp"),
    )


def scan_folder(
    spark: SparkSession,
    folder: str,
    patterns: Iterable[str],
    chunk_versions: Collection[int],
) -> DataFrame:
    """Read raw lines from the given chunk versions and apply `with_positions`. No other files are opened."""
    if not chunk_versions:
        return with_positions(
            create_empty_df(
                spark, f"{_LISTING_SCHEMA}, split_start bigint, value string"
            )
        )
    return with_positions(
        _scan(spark.read, _build_glob(folder, patterns)).filter(
            file_version_in(chunk_versions)
        )
    )


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    patterns: Iterable[str],
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream raw lines from matching files, processing each path once regardless of how late it arrives."""
    # Replacing a file deletes its old chunks. Ignore missing files so a micro-batch that planned them does not fail.
    return _scan(
        build_file_stream_reader(spark, max_bytes).option("ignoreMissingFiles", True),
        _build_glob(folder, patterns),
    )


def _url_decode_expr(encoded_expr: str) -> str:
    return f"url_decode(replace({encoded_expr}, '+', '%2B'))"


def with_positions(scanned: DataFrame) -> DataFrame:
    """Add each line's `position` in this scan. Positions are nondeterministic, so materialize the result."""
    return scanned.withColumn("position", monotonically_increasing_id())


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Derive `file_name`, `line_no`, `line_text` and `raw_text` from materialized `with_positions` output.

    A trailing carriage return is stripped from `line_text` but preserved in `raw_text`.

    Large files are read in multiple splits. The line number is the position within the split plus the line
    count of all preceding splits, so no task needs the lines of more than one split.
    """
    first_line_expr = (
        f"coalesce(try_cast(regexp_extract(path, {_CHUNK_PATH_REGEX}, 2) AS bigint), 1)"
    )
    preceding_lines_expr = (
        "sum(line_count) OVER (PARTITION BY path ORDER BY split_start) - line_count"
    )
    split_offsets = (
        lines.groupBy("path", "split_start")
        .agg(expr("count(*) AS line_count"), expr("min(position) AS first_position"))
        .selectExpr(
            "path",
            "split_start",
            _file_name_expr(),
            f"{first_line_expr} + {preceding_lines_expr} - first_position AS shift",
        )
    )
    return join_skewed(
        lines, split_offsets, ["path", "split_start"], "inner"
    ).selectExpr(
        "file_name",
        "position + shift AS line_no",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "value AS raw_text",
    )


def compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute a `digest` of the numbered lines per `file_name`.

    Summing the line hashes avoids shuffling a large file to a single task.
    """
    line_hash_expr = "CAST(conv(left(sha2(concat(line_no, ':', line_text), 256), 16), 16, 10) AS decimal(28,0))"
    return lines.groupBy("file_name").agg(
        expr(f"sum(IF(line_text = '', 0, {line_hash_expr})) AS digest")
    )


def write_files(
    lines: DataFrame,
    folder: str,
    lines_per_piece: int = LINES_PER_CHUNK,
    line_end: str = "\r\n",
) -> None:
    """Append numbered lines to a folder as text files, filling gaps in the numbering with blank lines."""
    build_file_writer(lines, lines_per_piece, line_end).mode("append").save(folder)


def build_file_writer(
    lines: DataFrame, lines_per_piece: int = LINES_PER_CHUNK, line_end: str = "\r\n"
) -> DataFrameWriter:
    """Build the writer used by `write_files`, leaving the output path and save mode unset."""
    prev_line_no_expr = (
        "lag(line_no) OVER (PARTITION BY file_name, first_line ORDER BY line_no)"
    )
    blank_lines_expr = (
        f"repeat({line_end!r}, line_no - coalesce({prev_line_no_expr} + 1, first_line))"
    )
    error_expr = "raise_error(concat('Line ', line_no, ' of ', file_name, ' holds a line break'))"
    return (
        lines.selectExpr(
            "*", f"line_no - pmod(line_no - 1, {lines_per_piece}) AS first_line"
        )
        .selectExpr(
            "*",
            rf"{blank_lines_expr} || IF(contains(line_text, '\n'), {error_expr}, line_text) AS text",
        )
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .select("file_name", "first_line", "text")
        .write.format("text")
        .option("lineSep", line_end)
        .partitionBy("file_name", "first_line")
    )
