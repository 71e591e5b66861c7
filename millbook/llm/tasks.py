"""Utilities for running NumPy code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from millbook.llm.arrays import slice_by_size, find_runs
from millbook.plans.scratch import materialize, new_scratch_path
from millbook.plans.session import enable_skew_join_optimization
from millbook.sources.files import Location

# Bytes of text a task processes at a time. Intermediate arrays use dozens of times as much memory.
SLICE_BYTES = 2 << 20

_VECTOR_CHUNK_SIZE = 4096
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_applications: set[str] = set()


def prepare_cluster(spark: SparkSession) -> None:
    """Enable skew join optimization and ship this package to the executors so they don't need it installed."""
    enable_skew_join_optimization(spark)
    app_id = spark.sparkContext.applicationId
    if app_id in _prepared_applications:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_location = (
        Location(spark, new_scratch_path(spark, "code"))
        / f"millbook-{uuid.uuid4().hex}.zip"
    )
    zip_location.publish(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _prepared_applications.add(app_id)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark immediately delete the shuffle files, which are no longer needed.

    Shuffle cleanup is a session-wide setting, so the write runs in a separate session to avoid affecting other queries.
    """
    spark = df.sparkSession
    view_name = f"millbook_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in (spark.conf.getAll | {_SHUFFLE_CLEANUP: "true"}).items():
        if write_session.conf.isModifiable(key):
            write_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return materialize(
            write_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            ),
            spark,
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices covering at most `max_bytes` of non-null texts. A single text is never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of non-null texts."""
    prepare_cluster(spark)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield func(texts[text_slice])

    # Mark as nondeterministic, or the optimizer inlines the UDF into every filter on its result and reevaluates it.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum `func` over all batches of a non-empty DataFrame. `func` must return vectors of a fixed length.

    Each task computes a partial sum, and a shuffle combines these chunk by chunk. Only the final vector is collected.
    """

    def to_record_batches(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for offset, values in chunks.items():
            yield pa.record_batch(
                {"piece": [offset], "values": [values.astype(np.float64).tobytes()]}
            )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, filter(len, batches)))
        starts = (
            range(0, len(total), _VECTOR_CHUNK_SIZE)
            if isinstance(total, np.ndarray)
            else ()
        )
        return to_record_batches(
            {start: total[start : start + _VECTOR_CHUNK_SIZE] for start in starts}
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, values in zip(
                batch["piece"].to_pylist(), batch["values"], strict=True
            ):
                totals[offset] = totals.get(offset, 0) + np.frombuffer(values.as_py())
        return to_record_batches(totals)

    schema = "piece long, values binary"
    chunks = (
        df.mapInArrow(sum_partition, schema)
        .repartition("piece")
        .mapInArrow(merge_sums, schema)
        .collect()
    )
    return np.concatenate([np.frombuffer(values) for _, values in sorted(chunks)])


def flat_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. This is the inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by the numeric `keys` so that no group spans two batches.

    Unlike `applyInArrow`, this lets a single NumPy call process thousands of small groups.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            find_runs(*(batch[key].to_numpy() for key in keys))[0][-1]
        )
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)
