"""Pipeline that converts a table of raw documents into packed training sequences.

Each stage reads the full output of the previous stage, and its result is written to shared storage before the next
stage starts. All stages except the last preserve the document schema. Run as a script, it prints one line per stage:

    python corpus_pipeline.py --data /data/corpus --output /data/prepared --run-id june

Edge cases:

- Null or empty text fails the quality rules. If it is passed to a later stage anyway, line dedup and redaction
  leave it unchanged, near dedup keeps only one such document, and packing emits a single-token piece.
- Null languages and sources form their own groups.
- A row with a null id keeps its lines, but is dropped in favor of a near duplicate with a non-null id.
- Near dedup collapses duplicate rows into one and breaks ties by the smaller id.
- Text is never truncated on read, and empty input produces empty output.
- Extra columns of any name pass through all stages except the last.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from millbook import RunContext, Store
from millbook.llm.corpus import read_table
from millbook.llm.line_dedup import remove_duplicate_lines
from millbook.llm.packing import pack_pieces
from millbook.llm.pii import redact_personal_data
from millbook.llm.quality import drop_low_quality
from millbook.llm.queries import BYTE_LEVEL_TOKENIZER, resolve_tokenizer_path
from millbook.llm.scraps import find_remnant_ids
from millbook.llm.simhash import SimHash, drop_near_duplicates
from millbook.llm.stages import run_stages
from millbook.llm.token_pieces import tokenize_into_pieces
from millbook.plans.session import build_session
from millbook.sources.files import Location


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from an earlier document. Exact duplicates end up with empty text."""
    return remove_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, comparing both current and original text.

    Using the original text in `sf_dir` also catches near duplicates that line dedup has reduced to just their
    edits, and documents that it has reduced to a short remnant.
    """
    simhash = SimHash(shingle_words=4, radius=4)
    has_originals = (Location(spark, sf_dir) / "documents.parquet").exists()
    remnant_ids = (
        find_remnant_ids(docs, read_table(spark, sf_dir, "documents"), simhash)
        if has_originals
        else None
    )
    return drop_near_duplicates(docs, simhash, without=remnant_ids)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags."""
    return redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its position in a 2048-token sequence."""
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("redact_pii", redact_pii),
    ("pack_sequences", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply all stages to `documents.parquet` in the folder.

    With `output`, every stage's result is kept there, and a stopped run resumes when given its `run_id` again.
    Without it, the results last as long as the Spark application.
    """
    results = run_stages(
        STAGES, sf_dir, Store(spark, output), RunContext.of(run_id, None)
    )
    return spark.read.parquet(results[-1].folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean, deduplicate, redact and pack a corpus for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of all stages"
    )
    parser.add_argument(
        "--run-id",
        required=True,
        help="a new name for new input, or that of a stopped run",
    )
    arguments = parser.parse_args(argv)
    store = Store(SparkSession.getActiveSession() or build_session(), arguments.output)
    for result in run_stages(
        STAGES, arguments.data, store, RunContext(arguments.run_id)
    ):
        print(json.dumps(result._asdict()))


if __name__ == "__main__":
    main()
