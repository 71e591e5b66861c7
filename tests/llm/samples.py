"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\t\v\f\r",
    "  two  spaces ,and. stops..  ",
    "no break   em　 \u0085 next  \nline",
    "Ünï çödé ▁mark 漢字かな 🙂🏽 é \x00 � \x1f",
    "it's <|endoftext|> <s></s> a  <|endoftext|>  b <unk> <0x41>\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc version lines group Counts cutoffs place block shard row spans fingerprint ids start home".split()


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vo",
        "né",
        "pri",
        "dal",
        "on",
        "es",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs or from plain texts, which are assigned IDs starting at 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([id_ for id_, _ in pairs], pa.int64())
    texts = pa.array([text for _, text in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def has_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows: list) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
