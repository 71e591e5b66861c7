"""Predefined corpus queries, each applying one operator to a full table in a data directory.

When an operator's output is as large as the corpus, the query returns counts and digests instead, so that runs
can be compared. Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    expr,
    flatten,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millbook.llm.chat import format_windows, loss_text, new_turns
from millbook.llm.corpus import read_table
from millbook.llm.language import identify_language, learn_prototypes
from millbook.llm.line_dedup import find_line_overlaps
from millbook.llm.manifest import build_manifest, folded_root
from millbook.llm.packing import pack_pieces
from millbook.llm.pii import find_personal_data
from millbook.llm.quality import evaluate_quality
from millbook.llm.repeats import remove_repeats
from millbook.llm.sentence_pieces import encode_texts
from millbook.llm.simhash import near_duplicate_groups
from millbook.llm.text_counts import BASE_COUNTS
from millbook.llm.token_pieces import tokenize_into_pieces
from millbook.llm.top_k import top_k_search
from millbook.llm.toxicity import train_toxicity_model, score_toxicity
from millbook.plans.scratch import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The file is read on the driver and distributed to the executors."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` other embeddings by inner product for each embedding whose ID is a multiple of `query_every`.

    Components are first quantized (scaled by 256 and floored), so scores are exact integers. Quantized values
    outside the range of a long are clamped.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(256 * value))

    embeddings = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_k_search(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in substrings of 50+ bytes duplicated from earlier documents, and hash the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents, reporting the removed lines and their sources."""
    overlaps = find_line_overlaps(read_table(spark, data_dir, "documents"))
    return overlaps.withColumn("n_removed_lines", size("removed_lines").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it passes the quality rules, and its outlier signals."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = identify_language(docs, learn_prototypes(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then reconstruct their turns and loss text and return counts and digests.

    This audits `format_windows`. Unlike formatting, computing a digest requires the whole conversation in one row.
    """
    sorted_windows = sort_array(
        collect_list(
            struct("first_turn", "n_repeated", "text", "loss_spans", "over_budget")
        )
    )
    conversations = (
        format_windows(turns).groupBy("conv_id").agg(sorted_windows.alias("windows"))
    )
    reconstructed_df = conversations.select(
        "conv_id",
        flatten(transform("windows", new_turns)).alias("turns"),
        array_join(transform("windows", loss_text), "").alias("loss"),
        expr(
            "aggregate(windows, 0L, (total, window) -> total + length(window.text))"
        ).alias("formatted_chars"),
        size("windows").cast("long").alias("n_windows"),
        expr("bigint(size(filter(windows, window -> window.over_budget)))").alias(
            "n_over_budget"
        ),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return reconstructed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
        "n_over_budget",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token ID checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are `held_out` to measure accuracy.

    The remaining labels supply the positive examples and the class prior. Training uses no labelled negatives.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "int(toxic) = 1 AS toxic")
    )
    prior = labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    # Materialize the toxic IDs so Spark knows their size and can broadcast a small set instead of shuffling the texts.
    toxic_docs = docs.join(
        materialize(labels.filter("toxic").select("doc_id")), "doc_id", "left_semi"
    )
    scored_docs = score_toxicity(docs, train_toxicity_model(toxic_docs, docs, prior))
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def manifest_audit(docs: DataFrame, presented_leaf: Column) -> DataFrame:
    """Build the Merkle manifest for the documents and verify each document's `presented_leaf` against it."""
    siblings = array_join(
        transform("witness", lambda step: concat(step["left"], step["right"])), ""
    )
    return (
        build_manifest(docs, presented=presented_leaf)
        .withColumns(
            {
                "proof_sha256": sha2(siblings, 256),
                "folded_root": folded_root(col("presented"), "witness"),
            }
        )
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
        .withColumn("verified", col("folded_root") == col("root"))
    )
