import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from millbook.llm.queries import BYTE_LEVEL_TOKENIZER, resolve_tokenizer_path
from millbook.plans.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    has_conflicting_columns,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_applies_to_edge_case_rows(spark):
    rng = random.Random(1)
    shared_text, unique_text, long_text, email_prefix, null_id_text = (
        random_text(rng, n_words) for n_words in (40, 40, 20_000, 40, 40)
    )
    # The email address is synthetic.
    texts = [
        shared_text,
        f"{unique_text}\n{shared_text}",
        long_text,
        f"{long_text} more",
        f"{email_prefix} jo@example.org",
        "spam " * 99,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, null_id_text, None, "web", None)]
    docs_df = input_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))

    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and has_conflicting_columns(stage_rows)
        row_counts.append(len(stage_rows))
    assert row_counts == [7, 7, 5, 5]

    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
        .orderBy("piece")
        .collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {
        0: shared_text,
        1: unique_text,
        2: long_text,
        4: f"{email_prefix} [EMAIL]",
        None: null_id_text,
    }


def test_stages_handle_null_and_empty_text(spark):
    docs_df = spark.createDataFrame(
        [(None,) * 5, (2, "", "en", "web", 0), (3, None, "en", "web", 7)], SCHEMA
    )
    outputs = {
        name: stage(spark, docs_df, "unused").collect()
        for name, stage in corpus_pipeline.STAGES
    }
    assert outputs["quality_rules"] == []
    assert (
        sort_rows(outputs["line_dedup"])
        == sort_rows(outputs["redact_pii"])
        == sort_rows(docs_df.collect())
    )
    assert outputs["near_dedup"] == [(2, "", "en", "web", 0)]
    assert sorted(
        (piece.offset, piece.length) for piece in outputs["pack_sequences"]
    ) == [(0, 1), (1, 1), (2, 1)]


def test_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_packed_output_excludes_fragments_of_duplicates(spark, tmp_path):
    rng = random.Random(2)
    lines = [random_text(rng, 60) for _ in range(100)]
    footer = random_text(rng, 30)
    near_duplicate = "\n".join([f"Edited {lines[0]}", *lines[1:]])
    # The first text is uppercase and fails the quality rules, so later near-duplicates must not be deduplicated against it.
    texts = [
        "\n".join(lines).upper(),
        "\n".join(lines),
        near_duplicate,
        "\n".join(lines),
    ]
    texts += [f"{random_text(rng, n_words)}\n{footer}" for n_words in (40, 19, 20)] + [
        random_text(rng, 40) for _ in range(30)
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    rows += [
        rows[6],
        (None, random_text(rng, 40), None, None, None),
        (99, None, None, None, None),
    ]
    with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_doc_ids = (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("piece = 0")
        .select("doc_id")
        .collect()
    )
    assert sort_rows(packed_doc_ids) == sort_rows(
        (doc_id,) for doc_id in (None, 1, 4, *range(6, 37))
    )
