"""Detect documents that line deduplication has reduced to remnants.

Once its duplicate lines are removed, a near-duplicate contains only its edits and no longer resembles its source.
Similarity is therefore computed on the original texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from millbook.llm.corpus import row_join_key
from millbook.llm.quality import fails_base_rules
from millbook.llm.simhash import SimHash, near_duplicate_groups
from millbook.llm.text_counts import text_counts
from millbook.plans.scratch import materialize


def find_remnant_ids(
    docs: DataFrame, originals: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return the ids of docs that were near-duplicates of a lower id, or were modified and now fail the base rules.

    Documents with a null id or no original are never flagged. A shared id is flagged only if all its rows qualify.
    """
    fails_rules = fails_base_rules(text_counts(docs.sparkSession)).alias("failing")
    current = materialize(
        docs.select(row_join_key().alias("doc"), fails_rules).select("doc.*", "failing")
    )
    original_keys = materialize(
        originals.select(row_join_key().alias("doc")).select("doc.*").distinct()
    )

    groups = near_duplicate_groups(
        originals, simhash, without=original_keys.join(current, "doc_id", "left_anti")
    )
    duplicate_flags = groups.groupBy("doc_id").agg(
        expr("bool_and(component_id < doc_id) AS scrap")
    )
    joined = current.join(
        original_keys.withColumn("whole", lit(True)), ["doc_id", "version"], "left"
    )
    quality_flags = joined.groupBy("doc_id").agg(
        expr("bool_and(failing AND whole IS NULL) AS scrap")
    )
    return materialize(
        duplicate_flags.union(quality_flags.join(original_keys, "doc_id", "left_semi"))
        .filter("scrap")
        .select("doc_id")
    )
