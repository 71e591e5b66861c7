import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from millbook import Store, Tables
from millbook.plans.scratch import materialize, get_shared_root, temporary_results
from millbook.sources.keyed import KeyedTable
from tests.company import make_run_context, collect_sorted_rows
from tests.plans import count_spark_jobs, explain_plan


def add_numbers(run, *, numbers, poisoned=False, scope="main"):
    df = run.store.spark.range(*numbers)
    run.append("log", run.counted(run.stamp(df), total="true", errors="id > 5"))
    run.replace(
        "latest",
        df.filter(raise_error("disk full").isNull()) if poisoned else df,
        scope,
    )


def test_rerun_is_idempotent_and_returns_same_result(spark, store):
    first_result = store.execute(
        add_numbers, Tables(spark), make_run_context(), numbers=(0, 2)
    )
    reopened_store = Store(spark, store.root.uri)
    assert (
        reopened_store.execute(
            add_numbers, Tables(spark), make_run_context(), numbers=(0, 2)
        )
        == first_result
    )
    assert (first_result.counts, first_result.return_code) == (
        {"total": 2, "errors": 0},
        0,
    )
    assert collect_sorted_rows(reopened_store.read("log"), "id", "run_id") == [
        (0, "run-1"),
        (1, "run-1"),
    ]


def test_failed_run_leaves_tables_unchanged_and_can_be_retried(spark, store):
    store.execute(add_numbers, Tables(spark), numbers=(0, 1))
    with pytest.raises(Exception, match="disk full"):
        store.execute(
            add_numbers,
            Tables(spark),
            make_run_context(),
            numbers=(6, 7),
            poisoned=True,
        )
    for store_instance in (store, Store(spark, store.root.uri)):
        assert (
            collect_sorted_rows(store_instance.read("log"), "id")
            == collect_sorted_rows(store_instance.read("latest"))
            == [(0,)]
        )

    retry_result = store.execute(
        add_numbers, Tables(spark), make_run_context(), numbers=(6, 7)
    )
    assert retry_result.return_code == 1
    assert collect_sorted_rows(store.read("log"), "id") == [(0,), (6,)]
    assert (
        collect_sorted_rows(store.read("log", written_by=retry_result), "id")
        == collect_sorted_rows(store.read("latest"))
        == [(6,)]
    )
    unused_folders = store.unused_folders()
    assert len(unused_folders) >= 2
    assert set(unused_folders).isdisjoint(
        store.folders("log") + store.folders("latest")
    )


def test_replace_overwrites_only_target_scope_even_with_empty_input(spark, store):
    for scope, numbers in [("may", (1, 2)), ("june", (2, 3)), ("may", (0, 0))]:
        store.execute(add_numbers, Tables(spark), numbers=numbers, scope=scope)
    assert collect_sorted_rows(store.read("latest")) == [(2,)]


def test_added_columns_are_null_for_existing_rows(spark, store):
    def append_with_new_column(run):
        run.append("latest", spark.range(9, 10).withColumn("note", lit("new")))

    store.execute(add_numbers, Tables(spark), numbers=(1, 2))
    store.execute(append_with_new_column, Tables(spark))
    assert collect_sorted_rows(store.read("latest")) == [(1, None), (9, "new")]


def test_append_rejects_column_type_change(spark, store):
    def append_with_string_id(run):
        run.append("latest", spark.range(1).selectExpr("string(id) AS id"))

    store.execute(add_numbers, Tables(spark), numbers=(1, 2))
    with pytest.raises(TypeError, match="latest.id is bigint"):
        store.execute(append_with_string_id, Tables(spark))


def test_run_is_not_committed_on_concurrent_write_conflict(spark, store):
    def append_with_concurrent_commit(run):
        run.append("log", spark.range(5, 6))
        Store(spark, store.root.uri).execute(add_numbers, Tables(spark), numbers=(1, 2))

    with pytest.raises(FileExistsError):
        store.execute(append_with_concurrent_commit, Tables(spark))
    store.refresh()
    assert collect_sorted_rows(store.read("log"), "id") == [(1,)]


def test_missing_table_errors_include_table_name(spark, store):
    with pytest.raises(LookupError, match="nothing_yet"):
        store.read("nothing_yet")
    with pytest.raises(LookupError, match="orgs"):
        Tables(spark).read("orgs")
    with pytest.raises(ValueError, match="organs"):
        Tables(spark, organs=spark.range(1))


def test_temporary_results_deletes_only_data_materialized_in_context(spark):
    outer_df = materialize(spark.range(3))
    with temporary_results():
        temp_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert temp_file.is_relative_to(urlparse(get_shared_root(spark)).path)
    assert not temp_file.exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )


def test_commit_marker_size_is_constant_and_earlier_runs_stay_committed_and_readable(
    spark, store, tmp_path
):
    def execute_run(number):
        return store.execute(
            add_numbers,
            Tables(spark),
            make_run_context(f"run-{number}"),
            numbers=(number, number + 1),
        )

    results = [execute_run(number) for number in range(7)]
    assert (
        len({file.stat().st_size for file in tmp_path.glob("store/_finished/*.json")})
        == 1
    )
    assert execute_run(1) == results[1]
    reopened_store = Store(spark, store.root.uri)
    assert collect_sorted_rows(reopened_store.read("log"), "id") == [
        (number,) for number in range(7)
    ]
    assert collect_sorted_rows(
        reopened_store.read("log", written_by=results[1]), "id"
    ) == collect_sorted_rows(reopened_store.as_of(2).read("latest"))
    assert collect_sorted_rows(reopened_store.read("log", since=6), "id") == [
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "store/log")), "id"
    ) == collect_sorted_rows(reopened_store.read("log"), "id")


def test_store_rejects_legacy_layout(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    with pytest.raises(ValueError, match="older layout"):
        Store(spark, str(tmp_path))


def test_control_totals_trigger_no_extra_spark_jobs(spark, store):
    assert (
        count_spark_jobs(
            spark, lambda: store.execute(add_numbers, Tables(spark), numbers=(0, 9))
        )
        == 2
    )


def test_store_supports_relative_paths_and_special_characters(spark, tmp_path):
    table = KeyedTable("latest", ("id",), "id bigint")
    working_dir = spark._jvm.System.getProperty("user.dir")
    store = Store(
        spark, os.path.relpath(tmp_path / "Jo's books, 100%", working_dir), buckets=3
    )
    for _ in range(2):
        store.execute(lambda run: table.upsert(run, spark.range(5)), Tables(spark))
    store.execute(add_numbers, Tables(spark), numbers=(0, 1), scope="a/b c")
    reopened_store = Store(spark, store.root.uri)
    assert (reopened_store.buckets, table.read(reopened_store.as_of(2)).count()) == (
        3,
        5,
    )
    assert collect_sorted_rows(reopened_store.read("latest", scope="a/b c"), "id") == [
        (0,)
    ]


def test_keyed_table_compacts_only_on_request_and_preserves_rows(spark, store):
    table = KeyedTable("latest", ("id",), "id bigint, step int")

    def upsert_batch(run, *, step):
        table.upsert(
            run, spark.range(step, step + 2).selectExpr("id", f"{step} AS step")
        )

    assert table.read(store).isEmpty()
    folder_counts = []
    for step in range(5):
        store.execute(upsert_batch, Tables(spark), step=step)
        folder_counts.append(len(store.folders("latest")))
        if step == 2:
            store.execute(table.compact, Tables(spark))
    assert collect_sorted_rows(table.read(store)) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert folder_counts == [1, 2, 3, 2, 3]
    assert not [
        catalog_table.name
        for catalog_table in spark.catalog.listTables()
        if catalog_table.name.startswith("millbook")
    ]


def test_single_compaction_merges_all_keyed_table_folders(spark, store):
    def sum_amounts_by_id(df):
        return df.groupBy("id").agg(
            F.sum("amount").alias("amount"), F.max("revision").alias("revision")
        )

    table = KeyedTable("sums", ("id",), "id bigint, amount bigint", sum_amounts_by_id)
    updates_df = spark.range(2).selectExpr("id", "id + 1 AS amount")
    for _ in range(3):
        store.execute(lambda run: table.upsert(run, updates_df), Tables(spark))
    assert "Exchange" not in explain_plan(table.read(store))
    store.execute(table.compact, Tables(spark))
    assert collect_sorted_rows(table.read(Store(spark, store.root.uri))) == [
        (0, 3),
        (1, 6),
    ]
    assert len(store.folders("sums")) == 1
