"""Tests for store commits, file rewrites and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, collect_set, input_file_name, raise_error
from anteroom.operators.change import Change
from anteroom.session import run_concurrently
from anteroom.sources import files
from anteroom.sources.scratch import (
    NoSharedFolderError,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from anteroom.sources.store import ConcurrentUpdateError, Store
from anteroom.sources.tables import TableFolder
from tests.builders import make_activity, document, feed, markers, table, write_tables
from tests.compare import collect_sorted_rows


def upsert(spark, **values):
    state_df = table(spark, "ingest_state", markers(**values)).coalesce(1)
    return {"ingest_state": Change.upsert(state_df, "state_key")}


def test_new_store_has_empty_tables_with_declared_schema(store):
    assert store["filings"].isEmpty()
    assert dict(store["filings"].dtypes)["dt_posted"] == "timestamp_ntz"


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit(upsert(spark, a="1"))
    failing_df = spark.range(1).select(
        col("id").alias("activity_id"),
        raise_error("lost").cast("string").alias("topic_key"),
    )
    with pytest.raises(PySparkException, match="lost"):
        store.commit(upsert(spark, a="2") | {"activity_topics": failing_df})
    assert collect_sorted_rows(Store(spark, store.location)["ingest_state"]) == [
        ("a", "1")
    ]


def test_only_one_of_two_concurrent_commits_succeeds(spark, store):
    concurrent_store = Store(spark, store.location)
    store.commit(upsert(spark, a="1"))
    with pytest.raises(ConcurrentUpdateError):
        concurrent_store.commit(upsert(spark, a="2"))
    assert collect_sorted_rows(Store(spark, store.location)["ingest_state"]) == [
        ("a", "1")
    ]


def make_filing(uuid, month, text="first"):
    activity = make_activity("MIN", text, entities=[text], people=[(1, "Ro")])
    return document(uuid, activity, dt_posted=month and f"2024-{month:02d}-15T09:00:00")


def list_files_by_month(store, table_name):
    df = store.partitioned(table_name).withColumn("file", input_file_name())
    df = df.groupBy("partition").agg(collect_set("file"))
    return {partition % 100: set(paths) for partition, paths in df.collect()}


def test_failed_commit_output_is_listed_as_superseded_once_unusable(spark, store):
    concurrent_store = Store(spark, store.location)
    store.commit(upsert(spark, a="1"))
    with pytest.raises(ConcurrentUpdateError):
        concurrent_store.commit(upsert(spark, a="2"))
    assert concurrent_store.superseded_folders() == []
    assert collect_sorted_rows(spark.read.parquet(*store.superseded_folders())) == [
        ("a", "2")
    ]


def test_seed_is_read_but_never_modified(spark, tmp_path):
    clients = [{"client_id": 1, "name": "Fenvor Co"}]
    seed_dir = write_tables(
        tmp_path / "seed", ingest_state=markers(a="1"), lobby_clients=clients
    )
    Store(spark, str(tmp_path / "store"), seed_dir).commit(upsert(spark, b="2"))
    reopened_store = Store(spark, str(tmp_path / "store"))
    assert collect_sorted_rows(reopened_store["ingest_state"]) == [
        ("a", "1"),
        ("b", "2"),
    ]
    assert collect_sorted_rows(reopened_store["lobby_clients"], "name_norm") == [
        ("fenvor",)
    ]
    assert collect_sorted_rows(TableFolder(spark, seed_dir)["ingest_state"]) == [
        ("a", "1")
    ]


def test_missing_input_raises_instead_of_returning_empty_table(spark, tmp_path):
    missing_dir = str(tmp_path / "missing")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Store(spark, str(tmp_path / "store"), missing_dir)["filings"]
    with pytest.raises(FileNotFoundError):
        TableFolder(spark, missing_dir).stream("filing_feed")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def mock_session_without_checkpoint(master, warehouse):
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.sql.warehouse.dir": warehouse}
    )


@pytest.mark.parametrize(
    ("master", "warehouse"), [("yarn", "hdfs:/w"), ("local[2]", "file:/w")]
)
def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(
    master, warehouse
):
    assert (
        get_shared_folder(mock_session_without_checkpoint(master, warehouse))
        == warehouse
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_local_warehouse_is_rejected_on_cluster(master):
    with pytest.raises(NoSharedFolderError, match="spark.checkpoint.dir"):
        get_shared_folder(
            mock_session_without_checkpoint(master, "file:/home/spark-warehouse")
        )


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(unscoped_df)])
        assert scoped_df.count() == 3
    assert not any(files.exists(spark, file) for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3
