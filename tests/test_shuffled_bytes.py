"""Tests that publishing, diffing and merging avoid repeatedly shuffling most of the data."""

from datetime import datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast, col, expr, lit, nullif

from anteroom import schemas
from anteroom.jobs.backfill import run_backfill
from anteroom.jobs.publish import publish, republish
from anteroom.operators import joins, merge
from anteroom.operators.batch import Batch
from anteroom.operators.change import Change
from anteroom.operators.validation import get_valid_deliveries
from anteroom.plans import plain_sql
from anteroom.reports.published import diff_rows
from anteroom.session import using_defaults
from anteroom.sources import sizes
from anteroom.sources.dictionary import Topic
from anteroom.sources.publication import Publication
from anteroom.sources.store import Store
from anteroom.sources.tables import TableFolder
from tests.builders import (
    make_activity,
    body,
    document,
    feed,
    make_fetch_rows,
    table,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.events import recorded

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS, TEXT_LENGTH = 3000, 4096
TEXT_BYTES = ROWS * TEXT_LENGTH
POSTED_TIMESTAMPS = [
    None,
    None,
    datetime(2023, 1, 5),
    datetime(2024, 3, 10, 2, 3, 0, 1),
    datetime(2024, 5, 1),
]


def text(random_seed):
    """Generate random text that resists shuffle compression, so it dominates the shuffle size."""
    return Random(random_seed).randbytes(TEXT_LENGTH // 2).hex()


@pytest.fixture(scope="module")
def seed(tmp_path_factory):
    seed_dir = write_tables(
        tmp_path_factory.mktemp("wordy"),
        filings=[
            {
                "filing_uuid": f"f-{n}",
                "dt_posted": POSTED_TIMESTAMPS[n % len(POSTED_TIMESTAMPS)],
                "registrant_id": n % 100,
                "client_id": n % 3 or None,
            }
            for n in range(1, ROWS // 2 + 5)
        ],
        registrants=[{"registrant_id": n, "name": f"Firm {n}"} for n in range(90)],
        lobby_clients=[{"client_id": 1, "name": "Fenvor Co", "state": "OV"}],
        lobbying_activities=[
            {
                "activity_id": n,
                "filing_uuid": f"f-{n // 2}",
                "general_issue_code": [None, "MIN", "PWR"][n % 3],
                "description": {2: "ore", 3: "grid"}.get(n, text(n)),
            }
            for n in range(ROWS)
        ],
        activity_government_entities=[
            {"activity_id": n, "entity_name": name}
            for n in range(0, ROWS + 10, 5)
            for name in (None, "Board", "Board", f"Office {n % 7}")
        ],
    )
    # A file with a single row group would be repartitioned across tasks, causing a shuffle.
    path = f"{seed_dir}/lobbying_activities.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=10)
    return seed_dir


@pytest.fixture
def seeded(spark, seed, tmp_path):
    return Store(spark, str(tmp_path / "store"), seed)


@pytest.fixture
def little_memory(spark, monkeypatch):
    """Force tasks to spill when they sort more than a third of the activities."""
    monkeypatch.setattr(sizes, "_BUCKET_BYTES", 2**20)
    spark_conf = spark.sparkContext._jsc.sc().conf()
    conf_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(conf_key, str(ROWS // 3))
    with using_defaults(spark, {"spark.sql.files.maxPartitionBytes": "3m"}):
        yield
    spark_conf.remove(conf_key)


def test_publish_joins_and_sorts_without_shuffling_text(spark, seed, seeded, tmp_path):
    with recorded(spark) as metrics:
        publication = publish(seeded, [], str(tmp_path / "site"))
    assert metrics.bytes_shuffled < TEXT_BYTES / 10
    assert not spark.catalog.listTables(pattern="anteroom*")
    for name in ("filings", "activities"):
        statement = plain_sql.build_statement(f"publish_{name}")
        assert assert_matches_sql(publication.read(name), statement, seed) > 0

    copy_dir = tmp_path / "copy"
    activities_df = publication.read("activities")
    Publication(spark, str(copy_dir)).replace(
        {"activities": activities_df}, file_count=9
    )
    parts = [
        pq.read_table(path).to_pylist() for path in sorted(copy_dir.rglob("part-*"))
    ]
    sort_keys = [
        (row["dt_posted"] or datetime.min, -row["activity_id"])
        for part in parts
        for row in part
    ]
    assert sort_keys == sorted(sort_keys, reverse=True) and len(sort_keys) == ROWS - 2
    assert len(parts) == 9 and max(map(len, parts)) < ROWS / 6


def test_diff_rows_does_not_shuffle_text(spark, seed):
    stored_df = TableFolder(spark, seed)["lobbying_activities"]
    modified_df = stored_df.withColumn(
        "description", expr("if(activity_id = 7, NULL, description)")
    )
    before_df = stored_df.where("activity_id != 8")
    after_df = modified_df.where("activity_id != 9")
    with recorded(spark) as metrics:
        changes = collect_sorted_rows(diff_rows(before_df, after_df, "activity_id"))
    assert changes == [
        ("7", "changed", ["description"]),
        ("8", "added", []),
        ("9", "removed", []),
    ]
    assert metrics.bytes_shuffled < TEXT_BYTES / 10


def test_delete_by_key_shuffles_only_candidate_rows(spark, seed):
    stored_df = TableFolder(spark, seed)["lobbying_activities"]
    change = Change(
        spark.range(0, ROWS, 50).select(col("id").cast("int").alias("activity_id"))
    )
    with recorded(spark) as metrics:
        remaining_rows = change.apply(stored_df).collect()
        deleted_rows = change.removed(stored_df).collect()
    assert sorted(row.activity_id for row in remaining_rows) == [
        n for n in range(ROWS) if n % 50
    ]
    assert sorted(row.activity_id for row in deleted_rows) == list(range(0, ROWS, 50))
    assert metrics.bytes_shuffled < TEXT_BYTES / 10


def test_saturated_prefilter_preserves_null_and_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "SCREEN_WORDS", 1)
    stored_df = spark.range(10).select(nullif(col("id") % 5, lit(0)).alias("id"))
    remaining_df = Change(spark.range(2, 1000)).apply(stored_df)
    assert dict(remaining_df.groupBy("id").count().collect()) == {None: 2, 1: 2}


def test_partition_with_deleted_rows_is_rewritten_without_shuffle(spark, seeded):
    table_name = "lobbying_activities"
    seeded.commit({table_name: seeded.partitioned(table_name)})
    new_rows = [
        {"activity_id": -n, "filing_uuid": f"f-{n}"}
        for n in range(1, len(POSTED_TIMESTAMPS) + 1)
    ]
    uuids = [row["filing_uuid"] for row in new_rows]
    with recorded(spark) as metrics:
        seeded.commit(
            {
                table_name: Change.upsert(
                    table(spark, table_name, new_rows), "filing_uuid", listed=uuids
                )
            }
        )
    assert metrics.bytes_shuffled < TEXT_BYTES / 10
    activity_ids = sorted(
        activity_id
        for (activity_id,) in seeded[table_name].select("activity_id").collect()
    )
    assert activity_ids == [*range(-5, 2), *range(12, ROWS)]


def test_republish_with_new_topics_does_not_shuffle_text(spark, seeded, tmp_path):
    site_dir = str(tmp_path / "site")
    publish(seeded, [Topic("ore", keywords=("ore",))], site_dir)
    with recorded(spark) as metrics:
        changes = collect_sorted_rows(
            republish(seeded, [Topic("grid", keywords=("grid",))], site_dir)
        )
    assert changes == [(2, ["ore"], []), (3, [], ["grid"])]
    assert metrics.bytes_shuffled < TEXT_BYTES / 10


@pytest.mark.usefixtures("little_memory")
def test_publish_does_not_spill_text_when_files_exceed_sort_memory(
    spark, seeded, tmp_path
):
    joined_df = seeded["lobbying_activities"].join(
        broadcast(seeded["filings"]), "filing_uuid"
    )
    activities_df = joined_df.to(schemas.DATASETS["activities"])
    with recorded(spark) as metrics:
        Publication(spark, str(tmp_path)).replace(
            {"activities": activities_df}, file_count=2
        )
    assert metrics.bytes_spilled + metrics.bytes_shuffled < TEXT_BYTES / 100

    timestamps_by_id = {
        n: POSTED_TIMESTAMPS[n // 2 % len(POSTED_TIMESTAMPS)] or datetime.min
        for n in range(2, ROWS)
    }
    parts = [pq.read_table(path) for path in sorted(tmp_path.rglob("part-*"))]
    activity_ids = [n for part in parts for n in part["activity_id"].to_pylist()]
    assert activity_ids == sorted(
        timestamps_by_id, key=lambda n: (timestamps_by_id[n], -n), reverse=True
    )
    assert len(parts) == 2


def test_deduplication_keeps_latest_delivery_without_shuffling_documents(spark, store):
    documents = [
        document(f"f-{n % 490}", make_activity("MIN", text(n))) for n in range(500)
    ]
    batch = Batch.of(get_valid_deliveries(feed(spark, documents)), any_order=True)
    with recorded(spark) as metrics:
        deduplicated_rows = merge.deduplicate_filings(store, batch).documents.collect()
    assert sorted(row.delivery_id for row in deduplicated_rows) == list(range(11, 501))
    assert metrics.bytes_shuffled < len(documents) * TEXT_LENGTH / 5


def test_first_backfill_shuffles_seed_text_only_once(spark, seeded):
    page = body(
        document("f-2", make_activity("MIN", "new"), dt_posted="2020-01-10T09:00:00")
    )
    with recorded(spark) as metrics:
        run_backfill(
            seeded, table(spark, "backfill_pages", make_fetch_rows((2024, 1, page)))
        )
    assert metrics.bytes_shuffled < 1.5 * TEXT_BYTES
    quarters = [0, 0, 20231, 20241, 20242]
    expected = {
        n: quarters[n // 2 % len(POSTED_TIMESTAMPS)] for n in range(ROWS) if n // 2 != 2
    }
    activities_df = seeded.read("lobbying_activities").where("description != 'new'")
    assert dict(activities_df.select("activity_id", "partition").collect()) == expected
    links_df = seeded.read("activity_government_entities").select(
        "activity_id", "partition"
    )
    assert dict(links_df.collect()) == {
        n: expected.get(n, 0) for n in (0, *range(10, ROWS + 10, 5))
    }
