"""Tests that merge, backfill and publish costs scale with input size, not store size."""

import re

import pyarrow.parquet as pq
import pytest
from anteroom.jobs.backfill import run_backfill
from anteroom.jobs.publish import publish
from anteroom.operators import batch
from anteroom.operators.change import Change
from anteroom.sources import store as store_module
from anteroom.sources.dictionary import Topic
from anteroom.sources.layout import PartitionLayout
from anteroom.sources.store import Store
from anteroom.sources.tables import TableFolder
from tests.builders import (
    make_activity,
    body,
    collect_filing_tables,
    document,
    feed,
    make_fetch_rows,
    table,
)
from tests.compare import collect_sorted_rows
from tests.events import recorded

FILINGS_PER_QUARTER = 200


def make_filing(
    uuid, posted_date="2024-02-01", client_name="Fenvor", description="ore"
):
    return document(
        uuid,
        make_activity(
            "MIN", description, entities=["Board"], people=[(1, client_name)]
        ),
        dt_posted=posted_date and f"{posted_date}T09:00:00",
        registrant={"id": 1, "name": client_name},
        client={"id": "1", "name": client_name},
    )


def round_trip_parquet(df, path):
    df.coalesce(1).write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def folders(store, table_name):
    return {file.rpartition("/")[0] for file in store[table_name].inputFiles()}


def test_partition_is_compacted_after_repeated_appends(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    folder_counts = []
    for uuid in "abcd":
        filings_df = table(spark, "filings", [{"filing_uuid": uuid}])
        store.commit({"filings": Change.upsert(filings_df, "filing_uuid")})
        folder_counts.append(len(folders(store, "filings")))
    assert folder_counts == [1, 2, 1, 2]
    assert collect_sorted_rows(store["filings"], "filing_uuid") == [
        (uuid,) for uuid in "abcd"
    ]


def test_partition_layout_is_persisted_and_independent_of_seed_data(
    spark, odd_dir, tmp_path
):
    assert (
        Store(spark, str(tmp_path), odd_dir).layout
        == Store(spark, str(tmp_path)).layout
    )
    Store(spark, str(tmp_path), odd_dir, period="day", shards=5).commit()
    layout = Store(spark, str(tmp_path)).layout
    assert layout == PartitionLayout("yyyyMMdd", 5)
    ids = [0, 7, -(2**63), 2**63 - 1]
    clients_df = table(
        spark, "lobby_clients", [{"client_id": client_id} for client_id in ids]
    )
    for client_id, shard in clients_df.select(
        "client_id", layout.partition("lobby_clients")
    ).collect():
        assert layout.shards_of([client_id]) == {shard}


def test_backfill_reads_each_body_once_regardless_of_batch_size(
    spark, odd_dir, tmp_path
):
    (existing_uuid,) = (
        TableFolder(spark, odd_dir)["lobbying_activities"].select("filing_uuid").first()
    )
    posted_dates = ["2020-02-01", None, "2020-08-01", "2020-11-01"]
    pages = [
        (
            2026,
            page_no,
            body(
                make_filing("moved", day),
                make_filing(existing_uuid if page_no == 4 else f"f-{page_no}"),
            ),
        )
        for page_no, day in enumerate(posted_dates, 1)
    ]
    fetches_df = round_trip_parquet(
        table(spark, "backfill_pages", make_fetch_rows(*pages)), tmp_path / "pages"
    )
    results = []
    for pages_per_save in (4, 2, 1):
        store = Store(spark, str(tmp_path / str(pages_per_save)), odd_dir, shards=2)
        with recorded(spark) as metrics:
            run_backfill(store, fetches_df, year=2026, pages_per_save=pages_per_save)
        assert metrics.rows_read("filing_year:int,page_no:bigint,body:string>") == len(
            pages
        )
        results.append(collect_filing_tables(store))
    assert results[0] == results[1] == results[2]


@pytest.mark.usefixtures("as_if_large")
def test_publish_matches_text_once_and_never_shuffles_it_by_activity(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path / "store"), odd_dir)
    with recorded(spark) as metrics:
        publish(store, [Topic("ore", keywords=("iron ore",))], str(tmp_path / "site"))
    shuffle_pattern = r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)"
    shuffles = re.findall(shuffle_pattern, "".join(metrics.plans))
    assert [key for columns, key in shuffles if "description#" in columns] == [
        "filing_uuid"
    ]
    assert sum("split(lower(description" in plan for plan in metrics.plans) == 1
