"""Tests for publishing, republishing, browsing and the scheduled refresh."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from anteroom.jobs.publish import publish, republish
from anteroom.operators.coverage import Coverage
from anteroom.plans.topics import topic_volume
from anteroom.reports import topics
from anteroom.reports.browse import (
    FilingFilter,
    get_filings_page,
    get_first_time_filings,
)
from anteroom.sources import publication as publication_module
from anteroom.sources.dictionary import Topic
from anteroom.sources.publication import Publication
from anteroom.sources.published_tables import IncompletePublicationError
from anteroom.sources.store import Store
from tests.builders import document, feed, markers, write_tables
from tests.compare import collect_sorted_rows

NOON = datetime(2026, 8, 15, 12, tzinfo=UTC)
ORE = Topic("ore", keywords=("ore",))
GRID = Topic("grid", keywords=("grid",))
POSTED_TIMESTAMPS = {
    "c": datetime(2024, 1, 12, 12, 0, 0, 500_000),
    "a": datetime(2024, 1, 10),
    "d": datetime(2024, 1, 10),
    "e": datetime(2020, 1, 1),
    "b": None,
}


@pytest.fixture(scope="module")
def seed(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("seed"),
        filings=[
            {
                "filing_uuid": uuid,
                "dt_posted": POSTED_TIMESTAMPS[uuid],
                "client_id": 1 if uuid < "d" else None,
            }
            for uuid in sorted(POSTED_TIMESTAMPS)
        ],
        lobby_clients=[{"client_id": 1, "name": "Fenvor Co", "state": "OV"}],
        lobbying_activities=[
            {"activity_id": 1, "filing_uuid": "a", "description": "ore"},
            {"activity_id": 2, "filing_uuid": "a", "description": "grid"},
            {"activity_id": 3, "filing_uuid": "c", "description": "neither"},
            {"activity_id": 4, "filing_uuid": "not stored", "description": "ore"},
        ],
        ingest_state=markers(backfill_done_2013="1", backfill_done_2015="1"),
    )


@pytest.fixture
def seeded(spark, seed, tmp_path):
    return Store(spark, str(tmp_path / "store"), seed)


@pytest.fixture(scope="module")
def published(spark, seed, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    return publish(
        Store(spark, str(output_dir / "store"), seed),
        [ORE],
        str(output_dir / "site"),
        NOON,
    )


def test_manifest_describes_datasets_and_is_written_last(published):
    manifest_path = Path(published.base, "manifest.json")
    (release_dir,) = Path(published.base, "releases").iterdir()
    datasets = ["filings", "activities", "org_first_seen"]
    assert json.loads(manifest_path.read_text()) == {
        "version": 1786795200,
        "built_at": "2026-08-15T12:00:00Z",
        "folders": dict.fromkeys(datasets, f"releases/{release_dir.name}"),
        "files": {name: f"{name}.parquet" for name in datasets},
        "row_counts": {"filings": 5, "activities": 3, "org_first_seen": 1},
        "date_range": {
            "min_dt_posted": "2020-01-01 00:00:00",
            "max_dt_posted": "2024-01-12 12:00:00.5",
        },
        "years_covered": [2013, 2015],
        "first_time_reliable": False,
        "topics": {
            "ore": dict(
                label=None, keywords=["ore"], general_issue_codes=[], strip_patterns=[]
            )
        },
    }
    part_files = release_dir.glob("*/part-*")
    assert manifest_path.stat().st_mtime >= max(
        part.stat().st_mtime for part in part_files
    )


def test_files_are_zstd_compressed_and_sorted_newest_first(
    spark, published, tmp_path, monkeypatch
):
    monkeypatch.setattr(publication_module, "ROW_GROUP_ROWS", 2)
    Publication(spark, str(tmp_path)).replace(
        {"filings": published.read("filings")}, file_count=2
    )
    part_files = [
        pq.ParquetFile(path)
        for path in sorted(tmp_path.rglob("filings.parquet/part-*"))
    ]
    row_groups = [
        part.metadata.row_group(i)
        for part in part_files
        for i in range(part.num_row_groups)
    ]
    assert len(part_files) == 2
    assert [
        uuid for part in part_files for uuid in part.read()["filing_uuid"].to_pylist()
    ] == list(POSTED_TIMESTAMPS)
    assert max(group.num_rows for group in row_groups) == 2
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}


def test_republish_replaces_only_datasets(seeded, tmp_path):
    site_dir = tmp_path / "site"
    (site_dir / "assets").mkdir(parents=True)
    (site_dir / "assets" / "logo.svg").write_text("<svg/>")
    publish(seeded, [ORE], str(site_dir), NOON)
    (old_release_dir,) = (site_dir / "releases").iterdir()
    (orphaned_release_dir := site_dir / "releases" / "1-ab").mkdir()
    stored_files = seeded["lobbying_activities"].inputFiles()

    changes_df = republish(seeded, [GRID], str(site_dir))
    assert collect_sorted_rows(changes_df) == [(1, ["ore"], []), (2, [], ["grid"])]
    assert collect_sorted_rows(seeded["activity_topics"]) == [(2, "grid")]
    publication = Publication(seeded.spark, str(site_dir))
    assert collect_sorted_rows(publication.read("activities"), "topics") == [
        (["grid"],),
        ([],),
        ([],),
    ]
    assert not old_release_dir.exists()
    assert publication.superseded_folders() == [str(orphaned_release_dir)]
    assert (
        json.loads((site_dir / "manifest.json").read_text())["version"]
        != NOON.timestamp()
    )
    assert (site_dir / "assets" / "logo.svg").exists()
    assert seeded["lobbying_activities"].inputFiles() == stored_files


def test_failed_publish_preserves_previous_release(spark, published, tmp_path):
    filings_df = published.read("filings")
    activities_df = published.read("activities")
    publication = Publication(spark, str(tmp_path))
    publication.replace({"filings": filings_df})
    failing_df = activities_df.where("assert_true(activity_id < 0, 'lost') IS NULL")
    with pytest.raises(PySparkException, match="lost"):
        publication.replace({"filings": filings_df.limit(1), "activities": failing_df})
    assert publication.read("filings").count() == 5
    assert len(list((tmp_path / "releases").iterdir())) == 1
    with pytest.raises(FileNotFoundError):
        publication.read("activities")


def test_reports_run_on_publication_and_store(spark, published):
    expected = [("ore", None, 1, 1, 1)]
    activities_df = published.read("activities")
    filings_df = published.read("filings")
    assert (
        collect_sorted_rows(
            topics.aggregate_topic_volume(activities_df, filings_df, [ORE])
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            topic_volume(spark, str(Path(published.base).parent / "store"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ({}, "1c 2a 3d 4e 5b"),
        ({"offset": 3}, "4e 5b"),
        ({"offset": 1, "limit": 2}, "2a 3d"),
        ({"offset": 9, "limit": 2}, ""),
        (
            {"wanted": FilingFilter(client="FENVOR LP", client_state="OV"), "limit": 9},
            "1c 2a 3b",
        ),
        ({"wanted": FilingFilter(years=(1999, 2026))}, ""),
    ],
)
def test_filings_are_filtered_and_paginated(published, arguments, expected):
    rows = collect_sorted_rows(
        get_filings_page(published, **arguments), "position", "filing_uuid"
    )
    assert " ".join(f"{position}{uuid}" for position, uuid in rows) == expected


def test_no_first_time_filings_when_coverage_has_gap(seeded):
    assert collect_sorted_rows(
        get_first_time_filings(seeded, Coverage((2013, 2014))), "filing_uuid"
    ) == [("a",)]
    assert get_first_time_filings(seeded, Coverage((2013, 2015))).isEmpty()


@pytest.fixture
def recent(spark):
    documents = [
        document("too late", dt_posted="2024-01-09T11:59:59"),
        document("in overlap", dt_posted="2024-01-09T12:00:00"),
        document("newest", dt_posted="2024-06-02T00:00:00"),
        document("redated", dt_posted="2024-06-01T00:00:00", income="1"),
        document("redated", dt_posted="2024-02-01T00:00:00", income="2"),
    ]
    return feed(spark, documents)


def test_report_on_incomplete_publication_raises_descriptive_error(
    spark, published, tmp_path
):
    datasets = {name: published.read(name) for name in ("filings", "activities")}
    Publication(spark, str(tmp_path)).replace(datasets)
    with pytest.raises(IncompletePublicationError, match="has no topics.*full publish"):
        topic_volume(spark, str(tmp_path))
