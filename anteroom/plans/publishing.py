"""Publish and refresh datasets. Results are read back from the written output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from anteroom import schemas
from anteroom.jobs.backfill import run_backfill
from anteroom.jobs.publish import rebuild_tags, publish
from anteroom.jobs.refresh import preview, refresh
from anteroom.operators import datasets, parties
from anteroom.plans.inputs import Inputs
from anteroom.sources.publication import Publication


def tag_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the store's tags: one row per activity and topic."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    store.commit(rebuild_tags(store, inputs.topics))
    return store["activity_topics"]


def org_first_seen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each organization's first-seen record."""
    inputs = Inputs(spark, data_dir, output)
    first_seen = parties.org_first_seen(inputs["filings"], inputs["lobby_clients"])
    return _publish_and_read(inputs.publication, "org_first_seen", first_seen)


def publish_filings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one denormalized row per filing."""
    inputs = Inputs(spark, data_dir, output)
    first_seen = parties.org_first_seen(inputs["filings"], inputs["lobby_clients"])
    wide_filings = datasets.build_wide_filings(
        inputs.tables, datasets.enrich_filings(inputs.tables, first_seen)
    )
    return _publish_and_read(inputs.publication, "filings", wide_filings)


def publish_activities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one denormalized, searchable row per activity."""
    inputs = Inputs(spark, data_dir, output)
    filings_with_parties = parties.with_parties(
        inputs["filings"], inputs["registrants"], inputs["lobby_clients"]
    )
    wide_activities = datasets.build_wide_activities(
        inputs.tagged, filings_with_parties, counted=inputs["lobbying_activities"]
    )
    return _publish_and_read(inputs.publication, "activities", wide_activities)


def publish_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = datetime(2026, 8, 15, 12, tzinfo=UTC),
) -> DataFrame:
    """Publish all three datasets as of ``now``, and return the manifest as one flattened row."""
    inputs = Inputs(spark, data_dir, output)
    publication = publish(
        inputs.open_store(), inputs.topics, inputs.publication.base, now
    )
    date_fields = schemas.MANIFEST["date_range"].dataType.names
    return publication.read_manifest().select(
        "version",
        "built_at",
        array(*(f"files.{name}" for name in schemas.DATASETS)).alias("files"),
        *(col(f"row_counts.{name}").alias(f"{name}_rows") for name in schemas.DATASETS),
        *(
            col(f"date_range.{name}").cast("timestamp_ntz").alias(name)
            for name in date_fields
        ),
        "years_covered",
        "first_time_reliable",
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scheduled refresh and return the published filings."""
    inputs = Inputs(spark, data_dir, output)
    refresh(inputs.open_store(), inputs.feed, inputs.topics, inputs.publication.base)
    return inputs.publication.read("filings")


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp the next refresh would read from and how much data it would load."""
    inputs = Inputs(spark, data_dir)
    return preview(inputs.tables, inputs["filing_feed"])


def rebuild_from_scratch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_year: int = 2020,
) -> DataFrame:
    """Backfill an empty store from the fetched pages, publish it, and return its activities."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store(seeded=False)
    run_backfill(store, inputs["backfill_pages"], start_year=start_year)
    return publish(store, inputs.topics, inputs.publication.base).read("activities")


def _publish_and_read(
    publication: Publication, dataset: str, df: DataFrame
) -> DataFrame:
    publication.replace({dataset: df})
    return publication.read(dataset)
