"""Validate raw pages and deliveries, and flatten them into rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from anteroom.jobs.load import quarantine_changes
from anteroom.operators import backfill, extraction, pages, validation
from anteroom.operators.change import Change
from anteroom.plans.inputs import Inputs
from anteroom.sources.scratch import materialize
from anteroom.sources.tables import with_name_key


def validate_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid deliveries and return the errors and typed values of every delivery."""
    inputs = Inputs(spark, data_dir, output)
    feed = inputs["filing_feed"]
    store = inputs.open_store()
    store.commit(quarantine_changes(store, feed))
    return validation.with_typed_header(validation.with_validation_errors(feed)).select(
        "delivery_id",
        (size("faults") == 0).alias("sound"),
        "faults",
        "dt_posted",
        "termination_date",
        "income",
        "expenses",
    )


def validate_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid pages and return the validation status of every fetched page."""
    inputs = Inputs(spark, data_dir, output)
    columns = [
        "fetch_id",
        "filing_year",
        "page_no",
        "status",
        "documents",
        "faulty_documents",
    ]
    is_invalid = col("status") != pages.STATUS_VALID
    checked_pages = pages.check_pages(inputs["backfill_pages"])
    results = materialize(
        checked_pages.select(*columns, when(is_invalid, col("body")).alias("body"))
    )
    rejected = results.where(is_invalid).withColumnRenamed("status", "reason")
    inputs.open_store().commit(
        {"quarantined_fetches": Change.upsert(rejected, "fetch_id")}
    )
    return results.select(*columns)


def plan_backfill(
    spark: SparkSession, data_dir: str, start_year: int = 2012, end_year: int = 2021
) -> DataFrame:
    """Return the action that a backfill of these years would take for each fetched page."""
    inputs = Inputs(spark, data_dir)
    years = backfill.resolve_year_range(start_year=start_year, end_year=end_year)
    return backfill.plan_fetches(inputs["backfill_pages"], inputs.coverage, years)


def scan_since(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the headers of the deliveries that an incremental load from ``since`` would ingest."""
    deliveries = validation.get_valid_deliveries(
        Inputs(spark, data_dir)["filing_feed"], since
    )
    return extraction.extract_filings(deliveries, "delivery_id")


def extract_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed header from each valid delivery."""
    return extraction.extract_filings(Inputs(spark, data_dir).documents, "delivery_id")


def extract_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registrant record from each valid delivery."""
    registrants = extraction.extract_registrants(
        Inputs(spark, data_dir).documents, "delivery_id"
    )
    return with_name_key("registrants", registrants)


def extract_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client record from each valid delivery."""
    clients = extraction.extract_clients(
        Inputs(spark, data_dir).documents, "delivery_id"
    )
    return with_name_key("lobby_clients", clients)


def extract_lobbyists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record per mention of a lobbyist with an id in each valid delivery."""
    lobbyists = extraction.extract_lobbyists(
        Inputs(spark, data_dir).documents, "delivery_id"
    )
    return with_name_key("lobbyists", lobbyists)


def extract_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the activities from each valid delivery, with ids that are stable across loads."""
    return extraction.extract_activities(
        Inputs(spark, data_dir).documents, "delivery_id"
    )


def extract_activity_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the government entities listed on each delivered activity."""
    return extraction.extract_activity_entities(
        Inputs(spark, data_dir).documents, "delivery_id"
    )


def extract_activity_lobbyists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lobbyists listed with an id on each delivered activity."""
    return extraction.extract_activity_lobbyists(
        Inputs(spark, data_dir).documents, "delivery_id"
    )
