"""Process pages and the filing feed as streams. Rerun with the same ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, zeroifnull

from anteroom.functions.search import SearchCriteria, SearchFilter, as_condition
from anteroom.operators.pages import get_page_documents
from anteroom.operators.parties import org_first_seen
from anteroom.plans.inputs import Inputs
from anteroom.reports.health import build_filing_inventory
from anteroom.streaming import ingest, monitors


def stream_land_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest documents from valid pages into the landing zone by reporting year, and list them."""
    inputs = Inputs(spark, data_dir, output)
    ingested = ingest.ingest_pages(
        inputs.stream("backfill_pages"), f"{inputs.output}/landing"
    )
    return get_page_documents(ingested).select(
        "fetch_id",
        "position",
        "page_no",
        "filing_uuid",
        "filing_year",
        "dt_posted",
        "income",
        zeroifnull(array_size("lobbying_activities")).cast("long").alias("activities"),
    )


def stream_merge_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the store and return the resulting filing inventory."""
    inputs = Inputs(spark, data_dir, output)
    store = inputs.open_store()
    ingest.merge_feed(inputs.stream("filing_feed"), store)
    return build_filing_inventory(store)


def stream_topic_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain topic counts per reporting year, correcting them when filings are redelivered."""
    inputs = Inputs(spark, data_dir, output)
    feed = inputs.stream("filing_feed")
    return monitors.topic_counts(feed, inputs.topics, f"{inputs.output}/topic_counts")


def stream_org_debuts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect organizations in the feed that have no stored filings."""
    inputs = Inputs(spark, data_dir, output)
    known_orgs = org_first_seen(inputs["filings"], inputs["lobby_clients"])
    return monitors.detect_new_orgs(
        inputs.stream("filing_feed"), known_orgs, f"{inputs.output}/debuts"
    )


def stream_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    wanted: SearchFilter = SearchCriteria(
        any_of=("norvalia", "norvalian", "import levy"), none_of=("qeshara",)
    ),
) -> DataFrame:
    """Emit one alert per filing that matches a saved search, deduplicating redeliveries."""
    inputs = Inputs(spark, data_dir, output)
    feed = inputs.stream("filing_feed")
    location = f"{inputs.output}/alerts"
    return monitors.generate_search_alerts(
        feed, lambda activity: as_condition(wanted, activity), location
    )


def stream_daily_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count deliveries per posting date to reveal deadline spikes, duplicates and outages."""
    inputs = Inputs(spark, data_dir, output)
    return monitors.count_daily_postings(
        inputs.stream("filing_feed"), f"{inputs.output}/postings"
    )
