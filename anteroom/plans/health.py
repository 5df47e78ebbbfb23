"""Health checks for the store and the daily refresh."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.jobs.refresh import newest_posted, overlap_start
from anteroom.plans.inputs import Inputs
from anteroom.reports import health


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for broken references and duplicate rows, since the store enforces no foreign keys."""
    return health.audit(Inputs(spark, data_dir).tables)


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which reporting years are fully loaded and whether first-time flags are reliable."""
    inputs = Inputs(spark, data_dir)
    return health.summarize_year_coverage(inputs["filings"], inputs.coverage)


def refresh_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next refresh would handle each delivered filing."""
    inputs = Inputs(spark, data_dir)
    high_watermark = newest_posted(inputs["filings"])
    since = high_watermark and overlap_start(high_watermark)
    return health.classify_refresh_outcomes(inputs.documents, inputs["filings"], since)


def overlap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving new filings that each candidate refresh overlap would miss."""
    inputs = Inputs(spark, data_dir)
    return health.count_missed_filings_by_overlap(inputs.documents, inputs["filings"])


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the source changes in redelivered filings, and how often."""
    return health.count_redelivery_changes(Inputs(spark, data_dir).documents)
