"""Firm-client engagement analysis: effective reports, rankings, spells and amount quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    row_number,
    struct,
)

from anteroom.functions.text import any_of
from anteroom.functions.values import sum_amounts
from anteroom.operators.counting import count_as
from anteroom.operators.ordering import top_n
from anteroom.schemas import QUARTERS

ENGAGEMENT_KEYS = ["registrant_id", "client_id"]
PERIOD_KEYS = [*ENGAGEMENT_KEYS, "filing_year", "filing_period"]

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def get_effective_reports(filings: DataFrame) -> DataFrame:
    """Return the latest posted report per engagement and period, plus the original's amounts.

    Amendments and duplicate submissions are stored alongside the originals with their own UUIDs.
    """
    version = struct("dt_posted", "filing_uuid", "income", "expenses")
    return (
        filings.where(col("filing_type").startswith("Q"))
        .dropna(subset=PERIOD_KEYS)
        .groupBy(*PERIOD_KEYS)
        .agg(
            count_as("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .select(
            *PERIOD_KEYS,
            "versions",
            "last.filing_uuid",
            "last.dt_posted",
            "last.income",
            "last.expenses",
            col("first.income").alias("original_income"),
            col("first.expenses").alias("original_expenses"),
        )
    )


def drop_superseded_reports(filings: DataFrame) -> DataFrame:
    """Return effective reports, plus those whose null party or period prevents deduplication."""
    columns = ["filing_uuid", "filing_year", "income", "expenses"]
    is_null_key_report = col("filing_type").startswith("Q") & any_of(
        map(isnull, PERIOD_KEYS)
    )
    return get_effective_reports(filings)[columns].unionByName(
        filings.where(is_null_key_report)[columns]
    )


def rank_registrants(
    filings: DataFrame, registrants: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top firms per year by total income on their effective reports."""
    totals = (
        get_effective_reports(filings)
        .groupBy("filing_year", "registrant_id")
        .agg(
            sum_amounts("income"),
            count_as("reports"),
            count_distinct("client_id").alias("clients"),
        )
        .where(isnotnull("income"))
        .withColumn("income", F.round("income", 2))
    )
    ranked = top_n(totals, limit, [desc("income"), "registrant_id"], ["filing_year"])
    return ranked.join(registrants, "registrant_id", "left").select(
        "filing_year",
        "rank",
        "registrant_id",
        col("name").alias("registrant_name"),
        "income",
        "reports",
        "clients",
    )


def find_engagement_spells(filings: DataFrame) -> DataFrame:
    """Find runs of consecutive quarters in which a firm filed for a client.

    Filings are aggregated first, so each window partition has at most one row per calendar quarter.
    """
    quarter = array_position(lit(list(QUARTERS)), col("filing_period")).cast("int")
    quarters = (
        filings.dropna(subset=[*ENGAGEMENT_KEYS, "filing_year"])
        .where(col("filing_period").isin(*QUARTERS))
        .groupBy(*ENGAGEMENT_KEYS, "filing_year", quarter.alias("quarter"))
        .agg(
            count_as("filings"),
            bool_or(isnotnull("termination_date")).alias("terminated"),
        )
        .withColumn("serial", col("filing_year").cast("long") * 4 + col("quarter"))
    )
    # Gaps and islands: the quarter index minus the row number is constant within a run.
    run_id = col("serial") - row_number().over(
        Window.partitionBy(*ENGAGEMENT_KEYS).orderBy("serial")
    )
    return (
        quarters.withColumn("run", run_id)
        .groupBy(*ENGAGEMENT_KEYS, "run")
        .agg(
            F.min("filing_year").alias("start_year"),
            min_by("quarter", "serial").alias("start_quarter"),
            count("*").cast("int").alias("quarters"),
            F.sum("filings").alias("filings"),
            bool_or("terminated").alias("terminated"),
        )
        .drop("run")
    )


def estimate_amount_quantiles(filings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of income and expenses per year."""
    estimates = percentile_approx("amount", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filings.unpivot("filing_year", ["income", "expenses"], "measure", "amount")
        .where(isnotnull("amount"))
        .groupBy("filing_year", "measure")
        .agg(
            count_as("amounts"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
