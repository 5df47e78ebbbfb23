"""Queries on organizations, firms and lobbyists."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.plans.inputs import Inputs
from anteroom.reports import engagements, lobbyists, organizations


def org_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per organization across all its client IDs and firms."""
    inputs = Inputs(spark, data_dir)
    return organizations.profiles(inputs.org_filings, inputs.tagged)


def org_debut_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort size and retention for organizations grouped by first-seen year."""
    return organizations.compute_cohort_retention(Inputs(spark, data_dir).org_filings)


def lobbying_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each firm and organization in the firm-client graph."""
    return organizations.compute_network_rank(Inputs(spark, data_dir).org_filings)


def effective_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective report for each engagement and period after all amendments."""
    return engagements.get_effective_reports(Inputs(spark, data_dir)["filings"])


def registrant_rankings(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top firms by reported income per year, counting amended reports once."""
    inputs = Inputs(spark, data_dir)
    return engagements.rank_registrants(inputs["filings"], inputs["registrants"], limit)


def engagement_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive quarters in which a firm filed for a client."""
    return engagements.find_engagement_spells(Inputs(spark, data_dir)["filings"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of income and expenses per year."""
    return engagements.estimate_amount_quantiles(Inputs(spark, data_dir)["filings"])


def lobbyist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per lobbyist."""
    return lobbyists.build_profiles(Inputs(spark, data_dir).tables)


def lobbyist_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lobbyists whose primary firm changes from one active year to the next."""
    return lobbyists.find_firm_changes(Inputs(spark, data_dir).tables)
