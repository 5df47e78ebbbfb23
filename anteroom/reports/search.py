"""Ad-hoc searches over activities. A search is a predicate built from ``term`` and ``code``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from anteroom.functions.text import matching_labels
from anteroom.operators.coverage import Coverage, build_year_spine
from anteroom.operators.joins import join_filings
from anteroom.operators.tagging import one_per_label
from anteroom.reports import mentions


def run_searches(
    activities: DataFrame,
    filings: DataFrame,
    searches: Mapping[object, Column],
    label_col: str,
    label_type: str = "string",
) -> DataFrame:
    """Run labelled searches in one scan and join the matching activities to their filings.

    Return one row per search and activity, with the label in ``label_col`` as ``label_type``.
    """
    matches = one_per_label(
        activities, matching_labels(searches, label_type), label_col
    )
    return join_filings(matches, filings, counted=activities)


def trend(
    activities: DataFrame, filings: DataFrame, predicate: Column, coverage: Coverage
) -> DataFrame:
    """Return the search's volume by reporting year, null for years that are not fully loaded."""
    search_mentions = mentions.get_search_mentions(
        activities.where(predicate), filings.where(coverage.is_done())
    )
    return mentions.trend(
        search_mentions, build_year_spine(filings, coverage), ["filing_year"]
    ).drop("covered")


def get_top_clients(
    activities: DataFrame, org_filings: DataFrame, predicate: Column, limit: int = 20
) -> DataFrame:
    """Return the organizations with the most filings that match the search."""
    search_mentions = mentions.get_search_mentions(
        activities.where(predicate), org_filings
    )
    return mentions.rank_organizations(search_mentions, limit)
