"""Explore, search, browse and compare publications without reading or writing the store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from anteroom.functions.search import SearchCriteria, SearchFilter, as_condition
from anteroom.reports import browse, published
from anteroom.reports.browse import FilingFilter
from anteroom.sources.publication import ROW_KEYS, Publication
from anteroom.sources.published_tables import PublishedTables

EXAMPLE_SEARCHES = {
    "levies": SearchCriteria(
        any_of=("import levy", "schedule 4.2"),
        none_of=("qeshara",),
        codes=("xcm", "CUS"),
    ),
    "statutes": SearchCriteria(all_of=("norvalia", "act"), not_codes=("DIP",)),
    "care": SearchCriteria(any_of=("CRÈCHE", "patient's rebate")),
    "spending": SearchCriteria(none_of=("bill",), codes=("SPN",)),
}
QUARTERLY_COMMERCE_REPORTS = FilingFilter(
    years=(2013, 2020), filing_types=("Q1", "Q2", "Q3", "Q4"), issue_code="XCM"
)


def explore_publication(spark: SparkSession, base: str) -> DataFrame:
    """Summarize each topic's lobbying volume, years, clients and activity text."""
    tables = PublishedTables(Publication(spark, base))
    activities = tables.dataset("activities")
    filings = tables.dataset("filings")
    return published.summarize_topics(activities, filings, tables.manifest)


def search_publication(
    spark: SparkSession,
    base: str,
    searches: Mapping[str, SearchFilter] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Return the filings that match each named search, with their matching activities."""
    tables = PublishedTables(Publication(spark, base))
    activities = tables.dataset("activities")
    filings = tables.dataset("filings")
    conditions = {
        name: as_condition(search_filter) for name, search_filter in searches.items()
    }
    return published.find_matching_filings(activities, filings, conditions)


def browse_filings(
    spark: SparkSession,
    base: str,
    filters: FilingFilter | Mapping = QUARTERLY_COMMERCE_REPORTS,
    offset: int = 10,
    limit: int | None = 50,
) -> DataFrame:
    """Return one page of the published filings that match a filter, newest first."""
    filing_filter = (
        filters if isinstance(filters, FilingFilter) else FilingFilter(**filters)
    )
    return browse.get_filings_page(
        Publication(spark, base), filing_filter, offset, limit
    ).select(
        "filing_uuid",
        "position",
        "filing_type",
        "filing_year",
        "dt_posted",
        "income",
        "expenses",
        "registrant_name",
        "client_name",
        "issue_codes",
        "government_entities",
        "is_first_time_org",
    )


def publication_changes(spark: SparkSession, base: str, later_base: str) -> DataFrame:
    """Return the rows added, removed or changed in each dataset between two publications."""
    before, after = (
        PublishedTables(Publication(spark, path)) for path in (base, later_base)
    )
    changes = [
        published.diff_rows(before.dataset(name), after.dataset(name), key).select(
            lit(name).alias("dataset"), "*"
        )
        for name, key in ROW_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, changes)
