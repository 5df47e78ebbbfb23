"""Search activities and filter filings. The default searches are examples to be replaced.

A search is a single term, a mapping of ``functions.search.SearchCriteria`` fields, or a condition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from anteroom.functions.search import (
    SearchCriteria,
    SearchFilter,
    as_condition,
    code,
    term,
)
from anteroom.plans.inputs import Inputs
from anteroom.reports import browse, mentions, search

EXAMPLE_SEARCHES = (
    SearchCriteria(all_of=("norvalia",), none_of=("qeshara",), codes=("XCM",)),
    SearchCriteria(any_of=("import levy", "surcharge"), not_codes=("CUS",)),
    SearchCriteria(none_of=("bill",), codes=("SPN",)),
    SearchCriteria(all_of=("review",), any_of=("grid", "ore", "tidal power")),
)


def search_text(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("ev", "import levy", "schedule 4.2", "crèche"),
) -> DataFrame:
    """Return the activities that match each term as a whole word or exact phrase."""
    inputs = Inputs(spark, data_dir)
    searches = {search_term: term(search_term) for search_term in terms}
    matches = search.run_searches(
        inputs["lobbying_activities"], inputs["filings"], searches, "term"
    )
    return matches.select(
        "term", "activity_id", "filing_uuid", "dt_posted", "description"
    )


def search_code(
    spark: SparkSession, data_dir: str, issue_code: str = "xcm"
) -> DataFrame:
    """Return the activities that match an issue code (case-insensitive), with party names."""
    matches = Inputs(spark, data_dir).find(code(issue_code))
    return matches.select(
        "activity_id",
        "filing_uuid",
        "dt_posted",
        "general_issue_code",
        "description",
        "client_name",
        "registrant_name",
    )


def search_boolean(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[SearchFilter] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Return the activities that match each search. Searches are numbered from 1."""
    inputs = Inputs(spark, data_dir)
    conditions = dict(enumerate(map(as_condition, searches), start=1))
    activities = inputs["lobbying_activities"]
    filings = inputs["filings"]
    matches = search.run_searches(activities, filings, conditions, "search_no", "int")
    return matches.select(
        "search_no", "activity_id", "filing_uuid", "general_issue_code"
    )


def search_trend(
    spark: SparkSession,
    data_dir: str,
    wanted: SearchFilter = SearchCriteria(
        any_of=("norvalia", "norvalian"), none_of=("tavesk accord",)
    ),
) -> DataFrame:
    """Compute the trend by reporting year for a search, treating it as an ad hoc topic."""
    inputs = Inputs(spark, data_dir)
    activities = inputs["lobbying_activities"]
    filings = inputs["filings"]
    return search.trend(activities, filings, as_condition(wanted), inputs.coverage)


def search_top_clients(
    spark: SparkSession,
    data_dir: str,
    wanted: SearchFilter = SearchCriteria(
        any_of=("qeshara", "qesharan"), not_codes=("ARM",)
    ),
    limit: int = 20,
) -> DataFrame:
    """Return the top organizations by number of filings that match a search."""
    inputs = Inputs(spark, data_dir)
    activities = inputs["lobbying_activities"]
    return search.get_top_clients(
        activities, inputs.org_filings, as_condition(wanted), limit
    )


def search_drilldown(
    spark: SparkSession,
    data_dir: str,
    wanted: SearchFilter = SearchCriteria(any_of=("norvalia", "qeshara")),
    client: str | None = "Veltrasko Harbor Mills, Inc.",
) -> DataFrame:
    """Return the verbatim text matching a search, newest first, optionally for one organization."""
    return mentions.build_drilldown(
        Inputs(spark, data_dir).find(as_condition(wanted), client)
    )


def first_time_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's first filings, or no rows if the loaded history is unreliable."""
    inputs = Inputs(spark, data_dir)
    return browse.get_first_time_filings(inputs.tables, inputs.coverage)


def filter_filings(
    spark: SparkSession,
    data_dir: str,
    registrant: str = "Brelkorva Public Affairs",
    entity: str = "Upper Assembly",
) -> DataFrame:
    """Return all of a firm's filings that list the given government entity."""
    return browse.find_filings_by_registrant_and_entity(
        Inputs(spark, data_dir).tables, registrant, entity
    ).select(
        "filing_uuid",
        "filing_year",
        "dt_posted",
        "income",
        "expenses",
        "client_name",
        "issue_codes",
        "government_entities",
    )


def browse_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per facet value to populate the filter menus."""
    return browse.count_facets(Inputs(spark, data_dir).tables)
