"""Browse and filter filings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, explode, isnotnull, lit

from anteroom.functions.names import name_key
from anteroom.operators.counting import count_as
from anteroom.operators.coverage import Coverage
from anteroom.operators.datasets import aggregate_filing_lists, with_filing_lists
from anteroom.operators.joins import lookup, join_filings
from anteroom.operators.ordering import page
from anteroom.operators.parties import (
    filter_filings_by_party,
    org_first_seen,
    with_first_time_flag,
    with_parties,
)
from anteroom.sources.publication import Publication, get_sort_order
from anteroom.sources.scratch import materialize
from anteroom.sources.tables import Tables


@dataclass(frozen=True)
class FilingFilter:
    """Filter criteria for published filings. Fields set to ``None`` are ignored.

    ``years`` is an inclusive range. Parties are matched by name key; other fields match exactly.
    """

    years: tuple[int, int] | None = None
    filing_types: Sequence[str] | None = None
    issue_code: str | None = None
    entity: str | None = None
    registrant: str | None = None
    client: str | None = None
    client_state: str | None = None
    client_country: str | None = None

    def apply(self, filings: DataFrame) -> DataFrame:
        """Return the filings that meet every condition. Nulls in filtered columns never match."""
        conditions = [
            (self.years, lambda years: col("filing_year").between(*years)),
            (self.filing_types, lambda types: col("filing_type").isin(list(types))),
            (self.issue_code, lambda code: array_contains("issue_codes", code)),
            (self.entity, lambda name: array_contains("government_entities", name)),
            (
                self.registrant,
                lambda name: name_key("registrant_name") == name_key(lit(name)),
            ),
            (self.client, lambda name: name_key("client_name") == name_key(lit(name))),
            (self.client_state, lambda state: col("client_state") == state),
            (self.client_country, lambda country: col("client_country") == country),
        ]
        for value, condition in conditions:
            if value is not None:
                filings = filings.where(condition(value))
        return filings


def get_filings_page(
    publication: Publication,
    wanted: FilingFilter = FilingFilter(),
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Return one page of published filings, each with its ``position`` in newest-first order."""
    return page(
        wanted.apply(publication.read("filings")),
        get_sort_order("filings"),
        offset,
        limit,
    )


def find_filings_by_registrant_and_entity(
    tables: Tables, registrant: str, entity: str
) -> DataFrame:
    """Return a firm's filings that name a government entity, with party names and list columns.

    The firm's filings are selected and their activities materialized first, so list columns are
    built only for that subset. When it is small, the large tables are filtered without a shuffle.
    """
    filings = filter_filings_by_party(
        tables["filings"], tables["registrants"], "registrant_id", registrant
    )
    joined = join_filings(tables["lobbying_activities"], filings)
    activities = materialize(
        joined.select("activity_id", "filing_uuid", "general_issue_code")
    )
    filings_with_parties = with_parties(
        filings, tables["registrants"], tables["lobby_clients"]
    )
    filings_with_lists = with_filing_lists(
        filings_with_parties, activities, tables["activity_government_entities"]
    )
    return FilingFilter(entity=entity).apply(filings_with_lists)


def get_first_time_filings(tables: Tables, coverage: Coverage) -> DataFrame:
    """Return each organization's first-day filings, or no rows if the history is unreliable."""
    filings = tables["filings"]
    clients = tables["lobby_clients"]
    first_seen = org_first_seen(filings, clients)
    flagged = with_first_time_flag(filings, tables["registrants"], clients, first_seen)
    return flagged.where(
        col("is_first_time_org") & lit(coverage.first_time_reliable)
    ).select(
        "filing_uuid",
        col("client_name_norm").alias("name_norm"),
        "dt_posted",
        "filing_type",
        "client_name",
        "registrant_name",
    )


def count_facets(tables: Tables) -> DataFrame:
    """Count filings per ``facet_value`` for each filterable ``facet``."""
    filings = tables["filings"]
    filings_with_clients = lookup(
        filings, tables["lobby_clients"], "client_id", spread_by="filing_uuid"
    )
    filing_facets = filings_with_clients.select(
        col("filing_year").cast("string").alias("year"),
        col("filing_type").alias("type"),
        col("state").alias("client_state"),
        col("country").alias("client_country"),
    ).unpivot([], None, "facet", "facet_value")
    activity_facets = (
        aggregate_filing_lists(
            tables["lobbying_activities"], tables["activity_government_entities"]
        )
        .join(filings, "filing_uuid")
        .withColumnsRenamed(
            {"issue_codes": "issue_code", "government_entities": "entity"}
        )
        .unpivot([], ["issue_code", "entity"], "facet", "values")
        .select("facet", explode("values").alias("facet_value"))
    )
    facets = filing_facets.where(isnotnull("facet_value")).unionByName(activity_facets)
    return facets.groupBy("facet", "facet_value").agg(count_as("filings"))
