"""Join registrants, clients and organizations to filings.

An organization is identified by its name key. It has a separate client id for each firm it hires,
so organization-level queries use the name key. Clients with an empty key have no organization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from anteroom.functions.names import name_key
from anteroom.operators.joins import lookup
from anteroom.sources.scratch import materialize


def organizations(clients: DataFrame, *columns: str) -> DataFrame:
    """Return ``client_id`` and ``name_norm`` for clients that belong to an organization."""
    # A filter would compute the key twice when the table does not store it.
    non_empty_key = explode(array_remove(array("name_norm"), ""))
    return clients.select("client_id", non_empty_key.alias("name_norm"), *columns)


def with_organization(filings: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the organization's ``name_norm``, dropping filings that have no organization."""
    org_clients = organizations(clients)
    return lookup(
        filings, org_clients, "client_id", spread_by="filing_uuid", how="inner"
    )


def filter_filings_by_party(
    filings: DataFrame, parties: DataFrame, join_key: str, name: str
) -> DataFrame:
    """Return filings whose party, joined on ``join_key``, has the same name key as ``name``.

    The matching ids and filings are materialized so later joins get accurate size estimates.
    """
    party_ids = materialize(
        parties.where(col("name_norm") == name_key(lit(name))).select(join_key)
    )
    return materialize(
        lookup(filings, party_ids, join_key, spread_by="filing_uuid", how="left_semi")
    )


def with_parties(
    filings: DataFrame,
    registrants: DataFrame,
    clients: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``registrant_name`` and the client's columns as ``client_*``, null if unmatched."""
    registrant_names = registrants.select(
        "registrant_id", col("name").alias("registrant_name")
    )
    client_renames = {
        name: "client_" + name.removeprefix("client_") for name in clients.columns
    }
    with_registrant = lookup(
        filings,
        registrant_names,
        "registrant_id",
        spread_by="filing_uuid",
        buckets=buckets,
    )
    return lookup(
        with_registrant,
        clients.withColumnsRenamed(client_renames),
        "client_id",
        spread_by="filing_uuid",
        counted=filings,
        buckets=buckets,
    )


def org_first_seen(filings: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each organization's first posting date, with the client id and name on that filing.

    Ties are broken by the smallest client id. Organizations with only undated filings get nulls.
    """
    by_client = filings.groupBy("client_id").agg(F.min("dt_posted").alias("posted"))
    first_filing = when(isnotnull("posted"), struct("posted", "client_id", "name"))
    return (
        by_client.join(organizations(clients, "name"), "client_id")
        .groupBy("name_norm")
        .agg(F.min(first_filing).alias("debut"))
        .select(
            "name_norm",
            to_date("debut.posted").alias("first_date"),
            col("debut.name").alias("display_name"),
            col("debut.client_id").alias("first_client_id"),
        )
    )


def with_first_time_flag(
    filings: DataFrame,
    registrants: DataFrame,
    clients: DataFrame,
    first_seen: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """Apply ``with_parties`` and flag organizations' first-day filings as ``is_first_time_org``."""
    first_dates = first_seen.select("name_norm", "first_date")
    clients_with_first_date = lookup(
        clients, first_dates, "name_norm", spread_by="client_id"
    )
    is_first_day = to_date("dt_posted") == col("client_first_date")
    return with_parties(
        filings, registrants, clients_with_first_date, buckets
    ).withColumn("is_first_time_org", coalesce(is_first_day, lit(False)))
