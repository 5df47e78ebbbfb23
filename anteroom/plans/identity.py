"""Entity resolution queries: name keys, ids, and cases where they split or conflate parties."""

from pyspark.sql import DataFrame, SparkSession

from anteroom.operators.parties import org_first_seen
from anteroom.plans.inputs import Inputs
from anteroom.reports import identity


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name key of every client and registrant."""
    inputs = Inputs(spark, data_dir)
    return identity.normalize_party_names(
        inputs["lobby_clients"], inputs["registrants"]
    )


def person_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lobbyist's name key and the number of other lobbyists who share it."""
    return identity.namesakes(Inputs(spark, data_dir)["lobbyists"])


def resolve_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the raw id fields of every delivery to numeric ids."""
    return identity.resolve_delivery_ids(Inputs(spark, data_dir)["filing_feed"])


def match_surrogate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the real client ids that could replace each stored surrogate id."""
    inputs = Inputs(spark, data_dir)
    return identity.match_surrogate_ids(
        inputs["lobby_clients"], inputs["filings"], inputs.documents
    )


def org_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster client ids into organizations across renames."""
    inputs = Inputs(spark, data_dir)
    return identity.cluster_clients(inputs["lobby_clients"], inputs.documents)


def renamed_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organizations that appear new but are linked by a rename to an earlier filer."""
    inputs = Inputs(spark, data_dir)
    clients = inputs["lobby_clients"]
    first_seen = org_first_seen(inputs["filings"], clients)
    return identity.find_renamed_first_appearances(
        first_seen, identity.cluster_clients(clients, inputs.documents)
    )


def similar_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name keys that differ only by a typo and so cause false first appearances."""
    return identity.find_similar_names(Inputs(spark, data_dir)["lobby_clients"])
