"""Entity resolution reports on id and name conflicts. ``documents`` are valid filing documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from anteroom.functions.ids import loose_id
from anteroom.functions.names import name_key, plain_name, strip_legal_suffixes
from anteroom.operators.counting import count_as, with_counts
from anteroom.operators.extraction import extract_clients, with_party_ids
from anteroom.operators.graph import connected_components
from anteroom.operators.joins import lookup
from anteroom.operators.similarity import find_similar_pairs
from anteroom.sources.scratch import materialize


def normalize_party_names(clients: DataFrame, registrants: DataFrame) -> DataFrame:
    """Return each party's raw name, normalized name, and name key without legal suffixes."""
    roles = [
        ("client", clients, "client_id"),
        ("registrant", registrants, "registrant_id"),
    ]
    client_names, registrant_names = (
        parties.select(lit(role).alias("role"), col(id_col).alias("id"), "name")
        for role, parties, id_col in roles
    )
    party_names = client_names.unionByName(registrant_names).withColumn(
        "name_plain", plain_name("name")
    )
    return party_names.withColumn("name_norm", strip_legal_suffixes("name_plain"))


def namesakes(lobbyists: DataFrame) -> DataFrame:
    """Count the other lobbyists who share each lobbyist's name key. Empty keys never match."""
    duplicate_keys = (
        lobbyists.groupBy("name_norm")
        .agg((count_if(col("name_norm") != "") - 1).alias("namesakes"))
        .where(col("namesakes") > 0)
    )
    joined = lookup(lobbyists, duplicate_keys, "name_norm", spread_by="lobbyist_id")
    return joined.select(
        "lobbyist_id", "name_norm", zeroifnull("namesakes").alias("namesakes")
    )


def resolve_delivery_ids(feed: DataFrame) -> DataFrame:
    """Resolve each delivery's party ids and label the client id as given, surrogate or none."""
    id_source = (
        when(isnotnull(loose_id("client.id")), "given")
        .when(isnotnull("client_id"), "surrogate")
        .otherwise("none")
    )
    return with_party_ids(feed).select(
        "delivery_id", "client_id", id_source.alias("id_source"), "house_registrant_id"
    )


def match_surrogate_ids(
    clients: DataFrame, filings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the real ids sharing each stored surrogate id's name key and resolve unique matches."""
    is_surrogate = col("client_id") < 0
    candidates = (
        _get_historical_name_keys(clients, documents)
        .where((col("client_id") > 0) & (col("name_norm") != ""))
        .groupBy("name_norm")
        .agg(count_as("candidates"), F.min("client_id").alias("smallest"))
    )
    filing_counts = (
        filings.where(is_surrogate).groupBy("client_id").agg(count_as("filings"))
    )
    surrogates = lookup(
        clients.where(is_surrogate), candidates, "name_norm", spread_by="client_id"
    )
    return with_counts(surrogates, filing_counts, ["client_id"]).select(
        "client_id",
        "name_norm",
        "filings",
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("smallest")).alias("real_client_id"),
    )


def cluster_clients(clients: DataFrame, documents: DataFrame) -> DataFrame:
    """Cluster client ids that are transitively linked by shared current or historical name keys.

    Each key is represented by its smallest client id, its anchor. Only clients with multiple keys
    create edges between anchors, so the graph size is proportional to the number of renames.
    """
    name_history = materialize(_get_historical_name_keys(clients, documents))
    by_name_key = name_history.where(col("name_norm") != "").groupBy("name_norm")
    anchors = by_name_key.agg(F.min("client_id").alias("anchor"))
    client_anchors = lookup(name_history, anchors, "name_norm", spread_by="client_id")
    client_nodes = materialize(
        client_anchors.groupBy("client_id").agg(
            coalesce(F.min("anchor"), "client_id").alias("node"),
            count_if(col("anchor") == col("client_id")).alias("anchored_keys"),
            (F.min("anchor") < F.max("anchor")).alias("renamed"),
        )
    )
    renamed = client_nodes.where("renamed")
    edges = lookup(
        client_anchors,
        renamed,
        "client_id",
        spread_by="anchor",
        how="inner",
        counted=name_history,
    )
    components = connected_components(edges.select("anchor", "node").toDF("a", "b"))
    assignments = lookup(
        client_nodes, components, "node", spread_by="client_id"
    ).withColumn("cluster_id", coalesce("component", "node"))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        count_as("cluster_size"), F.sum("anchored_keys").alias("name_keys")
    )
    client_clusters = lookup(
        assignments, cluster_sizes, "cluster_id", spread_by="client_id"
    )
    return client_clusters.select(
        "client_id", "cluster_id", "cluster_size", "name_keys"
    )


def find_renamed_first_appearances(
    first_seen: DataFrame, client_clusters: DataFrame
) -> DataFrame:
    """Find first appearances whose cluster filed on an earlier date under another name key."""
    appearances = first_seen.join(
        client_clusters, col("first_client_id") == col("client_id")
    )
    candidates = materialize(
        appearances.where(col("name_keys") > 1).select(
            "cluster_id", "name_norm", "first_date"
        )
    )
    sort_key = struct("first_date", "name_norm")
    earliest = candidates.groupBy("cluster_id").agg(F.min(sort_key).alias("earliest"))
    return (
        lookup(candidates, earliest, "cluster_id", spread_by="name_norm")
        .where(col("first_date") > col("earliest.first_date"))
        .select(
            "name_norm",
            "first_date",
            col("earliest.name_norm").alias("earlier_name_norm"),
            col("earliest.first_date").alias("earlier_date"),
        )
    )


def find_similar_names(clients: DataFrame, min_length: int = 8) -> DataFrame:
    """Find pairs of name keys within an edit distance of two, with each key's client id count."""
    client_counts = clients.groupBy(col("name_norm").alias("text")).agg(
        count_as("clients")
    )
    name_keys = materialize(client_counts).where(length("text") >= min_length)
    pairs = find_similar_pairs(name_keys).withColumnsRenamed(
        {"a": "name_a", "b": "name_b"}
    )
    for side in "ab":
        pairs = pairs.join(
            name_keys.toDF(f"name_{side}", f"clients_{side}"), f"name_{side}"
        )
    return pairs.select("name_a", "name_b", "distance", "clients_a", "clients_b")


def _get_historical_name_keys(clients: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct (client id, name key) pairs across stored and delivered clients."""
    delivered_names = extract_clients(documents).select("client_id", "name").distinct()
    delivered_keys = delivered_names.select(
        "client_id", name_key("name").alias("name_norm")
    )
    return (
        clients.select("client_id", "name_norm").unionByName(delivered_keys).distinct()
    )
