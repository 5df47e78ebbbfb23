"""Connected components and PageRank as iterative joins, with salting for high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from anteroom.operators.joins import Salting, lookup
from anteroom.sources.scratch import materialize
from anteroom.sources.sizes import fits_broadcast

# Iterations between score checkpoints. Bounds plan size and recomputation after executor loss.
CHECKPOINT_INTERVAL = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edges ``a``, ``b``.

    The smallest node has no row of its own. Uses the alternating large-star and small-star
    algorithm of Kiveris et al. (2014): a chain of n nodes takes about log n iterations,
    and the number of edges never grows.
    """
    directed_edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = _deduplicate_edges(directed_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("other", "component")


def pagerank(
    input_edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` and degree (``neighbours``). Scores sum to 1.

    ``input_edges`` lists each undirected edge ``a``, ``b`` once, with a positive ``weight``.
    """
    edges = materialize(
        _symmetrize_edges(input_edges, "a", "b").select("node", "other", "weight")
    )
    nodes = materialize(
        edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    salting = None if fits_broadcast(edges) else Salting.measure(edges, "node")

    # Edges are symmetric, so a node's incoming edges also give its degree and total weight.
    contribution_sum = F.sum(col("score") * col("weight") / col("total"))
    agg_exprs = [
        count("*").alias("neighbours"),
        F.sum("weight").alias("total"),
        ((1 - damping) * uniform_score + damping * contribution_sum).alias("score"),
    ]
    scores = nodes.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        if salting:
            messages = salting.join(edges, scores, spread_by="other", how="inner")
        else:
            messages = scores.join(broadcast(edges), "node")
        scores = messages.groupBy(col("other").alias("node")).agg(*agg_exprs)
    return scores.drop("total")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    joined = lookup(
        edges,
        min_neighbours.withColumnRenamed("node", "other"),
        "other",
        spread_by="node",
    )
    return _deduplicate_edges(
        joined.select("node", coalesce("smallest", "other").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    joined = lookup(edges, min_neighbours, "node", spread_by="other")
    return _deduplicate_edges(
        joined.select(source_node.alias("node"), col("smallest").alias("other"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges, "node", "other")
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return degrees.where(
        (col("degree") > 1) & (col("smallest") < col("node"))
    ).isEmpty()


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where(col("node") != col("other")).distinct())


def _symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Emit each edge in both directions, as ``node`` and ``other``."""
    directions = [
        struct(col(x).alias("node"), col(y).alias("other"))
        for x, y in [(src, dst), (dst, src)]
    ]
    return edges.select(
        inline(array(*directions)), *(c for c in edges.columns if c not in (src, dst))
    )
