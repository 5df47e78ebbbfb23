"""Cluster activity text into themes without a dictionary, as candidates for new topics."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    sort_array,
    struct,
)

from anteroom import schemas
from anteroom.functions.text import words
from anteroom.models.features import NUM_HASH_FEATURES, with_word_features
from anteroom.operators.counting import count_as
from anteroom.operators.ordering import top_n
from anteroom.sources.scratch import materialize
from anteroom.sources.tables import create_literal_table

NUM_TOP_TERMS = 8

# A distinctive term must be at least this many times as frequent in its theme as in the others.
MIN_LIFT = 2

_THEME_SCHEMA = schemas.struct(theme_id=schemas.INT, leading_words=schemas.STRING_ARRAY)


def with_themes(
    activities: DataFrame,
    num_themes: int = 24,
    *,
    num_features: int = NUM_HASH_FEATURES,
    max_iter: int = 15,
    seed: int = 7,
) -> DataFrame:
    """Cluster activities with k-means, assigning each a ``theme_id`` and its ``leading_words``.

    No words are filtered out, so both columns are null only for activities with no words at all.
    """
    id_cols = ["activity_id", "filing_uuid", "filing_year"]
    distinct_words = array_distinct(words("description")).alias("words")
    hashed = with_word_features(activities, "description", num_features)
    df = materialize(hashed.select(*id_cols, distinct_words, "features"))
    with_words = df.where(F.size("words") > 0)
    without_words = df.where(F.size("words") == 0)
    if with_words.isEmpty():
        labeled = create_literal_table(activities.sparkSession, _THEME_SCHEMA)
    else:
        vectors = _apply_term_weights(with_words)
        kmeans = KMeans(
            k=num_themes, seed=seed, maxIter=max_iter, distanceMeasure="cosine"
        )
        model = (
            kmeans.setFeaturesCol("weighted").setPredictionCol("theme_id").fit(vectors)
        )
        clustered = materialize(
            model.transform(vectors).select(*id_cols, "theme_id", "words")
        )
        labeled = clustered.drop("words").join(
            broadcast(_get_top_terms(clustered)), "theme_id"
        )
    return without_words.select(*id_cols).unionByName(labeled, allowMissingColumns=True)


def aggregate_yearly_volume(clustered: DataFrame) -> DataFrame:
    """Count activities and distinct filings per theme and reporting year."""
    return clustered.groupBy("theme_id", "leading_words", "filing_year").agg(
        count_as("activities"), count_distinct("filing_uuid").alias("filings")
    )


def _apply_term_weights(df: DataFrame) -> DataFrame:
    """Downweight very common and very rare terms, keeping all weights above zero."""
    idf_model = IDF(inputCol="features").fit(df)
    doc_freq = np.array(idf_model.docFreq)
    shrinkage = doc_freq / (doc_freq + np.sqrt(idf_model.numDocs) / 2)
    weights = idf_model.idf.toArray() ** 2 * shrinkage + 1e-3
    return ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="weighted"
    ).transform(df)


def _get_top_terms(clustered: DataFrame) -> DataFrame:
    """Return each theme's most distinctive terms, or its top-ranked term if none qualifies."""
    theme_sizes = materialize(clustered.groupBy("theme_id").agg(count_as("size")))
    total = theme_sizes.agg(F.sum("size")).first()[0]
    term_count, size = col("count"), col("size")
    counts = (
        clustered.select("theme_id", explode("words").alias("word"))
        .groupBy("theme_id", "word")
        .count()
        .withColumn("anywhere", F.sum(term_count).over(Window.partitionBy("word")))
        .join(broadcast(theme_sizes), "theme_id")
    )
    has_min_lift = term_count / size * (total - size) >= MIN_LIFT * (
        col("anywhere") - term_count
    )
    counts = counts.withColumn("telling", has_min_lift & col("word").rlike(r"\p{L}"))
    order = [desc("telling"), desc(term_count / col("anywhere") * term_count), "word"]
    top_terms = top_n(counts, NUM_TOP_TERMS, order, ["theme_id"]).where(
        "telling OR rank = 1"
    )
    ranked_terms = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_terms.groupBy("theme_id").agg(ranked_terms.alias("leading_words"))
