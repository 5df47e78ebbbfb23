"""Score activities for relevance to a topic, to surface mentions that keyword matching misses."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, size

from anteroom import schemas
from anteroom.functions.text import whole_word_pattern
from anteroom.models.features import (
    NUM_HASH_FEATURES,
    is_filed_through_year,
    with_word_features,
)
from anteroom.operators.tagging import with_topics
from anteroom.sources.dictionary import Topic
from anteroom.sources.scratch import materialize
from anteroom.sources.tables import create_literal_table

SCORE_SCHEMA = schemas.struct(
    activity_id=schemas.LONG, tagged=schemas.BOOLEAN, score=schemas.DOUBLE
)


def score_mentions(
    activities: DataFrame,
    topic: Topic,
    last_training_year: int,
    *,
    num_features: int = NUM_HASH_FEATURES,
    max_iter: int = 20,
) -> DataFrame:
    """Train on topic tags through ``last_training_year`` and score other activities from 0 to 1.

    The topic's keywords are masked, so the model has to learn their context. Untagged activities
    with high scores are worth reviewing. The result is empty unless training has both labels.
    """
    masked_text = regexp_replace("description", whole_word_pattern(topic.keywords), " ")
    features_df = materialize(
        with_word_features(
            with_topics(activities, [topic]), masked_text, num_features
        ).select(
            "activity_id",
            "features",
            size("topics").alias("label"),
            is_filed_through_year(last_training_year).alias("trains"),
        )
    )
    train_df = features_df.where("trains")
    if train_df.select("label").distinct().count() < 2:
        return create_literal_table(activities.sparkSession, SCORE_SCHEMA)
    # Disable standardization so regularization penalizes rare words, which would otherwise overfit.
    classifier = LogisticRegression(
        maxIter=max_iter, regParam=0.001, standardization=False
    )
    model = classifier.fit(train_df)
    # Drop the summary: it holds the session, which is not serializable after observing a metric.
    model._java_obj.setSummary(activities.sparkSession._jvm.scala.Option.empty())
    return model.transform(features_df.where(~col("trains"))).select(
        "activity_id",
        (col("label") > 0).alias("tagged"),
        vector_to_array("probability")[1].alias("score"),
    )
