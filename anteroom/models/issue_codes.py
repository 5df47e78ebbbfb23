"""Predict an activity's issue code from its text, to impute missing codes and flag suspect ones.

The model is naive Bayes, with each code's word frequencies smoothed by the corpus frequencies.
A word never seen with a code then contributes no evidence for it, so the model is a sparse table
of the observed (word, code) pairs, however many codes there are, and prediction is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    collect_list,
    desc,
    exp,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    upper,
    xxhash64,
    zeroifnull,
)

from anteroom import schemas
from anteroom.functions.text import words
from anteroom.models.features import is_filed_through_year
from anteroom.operators.counting import count_as
from anteroom.operators.joins import lookup
from anteroom.sources.scratch import materialize, materialize_with_metrics
from anteroom.sources.tables import create_literal_table

# Smoothing weight of the corpus word frequencies relative to the per-code frequencies.
BACKGROUND_WEIGHT = 0.1

# Added to each code's total word count, so that rare codes do not get inflated word frequencies.
UNSEEN_VOCAB_SIZE = 1000

# Evidence is summed as integer multiples of this unit, so the result is independent of row order.
_FIXED_POINT_UNIT = 1e-9

# Sentinel appended to every text, so the most frequent code is a candidate even without evidence.
_PRIOR_TOKEN = ""

PREDICTION_SCHEMA = schemas.struct(
    activity_id=schemas.LONG,
    filed_code=schemas.STRING,
    predicted_code=schemas.STRING,
    confidence=schemas.DOUBLE,
)


def predict_issue_codes(
    activities: DataFrame, last_training_year: int, *, training_rows: int = 1_000_000
) -> DataFrame:
    """Train on labeled activities through ``last_training_year`` and predict codes for the rest.

    A training set larger than ``training_rows`` is uniformly downsampled to about that size.
    The result is empty if there is no training data.
    """
    distinct_words = array_distinct(words("description"))
    df = activities.withColumns(
        {"filed_code": upper("general_issue_code"), "words": distinct_words}
    )
    is_training = is_filed_through_year(last_training_year) & isnotnull("filed_code")
    if not (n_labeled := df.where(is_training).count()):
        return create_literal_table(activities.sparkSession, PREDICTION_SCHEMA)
    train_df = df.where(
        is_training & (pmod(xxhash64("activity_id"), n_labeled) < training_rows)
    )
    model = _fit(materialize(train_df.select(col("filed_code").alias("code"), "words")))
    return _predict(
        df.where(~is_training).select("activity_id", "filed_code", "words"), model
    )


def _fit(examples: DataFrame) -> DataFrame:
    """Build a table of each ``word`` and its ``codes``, each with a ``prior`` and ``evidence``."""
    codes, totals = materialize_with_metrics(
        examples.groupBy("code").agg(
            count_as("examples"), F.sum(size("words")).alias("length")
        ),
        examples=F.sum("examples"),
        length=zeroifnull(F.sum("length")),
    )
    codes = codes.withColumn("prior", col("examples") / totals.examples)
    pair_counts = materialize(
        examples.select("code", explode("words").alias("word"))
        .groupBy("code", "word")
        .count()
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("count").alias("overall"))
    joined = lookup(pair_counts, codes, "code", spread_by="word")
    joined = lookup(joined, word_counts, "word", spread_by="code", counted=pair_counts)

    in_code_freq = col("count") / (col("length") + UNSEEN_VOCAB_SIZE)
    background_freq = (
        BACKGROUND_WEIGHT * col("overall") / (totals.length + UNSEEN_VOCAB_SIZE)
    )
    evidence = (
        (log1p(in_code_freq / background_freq) / _FIXED_POINT_UNIT)
        .cast("long")
        .alias("evidence")
    )
    most_frequent_code = codes.orderBy(desc("prior"), desc("code")).limit(1)
    entries = joined.select("word", "code", "prior", evidence).union(
        most_frequent_code.select(lit(_PRIOR_TOKEN), "code", "prior", lit(0))
    )
    code_list = collect_list(struct("code", "prior", "evidence")).alias("codes")
    return materialize(entries.groupBy("word").agg(code_list))


def _predict(df: DataFrame, model: DataFrame) -> DataFrame:
    keys = ["activity_id", "filed_code"]
    word = explode(array_append("words", _PRIOR_TOKEN))
    # Rows fan out after this shuffle, so set the count to stop AQE coalescing small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = df.repartition(num_partitions, "activity_id").select(
        *keys, word.alias("word")
    )
    score = (log("prior") + F.sum("evidence") * _FIXED_POINT_UNIT).alias("score")
    ranked_candidates = sort_array(
        collect_list(struct("score", "code", "prior")), asc=False
    )
    scored = (
        lookup(exploded, model, "word", spread_by="activity_id", how="inner")
        .select(*keys, inline("codes"))
        .groupBy(*keys, "code", "prior")
        .agg(score)
        .groupBy(*keys)
        .agg(ranked_candidates.alias("rivals"))
    )
    best = col("rivals")[0]
    candidates = col("rivals")
    odds = aggregate(
        candidates, lit(0.0), lambda acc, x: acc + exp(x.score - best.score)
    )
    remaining_prior = aggregate(candidates, lit(1.0), lambda acc, x: acc - x.prior)
    confidence = 1 / (odds + greatest(remaining_prior, lit(0.0)) * exp(-best.score))
    return scored.select(
        *keys, best.code.alias("predicted_code"), confidence.alias("confidence")
    )
