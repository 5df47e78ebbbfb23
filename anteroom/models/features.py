"""Input selection and feature extraction for the text models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from anteroom.functions.text import words
from anteroom.operators.joins import join_filings

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**15


def get_activities_with_text(activities: DataFrame, filings: DataFrame) -> DataFrame:
    """Return activities that have a description and a stored filing, adding its ``filing_year``."""
    filing_years = filings.select("filing_uuid", "filing_year")
    return join_filings(
        activities.where(isnotnull("description")), filing_years, counted=activities
    )


def is_filed_through_year(last_year: int) -> Column:
    """Return whether the reporting year is known and at most ``last_year``; never null."""
    return isnotnull("filing_year") & (col("filing_year") <= last_year)


def with_word_features(
    df: DataFrame, text_col: Column | str, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Add ``features``, a sparse binary bag-of-words vector hashed to size ``num_features``."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("words", words(text_col))).drop("words")
