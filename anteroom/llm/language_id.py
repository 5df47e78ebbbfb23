"""Identify the language of each document with a byte-level convolutional network.

The network is trained on a bounded sample of the labelled documents, drawn in a single aggregation.
Inference covers each document's full text in batches of overlapping windows and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from anteroom.llm import arrays
from anteroom.llm.arrays import Texts
from anteroom.llm.byte_network import ByteNetwork, TrainingSchedule, NetworkConfig
from anteroom.llm.tasks import Columns, with_computed

UNDETERMINED = "und"

# Small enough for a batch's activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32
_MAX_SCORES_PER_BATCH = 2**20

# Bytes that can be part of a letter. The last entry is for padding.
_IS_LETTER_BYTE = np.array(
    [byte >= 0x80 or chr(byte).isalpha() for byte in range(256)] + [False]
)


@dataclass(frozen=True)
class SamplingConfig:
    """Training sample limits: ``per_language`` documents per language and ``total`` overall.

    Each document contributes up to ``excerpt_bytes`` bytes, starting at a pseudorandom offset.
    """

    per_language: int = 2048
    total: int = 2**16
    excerpt_bytes: int = 512


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language of each class. ``network`` is None if there are no languages."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None


def train_language_model(
    labelled: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    network_config: NetworkConfig = NetworkConfig(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are dropped, and duplicate rows count once. The model
    does not depend on row order or partitioning. Empty input returns an empty model.
    """
    rows = _sample_excerpts(labelled, sampling).collect()
    if not rows:
        return LanguageModel()
    class_ids = {
        lang: class_id
        for class_id, lang in enumerate(sorted({row.lang for row in rows}))
    }
    texts = Texts.of(pa.array([row.excerpt for row in rows], pa.binary()))
    network = ByteNetwork(network_config, len(class_ids), schedule.seed)
    network.fit(
        arrays.lower_ascii(texts),
        np.array([class_ids[row.lang] for row in rows]),
        schedule,
    )
    return LanguageModel(tuple(class_ids), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of each ``text``, and its ``score``.

    The score, from 0 to 1, is the mean probability over all windows of the text, weighted by their
    letter counts. A text split evenly between two languages therefore scores about 0.5.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    is empty. Ties go to the language that sorts first. Long text is not truncated. Rows are
    classified independently, so ids and duplicate rows have no effect. Empty input returns no rows.
    Other columns are preserved unless an added column has the same name.
    """
    text_bytes = when(_has_letter(), col("text").cast("binary"))
    return with_computed(
        docs, partial(_predict, model), "lang_pred string, score double", text_bytes
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Sample one excerpt per language and hash bucket, so duplicates cannot skew the sample."""
    valid_docs = labelled.where(isnotnull("lang") & _has_letter())
    hashed = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    n_starts = greatest(octet_length("text") - sampling.excerpt_bytes + 1, lit(1))
    start = (pmod(xxhash64("draw"), n_starts) + 1).cast("int")
    excerpt = col("text").cast("binary").substr(start, lit(sampling.excerpt_bytes))
    buckets = (
        hashed.select("lang", "draw", excerpt.alias("excerpt"))
        .groupBy("lang", pmod("draw", sampling.per_language).alias("slot"))
        .agg(min_by("excerpt", "draw").alias("excerpt"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("slot"))
    return (
        buckets.withColumn("turn", rank).orderBy("turn", "lang").limit(sampling.total)
    )


def _predict(model: LanguageModel, column: pa.Array) -> Columns:
    texts = arrays.lower_ascii(Texts.of(column))
    n_languages = len(model.languages)
    class_ids = np.full(len(column), n_languages)
    scores = np.zeros(len(column))
    if model.network:
        non_empty = np.flatnonzero(np.diff(texts.offsets))
        batch_size = max(1, _MAX_SCORES_PER_BATCH // n_languages)
        for batch_start in range(0, len(non_empty), batch_size):
            indices = non_empty[batch_start : batch_start + batch_size]
            probs = _predict_probabilities(model, texts, indices)
            class_ids[indices], scores[indices] = probs.argmax(axis=1), probs.max(
                axis=1
            )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(class_ids),
        "score": scores,
    }


def _predict_probabilities(
    model: LanguageModel, texts: Texts, indices: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of the window probabilities for each text in ``indices``."""
    network = model.network
    stride = model.network.shape.stride
    window_counts = np.diff(texts.offsets)[indices] // stride + 1
    window_to_text = arrays.parent_indices(arrays.counts_to_offsets(window_counts))
    starts = (
        arrays.concat_ranges(np.zeros_like(window_counts), window_counts) * stride - 1
    )
    weighted_sums = np.zeros((len(indices), len(model.languages)))
    for batch_start in range(0, len(window_to_text), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = network.cut(texts, indices[window_to_text[batch]], starts[batch])
        letter_counts = _IS_LETTER_BYTE.take(windows[:, :stride]).sum(
            axis=1, keepdims=True
        )
        np.add.at(
            weighted_sums,
            window_to_text[batch],
            letter_counts * network.probabilities(windows),
        )
    return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)
