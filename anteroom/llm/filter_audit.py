"""Measure how document filters overlap and what each one removes under every filter order.

The corpus is read once and aggregated to a count per part and combination of failed filters. These
counts form a contingency tensor with one axis of length two per filter. The metrics for each step
are tensor contractions that select the passing slice, the failing slice or both along each axis.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    isnotnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    zeroifnull,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.tasks import Columns, map_batches
from anteroom.operators.joins import lookup

# Sentinel for the exact-duplicate filter: fails a text that has a smaller ``doc_id`` in any part.
LATER_COPY = "later copy"

# Eight filters have 40,320 permutations, which produce 322,560 rows per part.
MAX_FILTERS = 8

Filters = Mapping[str, Column | str]

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_COUNT_COLUMNS = ("documents", "good", "toxic")
_ROWS_PER_BATCH = 2**16
_STEPS_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def standard_filters() -> Filters:
    """Return filters for short text, repetition, excess uppercase, markup symbols and duplicates."""
    text = _text()
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    n_words, n_distinct, n_uppercase, n_chars = (
        count.cast("long")
        for count in (
            size(words),
            size(array_distinct(words)),
            regexp_count(text, lit("[A-Z]")),
            length(text),
        )
    )
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 2 * n_chars,
        "D": text.rlike("[#$%&*|]"),
        "E": LATER_COPY,
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters | None = None,
    part_col: str = "source",
) -> DataFrame:
    """Return one row per ``part_col`` value, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a letter to the condition under which a document fails, or to ``LATER_COPY``.
    Each step reports document counts: ``kept`` (remaining after it), ``removed`` (dropped by it),
    ``redundant`` (failing its filter but already dropped) and ``unique_fails`` (failing only its
    filter). ``good_lost`` and ``toxic_lost`` count the removed documents labelled ``quality = 1``
    and ``toxic = 1`` respectively. ``shapley`` sums the filter's ``removed`` over all orders.

    Null text and null parts are treated as empty strings, and a null condition passes. Long text is
    not truncated. Repeated rows are each counted, but do not fail ``LATER_COPY`` against each other.
    Rows with a null id are unlabelled and sort last. If an id has conflicting labels, 1 takes
    precedence. Empty ``docs`` returns no rows. Other columns are ignored.
    """
    filters = standard_filters() if filters is None else filters
    if not 0 < len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one letter")
    cells = collect_list(struct("failed", *_COUNT_COLUMNS)).alias("cells")
    tensors = count_failures(docs, labels, filters, part_col).groupBy("part").agg(cells)
    return map_batches(
        tensors, partial(_iter_step_metrics, "".join(filters)), _STEPS_SCHEMA
    )


def count_failures(
    docs: DataFrame, labels: DataFrame, filters: Filters, part_col: str
) -> DataFrame:
    """Return ``documents``, ``good`` and ``toxic`` counts grouped by ``part`` and ``failed``.

    ``failed`` is a bitmask of failed filters, with the first filter in the highest bit. See
    ``audit_filters`` for edge cases. Duplicates are detected by SHA-256 to avoid shuffling text.
    """
    condition_bits, duplicate_bits = lit(0), 0
    for bit_index, condition in enumerate(reversed(list(filters.values()))):
        if isinstance(condition, Column):
            condition_bits += zeroifnull(condition.cast("int")) * 2**bit_index
        elif condition == LATER_COPY:
            duplicate_bits += 2**bit_index
        else:
            raise ValueError(
                f"A filter is a condition or LATER_COPY, not {condition!r}"
            )
    evaluated = corpus.written(
        docs.select(
            "doc_id",
            coalesce(col(part_col).cast("string"), lit("")).alias("part"),
            condition_bits.alias("failed"),
            unhex(sha2(_text(), 256)).alias("digest"),
        )
    )

    digest_stats = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    canonical_ids = corpus.written(digest_stats.where("n > 1").drop("n"))
    is_duplicate = isnotnull("first") & ~equal_null("doc_id", "first")
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    with_canonical_id = lookup(evaluated, canonical_ids, "digest", spread_by="doc_id")
    labelled = lookup(
        with_canonical_id, doc_labels, "doc_id", spread_by="digest", counted=evaluated
    )
    failed = (col("failed") + is_duplicate.cast("int") * duplicate_bits).alias("failed")
    return labelled.groupBy("part", failed).agg(
        F.count("*").alias("documents"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )


def _text() -> Column:
    return coalesce("text", lit(""))


class _FilterPermutations:
    """Every step of every filter permutation, with its selector for each tensor axis."""

    def __init__(self, letters: str):
        n = len(letters)
        orders = np.repeat(list(permutations(range(n))), n, axis=0)
        position = np.arange(len(orders)) % n
        self.names = pa.array(
            ["".join(letters[axis] for axis in order) for order in orders]
        )
        self.steps = position + 1
        self.axes = orders[np.arange(len(orders)), position]
        # Per step and axis: 0 if that filter runs before the step, 1 at the step, 2 after it.
        self._timing = np.sign(np.argsort(orders) - position[:, None]) + 1

    def contract(
        self, tensors: np.ndarray, earlier: tuple, current: tuple, later: tuple
    ) -> np.ndarray:
        """Contract the trailing filter axes into a single step axis."""
        selectors = np.array([earlier, current, later])[self._timing]
        step_axis = n = selectors.shape[1]
        operands = [
            item
            for axis in range(n)
            for item in (selectors[:, axis], [step_axis, axis])
        ]
        return np.einsum(
            tensors, [..., *range(n)], *operands, [..., step_axis], optimize=True
        )


_get_permutations = lru_cache(maxsize=1)(_FilterPermutations)


def _iter_step_metrics(
    letters: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    orders = _get_permutations(letters)
    chunk_size = max(1, _ROWS_PER_BATCH // len(orders.steps))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield _compute_step_metrics(
                batch[start : start + chunk_size], orders, len(letters)
            )


def _compute_step_metrics(
    parts: pa.RecordBatch, orders: _FilterPermutations, n_filters: int
) -> Columns:
    cells, offsets = arrays.flattened(parts["cells"])
    counts = np.zeros((len(_COUNT_COLUMNS), len(parts), 2**n_filters), np.int64)
    counts[:, arrays.parent_indices(offsets), cells.field("failed").to_numpy()] = [
        cells.field(name).to_numpy() for name in _COUNT_COLUMNS
    ]
    tensors = counts.reshape(*counts.shape[:2], *[2] * n_filters)
    doc_counts = tensors[0]

    removed, good_lost, toxic_lost = orders.contract(tensors, _PASS, _FAIL, _ALL)
    removed_by_filter = np.einsum(
        "ps,sf->pf", removed, np.eye(n_filters, dtype=np.int64)[orders.axes]
    )
    metrics = {
        "kept": orders.contract(doc_counts, _PASS, _PASS, _ALL),
        "removed": removed,
        "redundant": orders.contract(doc_counts, _ALL, _FAIL, _ALL) - removed,
        "unique_fails": orders.contract(doc_counts, _PASS, _FAIL, _PASS),
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": removed_by_filter[:, orders.axes],
    }
    part_indices, step_indices = np.divmod(np.arange(removed.size), len(orders.steps))
    return {
        "part": parts["part"].take(part_indices),
        "filter_order": orders.names.take(step_indices),
        "step": orders.steps[step_indices],
        **{name: values.ravel() for name, values in metrics.items()},
    }
