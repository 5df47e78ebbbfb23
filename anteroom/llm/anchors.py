"""Minimizers that let the deduplication operators shuffle only candidate duplicate text.

A window's anchor (minimizer) is the minimum hash of the shorter seeds it contains. It depends only
on the window's content, so identical windows share an anchor, and a window whose anchor is selected
at only one position in the corpus cannot be a duplicate. Adjacent windows usually share an anchor,
so there are far fewer anchors than windows.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode

from anteroom.llm import corpus
from anteroom.llm.arrays import (
    Spans,
    Texts,
    run_start_mask,
    covered,
    to_list_array,
    parent_indices,
)
from anteroom.llm.tasks import Columns, with_computed
from anteroom.operators.joins import lookup

# Compute minima for this many windows at a time so that the working set fits in the CPU cache.
_WINDOWS_PER_PASS = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


@dataclass(frozen=True)
class Anchored:
    """Runs of consecutive window start positions, with the anchor shared by each run."""

    runs: Spans
    anchors: np.ndarray

    @classmethod
    def find(
        cls,
        hash_seeds: Callable[[int, int], np.ndarray],
        bounds: np.ndarray,
        window: int,
        seed: int,
    ) -> "Anchored":
        """Compute the anchor of every window that lies within a single text.

        ``hash_seeds(start, stop)`` hashes the seeds that begin in that range.
        """
        seeds_per_window = window - seed + 1
        n_windows = int(bounds[-1]) - window + 1
        chunks = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for offset in range(0, n_windows, _WINDOWS_PER_PASS):
            hashes = hash_seeds(
                offset,
                min(offset + _WINDOWS_PER_PASS, n_windows) + seeds_per_window - 1,
            )
            argmins = _sliding_argmin(hashes, seeds_per_window)
            run_starts = np.flatnonzero(run_start_mask(argmins))
            chunks.append(
                (
                    run_starts + offset,
                    argmins[run_starts] + offset,
                    hashes[argmins[run_starts]],
                )
            )
        run_starts, positions, anchors = map(np.concatenate, zip(*chunks))
        run_starts = run_starts[run_start_mask(positions)]
        anchors = anchors[run_start_mask(positions)]

        splits = np.sort(
            np.concatenate([run_starts, bounds, np.maximum(bounds - window + 1, 0)])
        )
        splits = splits[run_start_mask(splits)]
        in_bounds = (
            splits[:-1] + window
            <= bounds[np.searchsorted(bounds, splits[:-1], "right")]
        )
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        return cls(
            Spans(starts, ends, np.searchsorted(starts, bounds)), anchors.view(np.int64)
        )

    def among(self, repeated: pa.ListArray) -> "Anchored":
        """Filter to the runs whose anchor appears in the lists from ``repeated_anchors``."""
        return self.only(
            np.flatnonzero(np.isin(self.anchors, repeated.flatten().to_numpy()))
        )

    def only(self, indices: np.ndarray) -> "Anchored":
        """Select the runs at the given indices, which must be in ascending order."""
        return Anchored(self.runs.only(indices), self.anchors[indices])


def seed_length(window: int) -> int:
    """Choose a length at which seeds are rare but still short enough to anchor many windows."""
    return max(1, 3 * window // 10)


@corpus.step
def repeated_anchors(docs: DataFrame, anchor: Callable[[Texts], Anchored]) -> DataFrame:
    """Return the ``anchors`` of each ``doc`` that occur more than once in the corpus.

    Documents with no repeated anchors are omitted.
    """

    def list_anchors(column: pa.Array) -> Columns:
        anchored = anchor(Texts.of(column))
        # Periodic text yields the same anchor many times. Two occurrences show that it repeats.
        is_first = run_start_mask(anchored.anchors) | run_start_mask(
            parent_indices(anchored.runs.offsets)
        )
        anchored = anchored.only(np.flatnonzero(is_first | np.roll(is_first, 1)))
        return {"anchors": to_list_array(anchored.anchors, anchored.runs.offsets)}

    anchors_df = with_computed(
        corpus.select_keyed_text(docs), list_anchors, "anchors array<long>", "text"
    )
    occurrences_df = corpus.written(anchors_df.drop("text")).select(
        "doc", explode("anchors").alias("anchor")
    )
    repeated_df = corpus.written(
        occurrences_df.groupBy("anchor").count().where("count > 1").drop("count")
    )
    candidates_df = lookup(
        occurrences_df, repeated_df, "anchor", spread_by="doc", how="left_semi"
    )
    return candidates_df.groupBy("doc").agg(collect_set("anchor").alias("anchors"))


def duplicate_window_mask(
    candidates: Spans, first_occurrences: Spans, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions covered by candidate windows other than first occurrences."""
    size = int(bounds[-1])
    duplicates = Spans.where(
        candidates.mask(size) & ~first_occurrences.mask(size), bounds
    )
    return covered(size, duplicates.starts, duplicates.ends + window - 1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, doubling the span each pass."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        shift = min(span, width - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span += shift
    return (minima & _POSITION_MASK).view(np.int64)
