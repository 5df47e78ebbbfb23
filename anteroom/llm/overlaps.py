"""Compute pairwise intersection sizes of many small sets in bounded-size batches."""

from collections.abc import Iterator

import numpy as np

from anteroom.llm import arrays

PAIRS_PER_STEP = 2**21

# Values in more than this fraction of the sets are cheaper as matrix columns than as posting lists.
_COMMON_SHARE = 1 / 16


def iter_overlap_counts(
    values: np.ndarray, offsets: np.ndarray, probe_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``probe_ids`` with each probe's intersection size against every set.

    Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Frequent values are counted with a matrix
    product and rare values with an inverted index.
    """
    sizes = np.diff(offsets)
    set_ids = arrays.parent_indices(offsets)
    _, value_ids, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    is_common = frequencies > max(_COMMON_SHARE * len(sizes), 1)
    exact_dtype = np.float32 if sizes.max() < 2**24 else np.float64
    membership = np.zeros((len(sizes), is_common.sum()), exact_dtype)
    in_matrix = is_common[value_ids]
    membership[set_ids[in_matrix], (np.cumsum(is_common) - 1)[value_ids[in_matrix]]] = 1

    postings = set_ids[np.argsort(value_ids)]
    starts = arrays.counts_to_offsets(frequencies)[value_ids]
    n_postings = np.where(in_matrix, 0, frequencies[value_ids])
    cumulative_pairs = np.cumsum(
        arrays.segment_sums(n_postings, offsets)[probe_ids] + len(sizes)
    )
    for batch in np.split(
        probe_ids, np.flatnonzero(np.diff(cumulative_pairs // PAIRS_PER_STEP)) + 1
    ):
        overlaps = (membership[batch] @ membership.T).astype(np.int64)
        idx = arrays.concat_ranges(offsets[batch], sizes[batch])
        rows = np.repeat(
            arrays.parent_indices(arrays.counts_to_offsets(sizes[batch])),
            n_postings[idx],
        )
        matched_ids = postings[arrays.concat_ranges(starts[idx], n_postings[idx])]
        np.add.at(overlaps.reshape(-1), rows * len(sizes) + matched_ids, 1)
        yield batch, overlaps
