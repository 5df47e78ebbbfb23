"""Find token sequences repeated across pages using a generalized suffix array."""

import numpy as np

from anteroom.llm import arrays

# Total token budget for one vectorized suffix comparison step.
_COMPARED_TOKENS = 2**20


class PageSuffixArray:
    """A suffix array (``starts``) with its longest common prefix (LCP) array (``shared``).

    Page ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``, and suffixes stop at page boundaries. Repeats
    are located on all pages, but only ``counted`` pages contribute to their support.
    """

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, counted: np.ndarray):
        n_pages = len(bounds) - 1
        symbols = np.insert(
            tokens.astype(np.int64) + n_pages, bounds[1:], np.arange(n_pages)
        )
        suffix_array = _build_suffix_array(symbols)
        # Skip the page separators, which sort first.
        self._pages = arrays.parent_indices(bounds + np.arange(n_pages + 1))[
            suffix_array[n_pages:]
        ]
        self.starts = suffix_array[n_pages:] - self._pages
        self.shared = _build_lcp_array(symbols, suffix_array)[n_pages:]
        self._bounds, self._counted = bounds, counted

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one start offset and the page count of each distinct ``length``-token n-gram."""
        starts = self.starts[is_first := self.shared < length]
        in_bounds = starts + length <= self._bounds[self._pages[is_first] + 1]
        return starts[in_bounds], self._support(length)[is_first][in_bounds]

    def maximal_repeats(
        self, min_tokens: int, min_pages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal repeats on at least ``min_pages`` (>= 2) pages.

        A repeat is maximal if extending it by a token on either side drops it below ``min_pages``.
        """
        candidates = np.flatnonzero(self._support(min_tokens) >= min_pages)
        lcp = self.shared[candidates]
        pages = self._pages[candidates].tolist()
        page_masks = [
            is_counted << page for page, is_counted in enumerate(self._counted.tolist())
        ]
        lengths = _longest_frequent_prefixes(
            np.where(lcp < min_tokens, 0, lcp),
            [page_masks[page] for page in pages],
            min_pages,
        )
        by_start = np.argsort(starts := self.starts[candidates])
        starts, ends = starts[by_start], (starts + lengths)[by_start]
        return starts[is_maximal := arrays.run_start_mask(ends)], ends[is_maximal]

    def _support(self, length: int) -> np.ndarray:
        """Return the number of counted pages containing each suffix's first ``length`` tokens."""
        group_ids = np.cumsum(self.shared < length)
        keys = np.sort((group_ids << 32 | self._pages)[self._counted[self._pages]])
        return np.bincount(
            keys[arrays.run_start_mask(keys)] >> 32, minlength=len(group_ids) + 1
        )[group_ids]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. The last symbol must be unique."""
    order = np.arange(len(symbols))
    unresolved = np.arange(len(symbols))
    rank = np.empty_like(symbols)
    keys, prefix_length = symbols, 1
    while len(unresolved):
        by_key = np.argsort(keys)
        order[unresolved] = tied = order[unresolved][by_key]
        is_first = arrays.run_start_mask(keys[by_key])
        rank[tied] = np.maximum.accumulate(np.where(is_first, unresolved, 0))
        unresolved = unresolved[~(is_first & np.append(is_first[1:], True))]
        keys = rank[order[unresolved]] << 32 | rank[order[unresolved] + prefix_length]
        prefix_length *= 2
    return order


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array.

    A match that continues from the previous text position has the same end, so only irreducible
    LCP values need comparisons. These sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(suffix_array)
    ends = np.arange(len(suffix_array))
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    matches = (symbols == symbols[predecessors]) & (predecessors != ends)
    is_reducible = np.roll(matches, 1) & (predecessors == np.roll(predecessors, 1) + 1)
    pending, n_compared = np.flatnonzero(matches & ~is_reducible), 1
    while len(pending):
        offsets = n_compared + np.arange(
            np.clip(_COMPARED_TOKENS // len(pending), 1, n_compared)
        )
        current, previous = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (pending, predecessors[pending])
        )
        mismatches = current != previous
        ends[pending] = pending + n_compared + mismatches.argmax(axis=1)
        pending, n_compared = pending[~mismatches.any(axis=1)], n_compared + len(
            offsets
        )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _longest_frequent_prefixes(
    lcp: np.ndarray, page_masks: list[int], min_pages: int
) -> np.ndarray:
    """Return the length of each sorted suffix's longest prefix on at least ``min_pages`` pages.

    Suffixes with common prefixes form nested LCP intervals. Each interval with enough pages adds
    the difference between its prefix length and its parent's to all of its suffixes.
    """
    deltas = [0] * (len(page_masks) + 1)
    stack = [[0, 0, 0]]
    for i, (page_mask, next_lcp) in enumerate(zip(page_masks, [*lcp[1:].tolist(), 0])):
        start = i
        while stack[-1][0] > next_lcp:
            length, start, interval_mask = stack.pop()
            page_mask |= interval_mask
            if page_mask.bit_count() >= min_pages:
                delta = length - max(next_lcp, stack[-1][0])
                deltas[start] += delta
                deltas[i + 1] -= delta
        if stack[-1][0] == next_lcp:
            stack[-1][2] |= page_mask
        else:
            stack.append([next_lcp, start, page_mask])
    return np.cumsum(deltas)[:-1]
