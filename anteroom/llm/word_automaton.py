"""An Aho-Corasick automaton over word n-grams, at most a few times the size of its source texts.

A trie of overlapping n-grams needs a node for nearly every word of every n-gram. Here the n-grams
are sorted and never copied: a state is the first n-gram that starts with the matched prefix, plus
the prefix length (its depth). The edge that continues that n-gram is read from the text itself, and
every other n-gram adds just one edge, where it diverges from its predecessor in sort order. A
state's failure link points to the n-gram that starts one word later.
"""

import numpy as np

from anteroom.llm import arrays
from anteroom.llm.arrays import Spans

# Upper bound on the automaton's memory use per word of source text.
BYTES_PER_WORD = 48

# Words per lane. The vectorized scan advances many lanes (input segments) at once.
_LANE_WORDS = 32

States = tuple[np.ndarray, np.ndarray]


class WordAutomaton:
    """Matches every ``length``-word n-gram of the source texts, and shorter texts in full.

    Text ``i`` consists of the 64-bit ``hashes[offsets[i]:offsets[i + 1]]`` and has ``labels[i]``.
    """

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray, length: int
    ):
        sizes = np.diff(offsets)
        text_ids = arrays.parent_indices(offsets).astype(np.int32)
        self._length = length
        self._shortest = sizes[sizes > 0].min(initial=length)
        self._vocabulary = np.unique(hashes)

        # Word IDs start at 1; 0 is the end-of-text sentinel.
        positions = np.arange(len(hashes), dtype=np.int32) + text_ids
        self._words = np.zeros(len(hashes) + len(sizes) + length + 1, np.int32)
        self._words[positions] = self._numbers(hashes)
        ngram_lengths = np.minimum(
            offsets[text_ids + 1] + text_ids - positions, length
        ).astype(np.int32)
        ngrams = self._sort(positions, ngram_lengths)
        self._link(ngrams, positions)

        is_pattern = (ngram_lengths == length) | (ngram_lengths == sizes[text_ids])
        self._accepted = np.zeros(len(self._starts), np.int16)
        self._accepted[ngrams[is_pattern]] = ngram_lengths[is_pattern]
        pairs = np.unique(ngrams[is_pattern] << 32 | labels[text_ids[is_pattern]])
        self._labels = pairs.astype(np.int32)
        label_counts = np.bincount(pairs >> 32, minlength=len(self._starts))
        self._label_offsets = arrays.counts_to_offsets(label_counts).astype(np.int32)

    def occurrences(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[Spans, np.ndarray]:
        """Return the word span and pattern ID of each match in the given texts."""
        ends, (ngrams, depths) = self._scan(self._numbers(hashes), offsets)
        matches = [np.zeros((3, 0), np.int64)]
        while len(ends):
            matches.append(
                np.stack([ends, depths, ngrams])[:, self._accepted[ngrams] == depths]
            )
            is_longer = depths > self._shortest
            ends, (ngrams, depths) = ends[is_longer], self._fail(
                ngrams[is_longer], depths[is_longer]
            )
        matches = np.concatenate(matches, axis=1)
        ends, depths, patterns = matches[:, np.argsort(matches[0])]
        return (
            Spans(ends - depths, ends, np.searchsorted(ends, offsets, "right")),
            patterns,
        )

    def labels(self, patterns: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct labels of the source texts containing any of the patterns."""
        starts, stops = (
            self._label_offsets[np.unique(patterns) + shift] for shift in (0, 1)
        )
        return np.unique(self._labels[arrays.concat_ranges(starts, stops - starts)])

    def _sort(self, positions: np.ndarray, ngram_lengths: np.ndarray) -> np.ndarray:
        """Rank the n-gram at each position and build the longest common prefix (LCP) array."""
        ngrams, self._shared = np.zeros(len(positions), np.int64), np.full(
            1, -1, np.int16
        )
        for depth in range(self._length):
            keys = ngrams << 32 | self._words[positions + depth] * (
                depth < ngram_lengths
            )
            keys, ngrams = np.unique(keys, return_inverse=True)
            self._shared = np.where(
                arrays.run_start_mask(keys >> 32), self._shared[keys >> 32], depth
            )
        self._starts = np.zeros(len(self._shared), np.int32)
        self._starts[ngrams] = positions
        return ngrams

    def _link(self, ngrams: np.ndarray, positions: np.ndarray) -> None:
        """Link each n-gram to the parent it branches from and its successor one word later."""
        ranks = np.arange(len(self._starts), dtype=np.int32)
        self._parents = np.zeros_like(ranks)
        for depth in range(1, self._length):
            group_starts = np.maximum.accumulate(ranks * (self._shared < depth))
            np.copyto(self._parents, group_starts, where=self._shared == depth)
        words = self._words[self._starts + self._shared]
        edges = self._edge(self._parents, self._shared, words)
        self._targets = np.argsort(edges).astype(np.int32)
        self._edges = edges[self._targets]
        ngram_by_position = np.zeros(len(self._words), np.int32)
        ngram_by_position[positions] = ngrams
        self._successors = ngram_by_position[self._starts + 1]

    def _scan(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, States]:
        """Return the end positions where the state is deep enough to match, and those states.

        An out-of-vocabulary word resets to the root, so only runs of known words are scanned. A
        state depends on at most one n-gram of context, so each lane needs only that much overlap.
        """
        runs = Spans.where(words > 0, offsets)
        runs = runs.only(np.flatnonzero(runs.ends - runs.starts >= self._shortest))
        lane_counts = -((runs.starts - runs.ends) // _LANE_WORDS)
        run_starts = np.repeat(runs.starts, lane_counts)
        starts = run_starts + _LANE_WORDS * arrays.concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        stops = np.minimum(starts + _LANE_WORDS, np.repeat(runs.ends, lane_counts))
        lanes = np.stack(
            [
                np.maximum(starts - self._length + 1, run_starts),
                starts,
                stops,
                starts * 0,
                starts * 0,
            ]
        )

        candidates = [lanes[:, :0]]
        while lanes.size:
            cursors, starts, stops, ngrams, depths = lanes
            targets = self._goto(ngrams, depths, words[cursors])
            matched = targets >= 0
            failed = (targets < 0) & (depths > 0)
            ngrams[matched], depths[matched] = targets[matched], depths[matched] + 1
            ngrams[failed], depths[failed] = self._fail(ngrams[failed], depths[failed])
            cursors += ~failed
            candidates.append(
                lanes[:, matched & (cursors > starts) & (depths >= self._shortest)]
            )
            lanes = lanes[:, cursors < stops]
        ends, _, _, ngrams, depths = np.concatenate(candidates, axis=1)
        return ends, (ngrams, depths)

    def _goto(
        self, ngrams: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the next state's n-gram for each word, or -1 if there is no transition."""
        continues = (depths < self._length) & (
            self._words[self._starts[ngrams] + depths] == words
        )
        branches = _index_in_sorted(self._edges, self._edge(ngrams, depths, words))
        return np.where(
            continues, ngrams, np.where(branches < 0, -1, self._targets[branches])
        )

    def _fail(self, ngrams: np.ndarray, depths: np.ndarray) -> States:
        """Follow the failure links, dropping the first word of each matched prefix."""
        ngrams = self._successors[ngrams]
        depths = depths - 1
        while len(unresolved := np.flatnonzero(self._shared[ngrams] >= depths)):
            ngrams[unresolved] = self._parents[ngrams[unresolved]]
        return ngrams, depths

    def _edge(
        self, ngrams: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        states = ngrams.astype(np.int64) * (self._length + 1) + depths
        return states * (len(self._vocabulary) + 1) + words

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        return _index_in_sorted(self._vocabulary, hashes) + 1


def _index_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)
