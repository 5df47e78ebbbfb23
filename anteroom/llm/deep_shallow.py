"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across buckets.

Multikey quicksort orders the suffixes by their leading bytes. Suffixes still tied at the shallow
depth would make it rescan long common prefixes, so each tied group is sorted with a blind trie,
which tests only the bits where suffixes differ.
"""

import numpy as np

from anteroom.llm.arrays import (
    sliding_uint64,
    keep_leading_bytes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)

SHALLOW_DEPTH = 16


class Suffixes:
    """The suffixes of a byte array, compared on their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self._eights = sliding_uint64(data)
        self.depth = depth

    def sort(
        self,
        starts: np.ndarray,
        bucket_offsets: np.ndarray,
        shallow_depth: int = SHALLOW_DEPTH,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's suffix array and a mask of entries equal to their predecessor.

        ``bucket_offsets`` index into ``starts``. Every suffix must be at least ``depth`` bytes long.
        """
        order = starts.copy()
        group_starts, sizes = self._multikey_quicksort(
            order, bucket_offsets, min(shallow_depth, self.depth)
        )
        tied = concat_ranges(group_starts, sizes)
        is_duplicate = np.zeros(len(order), bool)
        order[tied], is_duplicate[tied] = _BlindTries(
            self, order[tied], counts_to_offsets(sizes)
        ).traverse()
        return order, is_duplicate

    def key(self, starts: np.ndarray, byte_offset: int) -> np.ndarray:
        """Return the eight bytes at ``byte_offset`` in each suffix as an integer sort key."""
        return keep_leading_bytes(
            self._eights[starts + byte_offset], self.depth - byte_offset
        ).byteswap()

    def bit(self, starts: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Return bit ``index`` of each suffix, where 0 is the first byte's most significant bit."""
        return (
            self._eights[starts + (index >> 3)].view(np.int64) >> (7 - (index & 7)) & 1
        )

    def common_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length, in bits, of each pair of suffixes."""
        lcp_bits = np.full(len(left), 8 * self.depth)
        tied = np.arange(len(left))
        for byte_offset in range(0, self.depth, 8):
            diff_bits = self.key(left[tied], byte_offset) ^ self.key(
                right[tied], byte_offset
            )
            differs = diff_bits != 0
            smeared = diff_bits[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                smeared |= smeared >> shift
            lcp_bits[tied[differs]] = 8 * byte_offset + np.bitwise_count(
                ~smeared
            ).astype(np.int64)
            tied = tied[~differs]
        return lcp_bits

    def _multikey_quicksort(
        self, order: np.ndarray, bucket_offsets: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort in place up to ``depth`` and return the start index and size of each tied group."""
        groups = np.stack([bucket_offsets[:-1], np.diff(bucket_offsets)])
        for byte_offset in range(0, depth, 8):
            tied = [groups[:, :0]]
            while (groups := groups[:, groups[1] > 1]).size:
                less, equal, greater = self._partition(order, *groups, byte_offset)
                tied.append(equal)
                groups = np.hstack([less, greater])
            groups = np.hstack(tied)
        return tuple(groups[:, groups[1] > 1])

    def _partition(
        self,
        order: np.ndarray,
        group_starts: np.ndarray,
        sizes: np.ndarray,
        byte_offset: int,
    ) -> list[np.ndarray]:
        """Three-way partition each group around a median-of-three pivot."""
        offsets = counts_to_offsets(sizes)
        starts = order[concat_ranges(group_starts, sizes)]
        keys = self.key(starts, byte_offset)
        samples = keys[offsets[:-1] + sizes * np.array([[1], [2], [3]]) // 4]
        pivots = np.repeat(np.sort(samples, axis=0)[1], sizes)
        partitions = []
        for mask in (keys < pivots, keys == pivots, keys > pivots):
            counts = np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            order[concat_ranges(group_starts, counts)] = starts[np.flatnonzero(mask)]
            partitions.append(np.stack([group_starts, counts]))
            group_starts = group_starts + counts
        return partitions


class _BlindTries:
    """One binary blind trie per group of suffixes, stored in shared arrays.

    With ``n`` suffixes, suffix ``i`` is leaf ``i``. Inserting it creates internal node ``n + i``,
    which stores only the index of the bit it tests. That node's child links are at ``2 * i`` and
    ``2 * i + 1``. The root links start at ``2 * n``.
    """

    def __init__(
        self, suffixes: Suffixes, starts: np.ndarray, group_offsets: np.ndarray
    ):
        self._suffixes = suffixes
        self._starts = starts
        self._n = len(starts)
        self._tested_bit = np.zeros(self._n, np.int64)
        self._links = np.concatenate(
            [np.zeros(2 * self._n, np.int64), group_offsets[:-1]]
        )
        self._root_link = 2 * self._n + parent_indices(group_offsets)
        self._leaf = np.arange(self._n)
        pending = np.delete(self._leaf, group_offsets[:-1])
        while len(pending):
            pending = self._insert(pending)

    def traverse(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes in leaf order and a mask of those sharing their predecessor's leaf."""
        nodes = self._links[2 * self._n :]
        while len(internal := np.flatnonzero(nodes >= self._n)):
            left_links = 2 * (nodes[internal] - self._n)
            nodes = np.insert(nodes, internal + 1, self._links[left_links + 1])
            nodes[internal + np.arange(len(internal))] = self._links[left_links]
        rank = np.empty(self._n, np.int64)
        rank[nodes] = np.arange(len(nodes))
        order = np.argsort(rank[self._leaf])
        return self._starts[order], np.diff(self._leaf[order], prepend=-1) == 0

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Insert at most one suffix per edge and return the suffixes still pending."""
        depth_bits = 8 * self._suffixes.depth
        nearest = self._links[self._descend(pending, np.full(len(pending), depth_bits))]
        lcp_bits = self._suffixes.common_bits(
            self._starts[pending], self._starts[nearest]
        )
        is_duplicate = lcp_bits == depth_bits
        self._leaf[pending[is_duplicate]] = nearest[is_duplicate]
        pending = pending[~is_duplicate]
        lcp_bits = lcp_bits[~is_duplicate]

        edges, selected = np.unique(self._descend(pending, lcp_bits), return_index=True)
        new_leaves = pending[selected]
        branch = self._suffixes.bit(self._starts[new_leaves], lcp_bits[selected])
        self._tested_bit[new_leaves] = lcp_bits[selected]
        self._links[2 * new_leaves + branch] = new_leaves
        self._links[2 * new_leaves + 1 - branch] = self._links[edges]
        self._links[edges] = self._n + new_leaves
        return np.delete(pending, selected)

    def _descend(self, pending: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf or to a node testing bit ``limit`` or later."""
        link = self._root_link[pending]
        active = np.arange(len(pending))
        while len(active):
            node = self._links[link[active]] - self._n
            still_active = np.flatnonzero(
                (node >= 0) & (self._tested_bit[node] < limit[active])
            )
            active = active[still_active]
            node = node[still_active]
            branch = self._suffixes.bit(
                self._starts[pending[active]], self._tested_bit[node]
            )
            link[active] = 2 * node + branch
        return link
