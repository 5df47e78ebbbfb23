"""Vectorized operations on batches of text stored as flat NumPy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Spans:
    """Half-open ranges in a flat array. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, text_offsets: np.ndarray) -> "Spans":
        """Find the maximal runs of true values in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[text_offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def of(cls, column: pa.ListArray, text_offsets: np.ndarray) -> "Spans":
        """Build spans from a list column of text-relative ``start`` and ``end`` positions."""
        spans, offsets = flattened(column)
        base = np.repeat(text_offsets[:-1], np.diff(offsets))
        starts, ends = (
            spans.field(name).to_numpy() + base for name in ("start", "end")
        )
        return cls(starts, ends, offsets)

    def column(self, text_offsets: np.ndarray, **fields) -> pa.ListArray:
        """Convert to a list column of text-relative spans, with any extra struct ``fields``."""
        base = np.repeat(text_offsets[:-1], np.diff(self.offsets))
        return to_list_array(
            to_struct_array(start=self.starts - base, end=self.ends - base, **fields),
            self.offsets,
        )

    def only(self, indices: np.ndarray) -> "Spans":
        """Select the spans at ``indices``, which must be in ascending order."""
        return Spans(
            self.starts[indices],
            self.ends[indices],
            np.searchsorted(indices, self.offsets),
        )

    def mask(self, size: int) -> np.ndarray:
        """Return a boolean mask of length ``size`` marking positions covered by any span."""
        return covered(size, self.starts, self.ends)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def column(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        return Spans.where(~is_whitespace, self.offsets)

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the code points before each byte position."""
        return positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def spaced(self, words: Spans) -> "Texts":
        """Return one text per word, each with a trailing space."""
        offsets = counts_to_offsets(words.ends - words.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        boundaries = np.zeros(len(self.data) + 1, bool)
        boundaries[words.starts] = True
        boundaries[words.ends] ^= True
        data = np.full(offsets[-1], 0x20, np.uint8)
        data[in_word] = self.data[np.logical_xor.accumulate(boundaries[:-1])]
        return Texts(data, offsets)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty span, reading it in 8-byte blocks."""
        blocks = sliding_uint64(self.data)
        sizes = spans.ends - spans.starts
        hashes = mix64(keep_leading_bytes(blocks[spans.starts], sizes)) + sizes.view(
            np.uint64
        )
        long_spans = np.flatnonzero(sizes > 8)
        counts = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), counts)
        tail_blocks = keep_leading_bytes(
            blocks[spans.starts[span_ids] + byte_offsets],
            sizes[span_ids] - byte_offsets,
        )
        hashes[long_spans] += segment_sums(
            mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64)),
            counts_to_offsets(counts),
        )
        return mix64(hashes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_leading_bytes(blocks: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Zero all but the first ``counts`` bytes (at least one) of each little-endian uint64."""
    unused_bits = np.asarray(64 - 8 * np.minimum(counts, 8)).astype(np.uint64)
    return blocks << unused_bits >> unused_bits


def lower_ascii(texts: Texts) -> Texts:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
    return Texts(texts.data + is_upper * np.uint8(0x20), texts.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


class RollingHash:
    """Polynomial rolling hash that computes any window's hash from two prefix sums."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values), _GOLDEN_GAMMA, np.uint64))
        inverses = np.cumprod(
            np.full(len(values), pow(_GOLDEN_GAMMA, -1, 2**64), np.uint64)
        )
        self._prefixes = counts_to_offsets(values * inverses)

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the window of ``length`` values at each start position."""
        total = self._prefixes[starts + length] - self._prefixes[starts]
        return mix64(total * self._powers[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    totals = np.cumsum(counts)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mark which of ``size`` positions fall in any range. Ranges may overlap or be unsorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def first_occurrence_indices(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the sorted flat indices of each value's first occurrence within its list."""
    codes = values.dictionary_encode().indices.to_numpy()
    return np.sort(
        np.unique(parent_indices(offsets) << 32 | codes, return_index=True)[1]
    )


def flattened(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and offsets, treating null lists as empty."""
    return column.flatten(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column from values and offsets. Inverse of ``flattened``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
