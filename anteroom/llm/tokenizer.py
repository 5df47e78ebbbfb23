"""A byte-level BPE tokenizer that encodes pieces (pre-tokens) by merging pairs in rank order."""

import heapq
import os
from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from anteroom.llm import arrays
from anteroom.llm.arrays import Texts
from anteroom.llm.pretokens import Pretokenizer
from anteroom.sources import files

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
ID = np.dtype("<u4")

# Each worker caches the token ids of this many pieces, which takes about 40 MB.
CACHED_PIECES = 2**18

# Longer pieces are merged individually, in O(n log n) time, and are not cached.
SHORT_PIECE_BYTES = 64

_NO_RANK = 2**31 - 1


class Tokenizer:
    """Encodes pieces as tiktoken does: the leftmost pair with the lowest rank is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.splitter = Pretokenizer()
        self.token_sizes = np.array([len(token or b"") for token in tokens])
        self._tokens = pa.array(tokens, pa.large_binary())
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_RANK)]
        ).T.copy()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each piece's offset into it."""
        dict_encoded = pieces.column().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._cache.get, distinct_pieces), object, len(distinct_pieces)
        )
        cache_misses = np.flatnonzero(~packed_ids.astype(bool))
        packed_ids[cache_misses] = self._encode_new(
            distinct_pieces[cache_misses].tolist()
        )
        ids = Texts.of(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return ids.data.view(ID), ids.offsets // ID.itemsize

    def decode(self, ids: np.ndarray) -> Texts:
        """Return the bytes of each token."""
        if (ids >= len(self._tokens)).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("A token id is not in the vocabulary")
        return Texts.of(tokens)

    def _encode_new(self, pieces: list[bytes]) -> np.ndarray:
        """Encode uncached pieces and return their packed token ids."""
        if len(self._cache) + len(pieces) > CACHED_PIECES:
            self._cache.clear()
        pieces_to_merge = []
        for piece in pieces:
            if piece in self._ranks:
                self._cache[piece] = self._ranks[piece].to_bytes(ID.itemsize, "little")
            elif len(piece) <= SHORT_PIECE_BYTES:
                pieces_to_merge.append(piece)
        merged = self._merge_side_by_side(
            Texts.of(pa.array(pieces_to_merge, pa.large_binary()))
        )
        self._cache.update(
            zip(pieces_to_merge, merged.column().to_numpy(zero_copy_only=False))
        )
        packed_ids = (
            self._cache.get(piece) or self._merge_long(piece) for piece in pieces
        )
        return np.fromiter(packed_ids, object, len(pieces))

    def _merge_side_by_side(self, pieces: Texts) -> Texts:
        """Merge each piece's lowest-rank pair in vectorized passes until no merges remain."""
        ids = self._byte_ids[pieces.data]
        piece_indices = arrays.parent_indices(pieces.offsets)
        byte_offsets = np.arange(len(ids))
        ranks = self._ranks_at(ids, piece_indices, byte_offsets)
        final_ids = np.full(len(ids), -1)
        while len(ids):
            piece_starts = np.flatnonzero(arrays.run_start_mask(piece_indices))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), piece_starts
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, np.diff(piece_starts, append=len(ids)))
            final_ids[byte_offsets[~is_active]] = ids[~is_active]

            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left] = ranks[left]
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            ids = ids[active]
            piece_indices = piece_indices[active]
            byte_offsets = byte_offsets[active]
            ranks = ranks[active]
            merged_indices = np.searchsorted(active, left)
            stale_indices = np.concatenate(
                [merged_indices, np.maximum(merged_indices - 1, 0)]
            )
            ranks[stale_indices] = self._ranks_at(ids, piece_indices, stale_indices)
        token_starts = np.flatnonzero(final_ids >= 0)
        packed_ids = final_ids[token_starts].astype(ID).view(np.uint8)
        return Texts(
            packed_ids, np.searchsorted(token_starts, pieces.offsets) * ID.itemsize
        )

    def _ranks_at(
        self, ids: np.ndarray, piece_indices: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token at ``left`` with the next token in its piece."""
        right = np.minimum(left + 1, len(ids) - 1)
        pairs = pa.array(ids[left] << 32 | ids[right]).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._pairs, distinct_pairs)
        ranks = np.where(
            self._pairs[positions] == distinct_pairs,
            self._pair_ranks[positions],
            _NO_RANK,
        )
        is_adjacent = (left < right) & (piece_indices[left] == piece_indices[right])
        return np.where(is_adjacent, ranks[pairs.indices.to_numpy()], _NO_RANK)

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece using a min-heap of pairs. ``ends`` maps active token starts to ends."""
        size, ranks = len(piece), self._ranks
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= size
                and (rank := ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start], end)
                push_pair(start, ends[end])
        tokens = (piece[start:end] for start, end in enumerate(ends[:size]) if end)
        return np.fromiter(map(ranks.get, tokens), ID).tobytes()


def get_broadcast_tokenizer(
    spark: SparkSession, ranks_path: str | None = None
) -> Broadcast:
    """Return the tokenizer for a ``.tiktoken`` file, broadcast once to each executor.

    The default file is read from the ``TOKENIZER_DIR`` directory. The broadcast size depends only
    on the vocabulary: about 5 MB for 50,000 tokens.
    """
    return _load_and_broadcast(
        spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    )


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse lines that each contain a Base64-encoded token and its rank."""
    fields = content.split()
    return dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True))


@lru_cache(maxsize=4)
def _load_and_broadcast(spark: SparkSession, path: str) -> Broadcast:
    content = (
        files.read_text(spark, path)
        if urlparse(path).scheme
        else Path(path).read_text()
    )
    return spark.sparkContext.broadcast(Tokenizer(parse_ranks(content)))
