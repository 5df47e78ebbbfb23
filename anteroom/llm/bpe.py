"""Byte-level BPE encoding and decoding of a text column. Neither needs a shuffle."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from anteroom.llm import arrays
from anteroom.llm.arrays import Texts
from anteroom.llm.tasks import Columns, with_computed
from anteroom.llm.tokenizer import ID, get_broadcast_tokenizer

_DECODED_SCHEMA = "decoded binary, aligned boolean"


def encode(
    docs: DataFrame, ranks_path: str | None = None, *, packed: bool = False
) -> DataFrame:
    """Tokenize ``text`` using the merge ranks in a ``.tiktoken`` file, without special tokens.

    Adds ``n_tokens``, ``token_ids`` and ``token_starts`` (each token's byte offset in the text).
    The last two are arrays by default. If ``packed`` is set, each is a single binary value of
    little-endian uint32s, the layout that training data loaders memory-map.

    Null or empty text produces no tokens. Invalid UTF-8 is replaced with U+FFFD. Long texts and
    words are not truncated. Rows are encoded independently, so IDs, duplicate rows and nulls in
    other columns do not affect the result. Empty input returns an empty DataFrame. Existing
    columns are preserved unless their names collide with an output column.
    """
    shared = get_broadcast_tokenizer(docs.sparkSession, ranks_path)
    encode_batch = partial(_encode, shared, packed=packed)
    return with_computed(
        docs, encode_batch, _encoded_schema(packed), make_valid_utf8("text")
    )


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, in array or packed form, into a binary ``decoded`` column.

    If ``token_starts`` is present, also adds ``aligned``, which is true when every token starts at
    its recorded offset. This detects a vocabulary mismatch without needing the original text.

    Null or empty ``token_ids`` decode to empty bytes, and an out-of-vocabulary ID raises an error.
    Rows and other columns are handled as in ``encode``.
    """
    decode_batch = partial(
        _decode, get_broadcast_tokenizer(encoded_df.sparkSession, ranks_path)
    )
    if "token_starts" in encoded_df.columns:
        return with_computed(
            encoded_df, decode_batch, _DECODED_SCHEMA, "token_ids", "token_starts"
        )
    return with_computed(encoded_df, decode_batch, "decoded binary", "token_ids")


def encode_and_decode(
    docs: DataFrame, ranks_path: str | None = None, *, packed: bool = False
) -> DataFrame:
    """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    shared = get_broadcast_tokenizer(docs.sparkSession, ranks_path)

    def round_trip_batch(column: pa.Array) -> Columns:
        encoded = _encode(shared, column, packed)
        return {
            **encoded,
            **_decode(shared, encoded["token_ids"], encoded["token_starts"]),
        }

    schema = f"{_encoded_schema(packed)}, {_DECODED_SCHEMA}"
    return with_computed(docs, round_trip_batch, schema, make_valid_utf8("text"))


def _encoded_schema(packed: bool) -> str:
    column_type = "binary" if packed else "array<int>"
    return f"n_tokens long, token_ids {column_type}, token_starts {column_type}"


def _encode(shared: Broadcast, column: pa.Array, packed: bool) -> Columns:
    tokenizer = shared.value
    pieces = tokenizer.splitter.split(Texts.of(column))
    ids, piece_token_offsets = tokenizer.encode(pieces.texts)
    offsets = piece_token_offsets[pieces.offsets]
    starts = _to_relative_positions(
        arrays.counts_to_offsets(tokenizer.token_sizes.take(ids)), offsets
    )
    return {
        "n_tokens": np.diff(offsets),
        "token_ids": _to_column(ids, offsets, packed),
        "token_starts": _to_column(starts, offsets, packed),
    }


def _decode(
    shared: Broadcast, id_column: pa.Array, starts: pa.Array | None = None
) -> Columns:
    ids, offsets = _from_column(id_column)
    tokens = shared.value.decode(ids)
    result = {"decoded": Texts(tokens.data, tokens.offsets[offsets]).column()}
    if starts is not None:
        actual_starts = _to_column(
            _to_relative_positions(tokens.offsets, offsets), offsets, packed=True
        )
        result["aligned"] = pc.equal(
            actual_starts, _to_column(*_from_column(starts), packed=True)
        )
    return result


def _to_relative_positions(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert token byte positions from batch-relative to text-relative."""
    return (
        positions[:-1] - np.repeat(positions[offsets[:-1]], np.diff(offsets))
    ).astype(ID)


def _to_column(values: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    if packed:
        return Texts(values.view(np.uint8), offsets * ID.itemsize).column()
    return arrays.to_list_array(values.astype(np.int32), offsets)


def _from_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        values, offsets = arrays.flattened(column)
        return values.cast(pa.uint32()).to_numpy(), offsets
    packed = Texts.of(column)
    if (packed.offsets % ID.itemsize).any():
        raise ValueError("Packed numbers take four bytes each")
    return packed.data.view(ID), packed.offsets // ID.itemsize
