"""Deterministic IDs that are stable across loads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    length,
    lit,
    regexp_extract,
    sha1,
    substring,
    when,
)

from anteroom.functions.names import name_key


def loose_id(text: Column | str) -> Column:
    """Parse an integer ID as a long, ignoring surrounding whitespace.

    Returns null for placeholders such as ``New``, ``+5`` or ``1.5``.
    """
    return regexp_extract(text, r"(?U)\A\s*(-?[0-9]+)\s*\z", 1).try_cast("long")


def stable_id(*parts: Column | str) -> Column:
    """Hash the ``|``-joined parts to a long: the first 8 SHA-1 bytes with the sign bit cleared."""
    hex_prefix = substring(sha1(concat_ws("|", *parts)), 1, 16)
    # A negative target base makes conv read the 64 bits as a signed number.
    return conv(hex_prefix, 16, -10).cast("long").bitwiseAND(2**63 - 1)


def activity_id(filing_uuid: Column | str, position: Column) -> Column:
    """Derive an activity ID from its filing UUID and zero-based position in the filing."""
    return stable_id(filing_uuid, position.cast("string"))


def client_id(source_id: Column | str, name: Column | str) -> Column:
    """Return the source ID if valid, falling back to a negative surrogate key based on the name.

    Returns null if neither is available. Real IDs are positive, so surrogate keys never collide
    with them.
    """
    surrogate_id = -stable_id(lit("client"), name_key(name))
    return coalesce(loose_id(source_id), when(length(name) > 0, surrogate_id))
