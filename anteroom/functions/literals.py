"""Convert Python values to column expressions where ``lit`` alone is not enough."""

import json
import re
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    create_map,
    expr,
    from_json,
    lit,
    try_element_at,
)
from pyspark.sql.types import DataType


def wall_clock(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, ignoring the session time zone and any UTC offset."""
    iso_string = timestamp and timestamp.replace(tzinfo=None).isoformat()
    return lit(iso_string).cast("timestamp_ntz")


def lookup_literal(mapping: Mapping[int, int], key: Column | str) -> Column:
    """Look up ``key`` in a map literal, returning null if it is missing."""
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries).cast("map<bigint,bigint>"), key)


def collection_literal(value: list | dict, data_type: DataType) -> Column:
    """Build a constant from a list or dict of any size, sending it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def isin_literals(column: str, values: Collection[int | str]) -> Column:
    """Build an ``isin`` predicate for thousands of values in one JVM call. Supports pushdown."""
    return expr(_sql_in(column, values))


def filter_array_isin(array_col: Column, values: Collection[int | str]) -> Column:
    """Filter an array to the elements in ``values``, using one hash lookup per element."""
    return call_function(
        "filter", array_col, expr(f"element -> {_sql_in('element', values)}")
    )


def _sql_in(name: str, values: Collection[int | str]) -> str:
    return f"{name} IN ({', '.join(map(_sql_literal, values))})" if values else "false"


def _sql_literal(value: int | str) -> str:
    if isinstance(value, int):
        return f"{value}L"
    if re.fullmatch("[0-9A-Za-z_./:=-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
