"""Timestamp, date and amount helpers. Parsers are strict and return null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, when

# Accepted formats. A plain cast would also allow padding, partial dates and exponents.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_AMOUNT_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def read_time(text: Column | str) -> Column:
    """Parse a local timestamp, dropping the UTC offset because applying it could shift the date."""
    return regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}){_UTC_OFFSET_PATTERN}\z", 1
    ).try_cast("timestamp_ntz")


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 0).try_cast("date")


def read_amount(text: Column | str) -> Column:
    """Parse a plain decimal string as a double."""
    return regexp_extract(text, rf"\A{_AMOUNT_PATTERN}\z", 0).try_cast("double")


def sum_amounts(col_name: str) -> Column:
    """Sum an amount column, keeping its name. Returns null if all values are null.

    Summing as decimals makes the total independent of partitioning. Rare values that overflow the
    decimal type are summed as doubles so they are not lost.
    """
    amount = col(col_name)
    decimal_amount = amount.try_cast("decimal(28,8)")
    decimal_sum = F.sum(decimal_amount).cast("double")
    overflow_sum = F.sum(when(decimal_amount.isNull(), amount))
    return coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum).alias(
        col_name
    )
