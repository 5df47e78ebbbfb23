"""Lobbyist reports. A mention counts only if its activity and that activity's filing are stored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)

from anteroom.operators.counting import count_as
from anteroom.operators.joins import lookup, join_activities
from anteroom.sources.tables import Tables

# Case-insensitive placeholders that filers enter for a person who never held a government position.
EMPTY_POSITION_VALUES = ("", "n/a", "none")


def has_covered_position() -> Column:
    """Return a predicate that is true when ``covered_position`` holds a non-placeholder value."""
    return ~lower(trim("covered_position")).isin(*EMPTY_POSITION_VALUES)


def former_officials(activity_lobbyists: DataFrame) -> DataFrame:
    """Return the distinct ids of lobbyists with a covered government position in any mention."""
    return (
        activity_lobbyists.where(has_covered_position())
        .select("lobbyist_id")
        .distinct()
    )


def build_profiles(tables: Tables) -> DataFrame:
    """Return each lobbyist's activity, filing, client and firm counts and last disclosed position."""
    negated_post_time = lit("1970-01-01").cast("timestamp_ntz") - col("dt_posted")
    newest_first = struct(isnull("dt_posted"), negated_post_time, "covered_position")
    count_exprs = {
        "activities": F.sum("activities"),
        "filings": F.sum("filings"),
        "clients": count_distinct("client_id"),
        "registrants": count_distinct("registrant_id"),
    }
    totals = (
        _aggregate_lobbyist_filings(tables)
        .groupBy("lobbyist_id", "client_id", "registrant_id")
        .agg(
            F.sum("activities").alias("activities"),
            count_as("filings"),
            F.min(when(isnotnull("covered_position"), newest_first)).alias("post"),
        )
        .groupBy("lobbyist_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("post").alias("post")
        )
    )
    profiles = (
        tables["lobbyists"]
        .join(totals, "lobbyist_id", "left")
        .fillna(0, list(count_exprs))
    )
    return profiles.select(
        "lobbyist_id", "first_name", "last_name", *count_exprs, "post.covered_position"
    )


def find_firm_changes(tables: Tables) -> DataFrame:
    """Find the years in which a lobbyist's primary firm, by filing count, changed."""
    most_filings_first = struct(-col("filings"), "registrant_id")
    primary_firms = (
        _aggregate_lobbyist_filings(tables)
        .dropna(subset=["filing_year", "registrant_id"])
        .groupBy("lobbyist_id", "filing_year", "registrant_id")
        .agg(count_as("filings"))
        .groupBy("lobbyist_id", "filing_year")
        .agg(min_by("registrant_id", most_filings_first).alias("to_registrant_id"))
    )
    lobbyist_window = Window.partitionBy("lobbyist_id").orderBy("filing_year")
    return primary_firms.select(
        "lobbyist_id",
        "filing_year",
        lag("filing_year").over(lobbyist_window).alias("previous_year"),
        lag("to_registrant_id").over(lobbyist_window).alias("from_registrant_id"),
        "to_registrant_id",
    ).where(col("from_registrant_id") != col("to_registrant_id"))


def _aggregate_lobbyist_filings(tables: Tables) -> DataFrame:
    """Return the activity count and alphabetically first valid position per lobbyist and filing."""
    valid_position = when(has_covered_position(), col("covered_position"))
    activities = tables["lobbying_activities"]
    lobbyist_filings = (
        join_activities(
            tables["activity_lobbyists"], activities, "lobbyist_id", "covered_position"
        )
        .groupBy("lobbyist_id", "filing_uuid")
        .agg(
            count_distinct("activity_id").alias("activities"),
            F.min(valid_position).alias("covered_position"),
        )
    )
    filings = tables["filings"]
    return lookup(
        lobbyist_filings,
        filings,
        "filing_uuid",
        spread_by="lobbyist_id",
        how="inner",
        counted=activities,
    )
