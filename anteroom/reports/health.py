"""Data quality checks for the store and completeness reports for the daily refresh."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sha1,
    struct,
    to_json,
    when,
    zeroifnull,
)

from anteroom import schemas
from anteroom.functions.literals import wall_clock
from anteroom.operators.counting import count_as, with_counts
from anteroom.operators.coverage import Coverage
from anteroom.operators.extraction import with_party_ids
from anteroom.operators.joins import lookup
from anteroom.operators.ordering import with_preceding_max
from anteroom.operators.parties import with_parties
from anteroom.sources.tables import Tables, create_literal_table

_ENTITIES = "activity_government_entities"
_MENTIONS = "activity_lobbyists"

# Check name -> (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "unknown_registrant": ("filings", "registrant_id", "registrants"),
    "unknown_client": ("filings", "client_id", "lobby_clients"),
    "activity_without_filing": ("lobbying_activities", "filing_uuid", "filings"),
    "entity_without_activity": (_ENTITIES, "activity_id", "lobbying_activities"),
    "mention_without_activity": (_MENTIONS, "activity_id", "lobbying_activities"),
    "unknown_lobbyist": (_MENTIONS, "lobbyist_id", "lobbyists"),
}
DUPLICATE_CHECKS = {"repeated_entity": _ENTITIES, "repeated_mention": _MENTIONS}
LINK_TABLES = {"entity_rows": _ENTITIES, "lobbyist_rows": _MENTIONS}

CANDIDATE_OVERLAP_DAYS = (0, 1, 3, 7, 14, 30, 90)

TRACKED_FIELDS = (
    "filing_year",
    "dt_posted",
    "income",
    "expenses",
    "registrant_id",
    "client_id",
    "activities",
)


def audit(tables: Tables) -> DataFrame:
    """Count foreign key violations and duplicate rows, aggregating by key before any join."""
    row_count = col("count")
    checks = {}
    for check_name, (table, key, parent_table) in FOREIGN_KEYS.items():
        parent_keys = (
            tables[parent_table].select(key).distinct().withColumn("known", lit(True))
        )
        key_counts = tables[table].groupBy(key).count().join(parent_keys, key, "left")
        checks[check_name] = key_counts, when(
            isnotnull(key) & isnull("known"), row_count
        )
    for check_name, table in DUPLICATE_CHECKS.items():
        checks[check_name] = (
            tables[table].groupBy(*tables[table].columns).count(),
            row_count - 1,
        )
    results = [
        key_counts.agg(
            lit(check_name).alias("check_name"),
            zeroifnull(F.sum(row_count)).alias("rows_checked"),
            zeroifnull(F.sum(failed_count)).alias("rows_failed"),
        )
        for check_name, (key_counts, failed_count) in checks.items()
    ]
    return reduce(DataFrame.unionByName, results)


def compare_row_counts(before: Tables, after: Tables) -> DataFrame:
    """Compare the row counts of the seven filing tables between two versions of a store."""
    labeled_tables = [
        version[name].select(
            lit(name).alias("table_name"), lit(is_after).alias("after")
        )
        for is_after, version in [(False, before), (True, after)]
        for name in schemas.FILING_TABLES
    ]
    counts = (
        reduce(DataFrame.unionByName, labeled_tables)
        .groupBy("table_name")
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
        )
    )
    rows = [(name,) for name in schemas.FILING_TABLES]
    table_names = create_literal_table(
        counts.sparkSession, schemas.struct(table_name=schemas.STRING), rows
    )
    return with_counts(table_names, counts, ["table_name"])


def with_link_counts(
    activities: DataFrame, tables: Tables, **extra_tables: str
) -> DataFrame:
    """Add ``entity_rows``, ``lobbyist_rows`` and a row count per extra table to each activity."""
    link_tables = LINK_TABLES | extra_tables
    links = [
        tables[table].select("activity_id", lit(i).alias("source"))
        for i, table in enumerate(link_tables.values())
    ]
    counts = (
        reduce(DataFrame.unionByName, links)
        .groupBy("activity_id")
        .agg(
            *(
                count_if(col("source") == i).alias(name)
                for i, name in enumerate(link_tables)
            )
        )
    )
    return with_counts(activities, counts, ["activity_id"])


def build_filing_inventory(tables: Tables) -> DataFrame:
    """Return one row per stored filing, with its parties and child table row counts."""
    counts = (
        with_link_counts(tables["lobbying_activities"], tables)
        .groupBy("filing_uuid")
        .agg(count_as("activities"), *(F.sum(name).alias(name) for name in LINK_TABLES))
    )
    filings = with_parties(
        tables["filings"], tables["registrants"], tables["lobby_clients"]
    ).select(
        "filing_uuid",
        "filing_year",
        "dt_posted",
        "income",
        "registrant_id",
        "registrant_name",
        "client_id",
        "client_name",
    )
    return with_counts(filings, counts, ["filing_uuid"])


def summarize_year_coverage(filings: DataFrame, coverage: Coverage) -> DataFrame:
    """Summarize each year that is fully loaded or has filings, with first-time flag reliability."""
    schema = schemas.struct(filing_year=schemas.INT)
    loaded_years = create_literal_table(
        filings.sparkSession, schema, [(year,) for year in coverage.done_years]
    )
    return (
        filings.where(isnotnull("filing_year"))
        .unionByName(loaded_years, allowMissingColumns=True)
        .groupBy("filing_year")
        .agg(
            count("filing_uuid").alias("filings"),
            F.min("dt_posted").alias("first_posted"),
            F.max("dt_posted").alias("last_posted"),
            coverage.is_done().alias("done"),
            lit(coverage.first_time_reliable).alias("first_time_reliable"),
        )
    )


def get_backfill_status(
    tables: Tables, years: range, pages_loaded: Mapping[int, int]
) -> DataFrame:
    """Return each year's last-run page count, ingest state, and filing and activity counts."""
    filings = tables["filings"]
    coverage = Coverage.read(tables["ingest_state"])
    schema = schemas.struct(
        filing_year=schemas.INT,
        pages_loaded=schemas.LONG,
        cursor=schemas.LONG,
        done=schemas.BOOLEAN,
    )
    cursors = coverage.cursors
    loaded_years = coverage.done_years
    rows = [
        (year, pages_loaded.get(year, 0), cursors.get(year, 0), year in loaded_years)
        for year in years
    ]
    activity_counts = (
        tables["lobbying_activities"].groupBy("filing_uuid").agg(count_as("activities"))
    )
    counts = (
        with_counts(filings, activity_counts, ["filing_uuid"])
        .groupBy("filing_year")
        .agg(count_as("filings"), F.sum("activities").alias("activities"))
    )
    return with_counts(
        create_literal_table(filings.sparkSession, schema, rows),
        counts,
        ["filing_year"],
    )


def classify_refresh_outcomes(
    documents: DataFrame, filings: DataFrame, since: datetime | None
) -> DataFrame:
    """Label each delivered filing inserted, replaced, kept or missed by a refresh from ``since``."""
    delivery_counts = documents.groupBy("filing_uuid").agg(
        count_as("deliveries"),
        count_if(col("dt_posted") >= wall_clock(since)).alias("due_deliveries"),
    )
    in_window = col("due_deliveries") > 0
    is_stored = isnotnull("stored")
    outcome = (
        when(in_window & is_stored, "replaced")
        .when(in_window, "inserted")
        .when(is_stored, "kept")
    )
    stored_keys = filings.select("filing_uuid", lit(True).alias("stored"))
    joined = delivery_counts.join(stored_keys, "filing_uuid", "left")
    return joined.select(
        *delivery_counts.columns, outcome.otherwise("missed").alias("outcome")
    )


def count_missed_filings_by_overlap(
    documents: DataFrame,
    filings: DataFrame,
    overlap_days: Sequence[int] = CANDIDATE_OVERLAP_DAYS,
) -> DataFrame:
    """Count the new filings each overlap window would miss, treating every page as one refresh."""
    dated_documents = documents.where(isnotnull("dt_posted"))
    pages = dated_documents.groupBy("page_no").agg(F.max("dt_posted").alias("newest"))
    watermarks = with_preceding_max(pages, ["page_no"], "newest", "mark")
    first_deliveries = (
        dated_documents.groupBy("filing_uuid")
        .agg(min_by(struct("page_no", "dt_posted"), "arrival").alias("copy"))
        .select("filing_uuid", "copy.*")
        .join(filings, "filing_uuid", "left_anti")
    )
    watermark = greatest("mark", filings.agg(F.max("dt_posted")).scalar())
    delays = lookup(
        first_deliveries,
        watermarks,
        "page_no",
        spread_by="filing_uuid",
        counted=dated_documents,
    ).select((watermark - col("dt_posted")).alias("delay"))
    overlap_stats = [
        struct(
            lit(days).alias("overlap_days"),
            count_as("new_filings"),
            count_if(col("delay") > make_dt_interval(lit(days))).alias("too_late"),
        )
        for days in overlap_days
    ]
    return delays.agg(array(*overlap_stats).alias("rows")).select(inline("rows"))


def count_redelivery_changes(documents: DataFrame) -> DataFrame:
    """Count, per ``field``, the filings whose first and last deliveries differ."""
    # Hash the activities, which would otherwise make up most of the shuffled data.
    digest = sha1(to_json(coalesce("lobbying_activities", array())))
    deliveries = with_party_ids(documents).withColumn("activities", digest)
    tracked_values = struct(*TRACKED_FIELDS)
    redelivered = (
        deliveries.groupBy("filing_uuid")
        .agg(
            count_as("copies"),
            min_by(tracked_values, "arrival").alias("first"),
            max_by(tracked_values, "arrival").alias("last"),
        )
        .where(col("copies") > 1)
    )
    field_stats = [
        struct(
            lit(name).alias("field"),
            count_as("redelivered"),
            count_if(~equal_null(f"first.{name}", f"last.{name}")).alias("changed"),
        )
        for name in TRACKED_FIELDS
    ]
    return redelivered.agg(array(*field_stats).alias("rows")).select(inline("rows"))
