"""Select the fetched pages for a backfill to load, and compute the resulting progress markers."""

from collections.abc import Container, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from anteroom.functions.literals import collection_literal, lookup_literal
from anteroom.operators.coverage import CURSOR_KEY_PREFIX, DONE_KEY_PREFIX, Coverage
from anteroom.operators.ordering import page, top_n
from anteroom.operators.pages import STATUS_VALID, check_pages, explode_pages
from anteroom.schemas import ARRIVAL, PARTITION_COLUMN
from anteroom.sources.scratch import materialize
from anteroom.sources.sizes import coalesce_if_tiny, repartition_small_file

# Default range of reporting years for a backfill.
FIRST_YEAR = 1999
LAST_YEAR = 2026

ACTION_LOAD = "load"

_ARRIVAL_ARRAY_TYPE = ArrayType(ARRIVAL)


@dataclass(frozen=True)
class YearProgress:
    """One step's progress for a year: ``pages`` and ``filings`` counts and the last ``page``."""

    year: int
    page: int
    pages: int
    filings: int
    done: bool

    @property
    def markers(self) -> dict[str, str]:
        """The ``ingest_state`` entries that record this progress."""
        done_marker = {f"{DONE_KEY_PREFIX}{self.year}": "1"} if self.done else {}
        return {f"{CURSOR_KEY_PREFIX}{self.year}": str(self.page)} | done_marker


def resolve_year_range(
    year: int | None = None, start_year: int = FIRST_YEAR, end_year: int = LAST_YEAR
) -> range:
    """Return just ``year`` if given, otherwise ``start_year`` to ``end_year`` inclusive."""
    return range(start_year, end_year + 1) if year is None else range(year, year + 1)


def get_pending_fetches(
    fetches: DataFrame, coverage: Coverage, years: range
) -> DataFrame:
    """Return fetches past each unfinished year's cursor. Other years are pruned in the scan."""
    unfinished_years = [year for year in years if year not in coverage.done_years]
    return fetches.where(
        col("filing_year").isin(unfinished_years) & ~_is_before_cursor(coverage)
    )


def get_step_boundaries(
    pending: DataFrame, pages_per_step: int
) -> list[tuple[int, int]]:
    """Return the starting (year, page) of each step after the first, without reading bodies."""
    if pages_per_step < 1:
        raise ValueError("A step must hold at least one page")
    pages = coalesce_if_tiny(pending).select("filing_year", "page_no").distinct()
    if pages.count() <= pages_per_step:
        return []
    numbered = page(pages, pages.columns, offset=pages_per_step)
    boundaries = numbered.where((col("position") - 1) % pages_per_step == 0).drop(
        "position"
    )
    return sorted(map(tuple, boundaries.collect()))


def split_by_step(pending: DataFrame, boundaries: list[tuple[int, int]]) -> DataFrame:
    """Apply ``explode_pages`` and add a zero-based ``step``, co-locating the rows of each step."""
    if not boundaries:
        return explode_pages(repartition_small_file(pending)).withColumn("step", lit(0))

    def get_step_index(year_col: str) -> Column:
        page_key = array(col(year_col).cast("long"), "page_no")
        return size(
            F.filter(
                collection_literal(boundaries, _ARRIVAL_ARRAY_TYPE),
                lambda start: start <= page_key,
            )
        )

    rebalanced = pending.withColumn("step", get_step_index("filing_year")).hint(
        "rebalance", "step"
    )
    return explode_pages(rebalanced).withColumn("step", get_step_index("listing_year"))


def get_earlier_copy_partitions(copies: DataFrame) -> dict[int, list[int]]:
    """Map each ``step`` to all partitions of its filings that also appear in an earlier step."""
    filings = copies.groupBy("filing_uuid").agg(
        array_remove(collect_set("step"), F.min("step")).alias("later_steps"),
        collect_set(PARTITION_COLUMN).alias("partitions"),
    )
    exploded = filings.select(explode("later_steps").alias("step"), "partitions")
    step_partitions = exploded.select(
        "step", explode("partitions").alias(PARTITION_COLUMN)
    )
    return dict(
        step_partitions.groupBy("step").agg(collect_set(PARTITION_COLUMN)).collect()
    )


def get_page_limit_cutoffs(pending: DataFrame, max_pages: int) -> dict[int, int]:
    """Return the first pending page beyond the ``max_pages`` limit, keyed by year."""
    pages = pending.select("filing_year", "page_no").distinct()
    ranked = top_n(pages, max_pages + 1, ["page_no"], per=["filing_year"])
    return dict(ranked.where(col("rank") > max_pages).drop("rank").collect())


def find_stop_pages(
    checked: DataFrame, known_stops: Mapping[int, int]
) -> dict[int, int]:
    """Return each year's first page with no valid fetch, or its known stop page if earlier."""
    has_valid_fetch = bool_or(col("status") == STATUS_VALID).alias("sound")
    pages = (
        coalesce_if_tiny(checked)
        .groupBy("listing_year", "page_no")
        .agg(has_valid_fetch)
    )
    new_stops = (
        pages.where("NOT sound").groupBy("listing_year").agg(F.min("page_no")).collect()
    )
    return {
        **known_stops,
        **{year: min(stop, known_stops.get(year, stop)) for year, stop in new_stops},
    }


def with_action(checked: DataFrame, stop_pages: Mapping[int, int]) -> DataFrame:
    """Add an ``action`` to pending fetches: ``faulty``, ``blocked`` by a stop page, or ``load``."""
    is_blocked = col("page_no") >= lookup_literal(stop_pages, "listing_year")
    action = (
        when(col("status") != STATUS_VALID, "faulty")
        .when(is_blocked, "blocked")
        .otherwise(ACTION_LOAD)
    )
    return checked.withColumn("action", action)


def plan_fetches(fetches: DataFrame, coverage: Coverage, years: range) -> DataFrame:
    """Determine the ``action`` for every fetch, parsing only the bodies of pending fetches."""
    skip_reason = (
        when(~col("filing_year").between(years.start, years.stop - 1), "out_of_range")
        .when(coverage.is_done(), "year_done")
        .when(_is_before_cursor(coverage), "before_cursor")
    )
    columns = ["fetch_id", "filing_year", "page_no", "action"]
    skipped = fetches.withColumn("action", skip_reason).where(isnotnull("action"))
    checked = check_pages(get_pending_fetches(fetches, coverage, years))
    statuses = materialize(
        checked.select("fetch_id", "filing_year", "page_no", "status")
    )
    statuses = statuses.withColumn("listing_year", col("filing_year"))
    pending = with_action(statuses, find_stop_pages(statuses, {}))
    return skipped.select(columns).unionByName(pending.select(columns))


def compute_step_progress(
    loaded: DataFrame, unfinished_years: Container[int]
) -> dict[int, list[YearProgress]]:
    """Compute per-year progress for each step from the loaded rows of ``split_by_step``.

    A year is done at its last step, unless it is in ``unfinished_years`` or links to a next page.
    """
    year_stats = (
        coalesce_if_tiny(loaded)
        .groupBy("step", "listing_year")
        .agg(
            F.max("page_no"),
            count_distinct("page_no"),
            count("position"),
            max_by("has_next", struct("page_no", "fetch_id")),
        )
    )
    rows = sorted(year_stats.collect())
    progress_by_step = {}
    last_steps = {year: step for step, year, *_ in rows}
    for step, year, *counts, has_next in rows:
        done = (
            step == last_steps[year] and not has_next and year not in unfinished_years
        )
        progress_by_step.setdefault(step, []).append(
            YearProgress(year, *counts, done=done)
        )
    return progress_by_step


def _is_before_cursor(coverage: Coverage) -> Column:
    return col("page_no") <= zeroifnull(lookup_literal(coverage.cursors, "filing_year"))
