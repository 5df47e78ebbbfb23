"""Track which reporting years are fully backfilled, based on the markers in ``ingest_state``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

DONE_KEY_PREFIX = "backfill_done_"
CURSOR_KEY_PREFIX = "backfill_page_"
WATERMARK_KEY = "last_incremental_dt_posted"

# History must go back to this year before an organization can be flagged as first-time.
HISTORY_START_YEAR = 2013

_MAX_PAGE_NO = 2**63 - 1


@dataclass(frozen=True)
class Coverage:
    """Backfill progress: completed years in ascending order and the last page loaded per year."""

    done_years: tuple[int, ...] = ()
    cursors: Mapping[int, int] = field(default_factory=dict)
    history_start: int = HISTORY_START_YEAR

    @classmethod
    def read(
        cls, ingest_state: DataFrame, history_start: int = HISTORY_START_YEAR
    ) -> "Coverage":
        """Collect the backfill markers. There are at most two per four-digit year."""
        is_year_marker = col("state_key").rlike(
            rf"\A(?:{DONE_KEY_PREFIX}|{CURSOR_KEY_PREFIX})[0-9]{{4}}\z"
        )
        done_years, cursors = [], {}
        for key, value in (
            ingest_state.where(is_year_marker)
            .select("state_key", "state_value")
            .collect()
        ):
            year = int(key[-4:])
            if key.startswith(DONE_KEY_PREFIX) and value == "1":
                done_years.append(year)
            elif key.startswith(CURSOR_KEY_PREFIX) and re.fullmatch(
                "[0-9]+", value or ""
            ):
                cursors[year] = min(int(value), _MAX_PAGE_NO)
        return cls(tuple(sorted(done_years)), cursors, history_start)

    @property
    def first_time_reliable(self) -> bool:
        """Whether the completed years are contiguous and start no later than ``history_start``.

        They may end in any year. With missing history, a returning organization could look new.
        """
        if not self.done_years:
            return False
        first_year = self.done_years[0]
        last_year = self.done_years[-1]
        return first_year <= self.history_start and self.done_years == tuple(
            range(first_year, last_year + 1)
        )

    def is_done(self, year_col: str = "filing_year") -> Column:
        """Return whether the year in ``year_col`` is marked as complete."""
        return col(year_col).isin(list(self.done_years))


def build_year_spine(filings: DataFrame, coverage: Coverage) -> DataFrame:
    """Build a ``filing_year`` spine across all completed or filed years, with a ``covered`` flag."""
    first_year = least(
        F.min("filing_year"), lit(min(coverage.done_years, default=None))
    )
    last_year = greatest(
        F.max("filing_year"), lit(max(coverage.done_years, default=None))
    )
    years = filings.agg(sequence(first_year, last_year).alias("years"))
    return years.select(explode("years").alias("filing_year")).withColumn(
        "covered", coverage.is_done()
    )
