"""A delete-and-insert change set that can be applied to any subset of a table."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from anteroom.functions.literals import isin_literals
from anteroom.operators.joins import filter_by_keys
from anteroom.schemas import PARTITION_COLUMN

# Maximum keys to push down to a scan. More would cause false positives in many row groups.
MAX_COLLECTED_KEYS = 5000


@dataclass(frozen=True)
class Change:
    """Delete the stored rows whose key is in the single column of ``keys``, then insert ``rows``.

    If the keys are also collected in ``listed``, they are pushed down as a filter instead of being
    joined. For skewed keys, ``spread_by`` names columns that distinguish rows sharing a key.
    ``losing`` holds the partitions that may have rows deleted, if known.
    """

    keys: DataFrame
    rows: DataFrame | None = None
    spread_by: Sequence[str] = ()
    listed: Collection[int | str] | None = None
    losing: Collection[int] | None = None

    @classmethod
    def upsert(cls, df: DataFrame, key: str, **options) -> "Change":
        """Build a change that upserts ``df`` by ``key``. The DataFrame is read several times."""
        return cls(df.select(key), df, **options)

    @property
    def key(self) -> str:
        """The name of the key column."""
        (name,) = self.keys.columns
        return name

    def mapped(self, transform: Callable[[DataFrame], DataFrame]) -> "Change":
        """Return the change with ``transform`` applied to its new rows."""
        return self if self.rows is None else replace(self, rows=transform(self.rows))

    def apply(self, target_df: DataFrame) -> DataFrame:
        """Return the target with the deletes and inserts applied."""
        return self.added_to(self.kept(target_df))

    def kept(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that the change does not delete."""
        if self.listed is None:
            return self._join(target_df, "left_anti")
        return target_df.where(
            ~isin_literals(self.key, self.listed).eqNullSafe(lit(True))
        )

    def added_to(self, retained_df: DataFrame) -> DataFrame:
        """Union ``retained_df`` with the new rows."""
        if self.rows is None:
            return retained_df
        return retained_df.unionByName(self.rows.to(retained_df.schema.toNullable()))

    def removed(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that the change deletes."""
        if self.listed is None:
            return self._join(target_df, "left_semi")
        return target_df.where(isin_literals(self.key, self.listed))

    def losing_partitions(
        self, read_target: Callable[[], DataFrame]
    ) -> Collection[int]:
        """Return the partitions that may have rows deleted, scanning all target keys if unknown."""
        return (
            collect_partitions(self.removed(read_target()))
            if self.losing is None
            else self.losing
        )

    def _join(self, target_df: DataFrame, how: str) -> DataFrame:
        return filter_by_keys(target_df, self.keys, how, self.spread_by)


Changes = dict[str, Change]


def collect_partitions(df: DataFrame) -> set[int]:
    """Collect the distinct partition values. The table layout bounds how many there can be."""
    return {
        partition for (partition,) in df.select(PARTITION_COLUMN).distinct().collect()
    }
