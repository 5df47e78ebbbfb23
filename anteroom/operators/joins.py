"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_filter,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform_values,
    xxhash64,
)

from anteroom.functions.literals import lookup_literal
from anteroom.sources.scratch import materialize_bucketed
from anteroom.sources.sizes import fits_broadcast

# Split a join into this many slices per shuffle partition, so uneven slice sizes average out.
SLICES_PER_PARTITION = 4
MAX_SLICES = 8192

# Keys are counted in hash buckets. With this many per slice there are at most 131,072 counts, and
# replicating the hot buckets grows a dimension by less than 10%.
BUCKETS_PER_SLICE = 16

# Maximum Bloom filter size in 64-bit words. Four parts of a key's hash each set a bit in one word.
SCREEN_WORDS = 2**20
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)

_salting_cache: WeakKeyDictionary[DataFrame, dict[str, "Salting"]] = WeakKeyDictionary()


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str | Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
    may_broadcast: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row, or very few, per ``key``.

    A dimension that is small on disk is broadcast, unless ``may_broadcast`` is false. Otherwise hot
    keys are salted. Key frequencies are computed once per table, from ``facts`` or from
    ``counted``, a table with the same keys that is cheaper to scan. ``how`` may be any join type
    that drops unmatched dimension rows. With ``buckets``, the sides are written with all of their
    columns by ``materialize_bucketed`` instead of being shuffled.
    """
    if not may_broadcast:
        dimension = dimension.hint("merge")
    elif fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    salting = _get_salting(facts if counted is None else counted, key)
    return salting.join(facts, dimension, spread_by, how, buckets)


def has_hot_keys(rows: DataFrame, key: str) -> bool:
    """Return whether ``lookup`` would salt these rows. Both share the cached key counts."""
    return bool(_get_salting(rows, key).slices)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join on all columns of ``keys``, shuffling few rows.

    If both sides are large, only rows that pass a Bloom filter on the keys enter the exact join.
    For a skewed single-column key, ``spread_by`` names the columns to derive the salt from.
    """
    candidates, unmatched = rows, None
    if not fits_broadcast(keys) and not fits_broadcast(rows):
        candidates, unmatched = _split_by_bloom_filter(rows, keys)
    if spread_by:
        joined = lookup(candidates, keys, *keys.columns, spread_by=spread_by, how=how)
    else:
        joined = candidates.join(keys, keys.columns, how)
    return (
        joined
        if unmatched is None or how == "left_semi"
        else joined.unionByName(unmatched)
    )


def join_filings(
    activities: DataFrame, filings: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Inner join ``activities`` to ``filings`` on ``filing_uuid``."""
    return lookup(
        activities,
        filings,
        "filing_uuid",
        spread_by="activity_id",
        how="inner",
        counted=counted,
    )


def join_activities(
    link_table: DataFrame,
    activities: DataFrame,
    *columns: str,
    buckets: int | None = None,
) -> DataFrame:
    """Inner join the given columns of an entity or lobbyist link table to ``activities``.

    Duplicates may be dropped: a shuffle deduplicates first, as salting cannot split identical rows.
    """
    key = "activity_id"
    projected = link_table.select(key, *columns)
    if not fits_broadcast(activities) and (
        buckets is None or has_hot_keys(link_table, key)
    ):
        projected = projected.distinct()
    return lookup(
        projected,
        activities,
        key,
        spread_by=columns,
        how="inner",
        counted=link_table,
        buckets=buckets,
    )


@dataclass(frozen=True)
class Salting:
    """Salting plan for a join key. ``slices`` maps each hot hash bucket to its number of salts."""

    key: str
    bucket: Column
    slices: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> "Salting":
        """Find hash buckets larger than half an average partition. Null counts as a regular key."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_slices = min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)
        bucket = pmod(xxhash64(key), lit(num_slices * BUCKETS_PER_SLICE))
        bucket_counts = rows.groupBy(bucket.alias("bucket")).count()
        slices = transform_values(
            map_from_entries("counts"), lambda _, n: ceil(n / col("total") * num_slices)
        )
        hot_buckets = bucket_counts.agg(
            collect_list(struct("bucket", "count")).alias("counts"),
            F.sum("count").alias("total"),
        ).select(map_filter(slices, lambda _, n: n > SLICES_PER_PARTITION / 2))
        return cls(key, bucket, hot_buckets.first()[0])

    def join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        spread_by: str | Sequence[str],
        how: str,
        buckets: int | None = None,
    ) -> DataFrame:
        """Join with one salt per hot fact row, replicating hot dimension rows across all salts.

        The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
        """
        if not self.slices:
            return _join(facts, dimension, [self.key], how, buckets)
        num_salts = coalesce(lookup_literal(self.slices, self.bucket), lit(1))
        salt_cols = [spread_by] if isinstance(spread_by, str) else spread_by
        salted_facts = facts.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts))
        replicated_dim = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return _join(
            salted_facts, replicated_dim, [self.key, "_salt"], how, buckets
        ).drop("_salt")


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    The Bloom filter has a bounded size. A very large key set only raises the false positive rate.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    word_index = pmod(key_hash, lit(SCREEN_WORDS))
    mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_match).select(*rows.columns), joined.where(
        ~might_match
    ).select(*rows.columns)


def _get_salting(rows: DataFrame, key: str) -> Salting:
    salting_by_key = _salting_cache.setdefault(rows, {})
    if key not in salting_by_key:
        salting_by_key[key] = Salting.measure(rows, key)
    return salting_by_key[key]


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    buckets: int | None,
) -> DataFrame:
    """Join with optional bucketing. If the bucketed dimension is small, broadcast it instead."""
    dimension = materialize_bucketed(dimension, keys, buckets)
    if buckets and fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)
    return materialize_bucketed(facts, keys, buckets).join(dimension, keys, how)
