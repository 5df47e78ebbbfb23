"""Find string pairs within an edit distance of two, using blocking to avoid a cross join."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from anteroom.operators.joins import lookup
from anteroom.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Maximum block size. A segment shared by more strings than this is not selective enough.
CROWDED = 32

# Marks an index entry, as opposed to a probe, which looks up strings of equal or shorter length.
_OWNER = -1


def find_similar_pairs(texts: DataFrame) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``text`` values with edit ``distance`` 1 or 2.

    Two edits leave one of a string's three segments unchanged, and the other string contains it at
    nearly the same position (Li et al., Pass-Join, 2011), so segments serve as blocking keys.
    Removing the shared segment preserves a matching pair's distance. Oversized blocks are therefore
    split recursively on the remainder until none is oversized, without losing any pairs.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = texts.repartition(num_partitions, "text").select(
        "text",
        col("text").alias("rest"),
        lit(0).alias("block"),
        explode(
            sequence(lit(_OWNER), least(F.length("text"), lit(MAX_EDIT_DISTANCE)))
        ).alias("longer_by"),
    )
    is_indexed = col("longer_by") == _OWNER
    candidate_dfs = []
    while True:
        entries = materialize(_refine_blocks_by_thirds(entries))
        splittable = entries.where(is_indexed & (F.length("rest") > MAX_EDIT_DISTANCE))
        oversized_blocks = materialize(
            splittable.groupBy("block").count().where(col("count") > CROWDED)
        )
        final_entries = lookup(
            entries, oversized_blocks, "block", spread_by="text", how="left_anti"
        )
        index_entries = final_entries.where(is_indexed).select(
            "block", col("text").alias("other")
        )
        candidate_dfs.append(
            lookup(
                final_entries.where(~is_indexed),
                index_entries,
                "block",
                spread_by="text",
                how="inner",
            )
        )
        if oversized_blocks.isEmpty():
            break
        entries = _trim_common_affixes(
            lookup(
                entries, oversized_blocks, "block", spread_by="text", how="left_semi"
            )
        )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .where(col("text") != col("other"))
        .select(least("text", "other").alias("a"), greatest("text", "other").alias("b"))
        .withColumn("distance", levenshtein("a", "b", MAX_EDIT_DISTANCE))
        .where(col("distance") > 0)
        .distinct()
    )


def _refine_blocks_by_thirds(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per segment and remove that segment from its remainder.

    At least one unchanged segment has no more edits on either side than there are segments on that
    side, so a probe entry needs to check at most five positions.
    """
    is_indexed = col("longer_by") == _OWNER
    length_diff = greatest("longer_by", lit(0))
    length = F.length("rest") - length_diff
    first, middle, last = pairwise(
        [(length * part / 3).cast("int") for part in range(4)]
    )
    positions = [
        (first, lit(0), lit(True)),
        (middle, lit(-1), ~is_indexed & (length_diff == 0)),
        (middle, lit(0), length_diff <= 1),
        (middle, lit(1), ~is_indexed),
        (last, length_diff, lit(True)),
    ]
    segments = [
        struct(
            xxhash64("block", length, start, end).alias("third"),
            (start + shift).alias("at"),
            (end - start).alias("size"),
            (
                condition & (start + shift >= 0) & (end + shift <= F.length("rest"))
            ).alias("wanted"),
        )
        for (start, end), shift, condition in positions
    ]
    return (
        entries.select("*", inline(array(*segments)))
        .where("wanted")
        .select(
            "text",
            overlay("rest", lit(""), col("at") + 1, "size").alias("rest"),
            xxhash64("third", substr("rest", col("at") + 1, "size")).alias("block"),
            "longer_by",
        )
    )


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by all ``rest`` values in a block."""

    def common_prefix_length(text: Column) -> Column:
        min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        char_matches = array_append(
            zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b)), False
        )
        return array_position(char_matches, False) - 1

    remainder = col("rest")
    affix_lengths = entries.groupBy("block").agg(
        common_prefix_length(remainder).alias("head"),
        common_prefix_length(reverse(remainder)).alias("tail"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    trim_length = least(col("head") + col("tail"), "shortest")
    middle = substr(remainder, col("head") + 1, F.length(remainder) - trim_length)
    trimmed = lookup(entries, affix_lengths, "block", spread_by="text").withColumn(
        "rest", middle
    )
    return trimmed.select(*entries.columns).distinct()
