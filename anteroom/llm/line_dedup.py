"""Remove duplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Lines are hashed once. A window is a run just long enough to winnow: ``min_lines`` lines, or fewer
lines totalling at least ``min_bytes``. A window's fingerprint is its line with the minimum hash, so
identical windows always select the same line. Each selected position is joined to the earliest
position with the same fingerprint, and the match is extended in both directions. A position carries
only one window of context, which avoids replicating a long source to all its duplicates. The next
fingerprint continues the match, and contiguous matches are merged into one run.

A very frequent line may have different context at its earliest position, so windows not covered by
the extension are matched again, with a hash of all their lines as the join key. Any remaining
duplicates are shorter than a window, such as a line of boilerplate, and are matched line by line.
This finds every duplicate without pairing a position with more than one other. No Python runs on
the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from anteroom.llm import corpus
from anteroom.operators.joins import lookup

WHITESPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Remove every run of one or more lines that has an earlier occurrence.

    ``min_lines`` and ``min_bytes`` set the winnowing window size and do not affect the result.

    Adds ``removed_lines`` (zero-based line numbers) and ``kept_text``. Lines are split on line
    feeds and compared after trimming whitespace. Blank lines are not compared, and are kept or
    removed with the preceding line. Runs are detected on the original input, may overlap and never
    span documents.

    Null and blank texts are unchanged, and long texts are not truncated. See ``corpus`` for the
    handling of null ids, duplicate ids and duplicate rows. Empty input gives empty output. Other
    columns are preserved unless an added column has the same name.
    """
    joined, findings_col = corpus.join_sparse_findings(
        docs, _find_lines_to_remove(docs, min_lines, min_bytes)
    )
    removed_lines = col(findings_col)["lines"]

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_lines)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    deduplicated_text = _evaluate_once(split("text", "\n"), join_kept_lines)
    return joined.withColumns(
        {
            "removed_lines": coalesce(removed_lines, array()),
            "kept_text": when(removed_lines.isNull(), col("text")).otherwise(
                deduplicated_text
            ),
        }
    ).drop(findings_col)


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Return the line ranges ``[start, end)`` that each ``doc`` shares with a ``source``.

    A run extends as long as its windows match that source. Runs may overlap, and together they
    cover every duplicate of at least ``min_lines`` lines or ``min_bytes`` bytes. Edge cases are
    handled as in ``remove_repeated_lines``. Duplicate rows produce their runs only once, and other
    columns are ignored.
    """
    return _find_matching_runs(_hash_document_lines(docs), min_lines, min_bytes)


@corpus.step
def _find_lines_to_remove(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    hashed_docs = _hash_document_lines(docs)
    line = explode(sequence("start", col("end") - 1)).alias("line")
    covered_lines = corpus.written(
        _find_matching_runs(hashed_docs, min_lines, min_bytes).select("doc", line)
    )
    lines = covered_lines.unionByName(
        _find_short_repeats(hashed_docs, covered_lines).select("doc", line)
    )
    return lines.groupBy("doc").agg(sort_array(collect_set("line")).alias("lines"))


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return ``n_lines`` and the non-blank line ``numbers``, ``hashes`` and ``sizes`` per doc."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("numbers"),
            xxhash64(line).alias("hashes"),
            octet_length(line).alias("sizes"),
        )

    trimmed = transform("lines", lambda line: btrim(line, lit(WHITESPACE)))
    non_blank = F.filter(
        transform(trimmed, to_line_struct), lambda line: line["sizes"] > 0
    )
    return corpus.written(
        corpus.select_keyed_text(docs)
        .select("doc", split("text", "\n").alias("lines"))
        .select("doc", F.size("lines").alias("n_lines"), non_blank.alias("lines"))
        .select("doc", "n_lines", "lines.numbers", "lines.hashes", "lines.sizes")
    )


def _find_matching_runs(
    hashed_docs: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    radius = min_lines - 1
    fingerprints = _winnow(
        _explode_lines_with_context(hashed_docs, radius), radius, min_bytes
    )
    matches = corpus.written(_extend_from_earliest(fingerprints, radius))

    def is_covered(window: Column) -> Column:
        left, right = _window_extents(window, radius)
        return (left <= col("left")) & (right <= col("right"))

    left, right = _window_extents(col("window"), radius)
    window_hashes = F.slice("hashes", radius + 1 - left, left + 1 + right)
    uncovered = matches.withColumn(
        "window", explode(F.filter("windows", lambda w: ~is_covered(w)))
    )
    rekeyed = uncovered.withColumns(
        {"fingerprint": xxhash64(window_hashes), "windows": array("window")}
    )
    rematched = _extend_from_earliest(rekeyed.select(*fingerprints.columns), radius)

    segments = matches.unionByName(rematched).where(exists("windows", is_covered))
    start, end = (
        col("numbers")[radius + offset] for offset in (-col("left"), col("right") + 1)
    )
    return _merge_adjacent_matches(
        segments.select(
            "doc", "source", "shift", start.alias("start"), end.alias("end")
        )
    )


def _merge_adjacent_matches(segments: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matches that have the same ``source`` and ``shift``."""
    alignment_keys = ["doc", "source", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.repartition("doc")
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy(*alignment_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc", "start", "end", "source")
    )


def _find_short_repeats(hashed_docs: DataFrame, covered_lines: DataFrame) -> DataFrame:
    """Return duplicate lines not in ``covered_lines``, as ``[start, end)`` ranges.

    A duplicate run never covers a line's first occurrence, so the anti join always retains it.
    """
    start, end = (col("numbers")[i] for i in (0, 1))
    lines = _explode_lines_with_context(hashed_docs, 0).select(
        "doc", start.alias("start"), end.alias("end"), col("hashes")[0].alias("hash")
    )
    # Use a sort-merge join: line numbers compress so well that even small files may be unsafe to
    # broadcast.
    excluded = covered_lines.withColumnRenamed("line", "start").hint("merge")
    remaining = corpus.written(lines.join(excluded, ["doc", "start"], "left_anti"))
    return _find_later_occurrences(
        remaining, "hash", struct("doc", "start"), ["doc", "start"]
    )


def _explode_lines_with_context(hashed_docs: DataFrame, radius: int) -> DataFrame:
    """Return one row per non-blank line, with its ``index`` among them and arrays of context.

    The line itself is at position ``radius`` in each array.
    """
    offsets = range(2 * radius + 2)
    size = F.size("hashes")
    pad_values = {"numbers": col("n_lines"), "hashes": lit(None), "sizes": lit(None)}
    shifted = []
    for name, pad_value in pad_values.items():
        padded = concat(
            array_repeat(pad_value, radius), name, array_repeat(pad_value, radius + 1)
        )
        shifted += [
            F.slice(padded, offset + 1, size).alias(f"{name}{offset}")
            for offset in offsets
        ]
    lines = hashed_docs.select(
        "doc", posexplode(arrays_zip(*shifted)).alias("index", "around")
    )
    context_cols = {
        name: array(*(f"around.{name}{offset}" for offset in offsets))
        for name in pad_values
    }
    return lines.withColumns(context_cols).drop("around")


def _winnow(lines: DataFrame, radius: int, min_bytes: int) -> DataFrame:
    """Select the lines that have the leftmost minimum hash of at least one window.

    The ``windows`` column lists those windows in the encoding that ``_window_extents`` decodes.
    """
    hashes = [col("hashes")[i] for i in range(2 * radius + 1)]
    line_hash = hashes[radius]
    max_left = _count_leading_true(
        [other > line_hash for other in reversed(hashes[:radius])]
    )
    max_right = _count_leading_true(
        [other >= line_hash for other in hashes[radius + 1 :]]
    )

    def encode_window(left: int, right: int) -> Column:
        is_selected = (max_left >= left) & (max_right >= right)
        if left + right < radius:
            sizes = (
                col("sizes")[radius + offset].cast("long")
                for offset in range(-left, right + 1)
            )
            is_selected &= sum(sizes) >= min_bytes
        return when(is_selected, left * (radius + 1) + right).otherwise(-1)

    extents = [
        (left, right)
        for left in range(radius + 1)
        for right in range(radius + 1 - left)
    ]
    return lines.select(
        *["doc", "index", "numbers"],
        line_hash.alias("fingerprint"),
        array(*hashes).alias("hashes"),
        array_remove(array(*(encode_window(*extent) for extent in extents)), -1).alias(
            "windows"
        ),
    ).where(F.size("windows") > 0)


def _window_extents(window: Column, radius: int) -> tuple[Column, Column]:
    """Decode a window into the number of lines to the left and right of its fingerprint."""
    return (window / (radius + 1)).cast("int"), window % (radius + 1)


def _extend_from_earliest(positions: DataFrame, radius: int) -> DataFrame:
    """Count the lines ``left`` and ``right`` of each repeated fingerprint that match its source."""
    position_cols = ["doc", "index"]
    duplicates = _find_later_occurrences(
        positions, "fingerprint", struct(*position_cols, "hashes"), position_cols
    )
    hash_matches = [
        col("hashes")[i] == col("first.hashes")[i] for i in range(2 * radius + 1)
    ]
    return duplicates.select(
        *positions.columns,
        col("first.doc").alias("source"),
        (col("index") - col("first.index")).alias("shift"),
        _count_leading_true(hash_matches[:radius][::-1]).alias("left"),
        _count_leading_true(hash_matches[radius + 1 :]).alias("right"),
    )


def _find_later_occurrences(
    df: DataFrame, key: str, position: Column, spread_by: list[str]
) -> DataFrame:
    """Return the rows after each key's earliest ``position``, with that position as ``first``."""
    first_occurrences = df.groupBy(key).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    duplicate_keys = corpus.written(first_occurrences.where("n > 1").drop("n"))
    joined = lookup(df, duplicate_keys, key, spread_by=spread_by, how="inner")
    return joined.where(position != col("first"))


def _count_leading_true(conditions: list[Column]) -> Column:
    """Count the true conditions before the first false or null one."""
    count = lit(len(conditions))
    for index, condition in reversed(list(enumerate(conditions))):
        count = when(condition, count).otherwise(index)
    return count


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if used per array element."""
    return transform(array(value), func)[0]
