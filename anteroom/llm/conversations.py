"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are range-partitioned, sorted once and packed into segments of bounded size. Most segments
hold a complete conversation, which ``repair_grammar`` solves locally with the rest of its batch. A
conversation that crosses a batch boundary, or spans thousands of tasks, is solved segment by
segment: hashes are shuffled to find cross-segment duplicates, and transfer matrices determine each
segment's entry and exit states.
"""

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    equal_null,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    spark_partition_id,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.arrays import Texts
from anteroom.llm.repair_grammar import (
    END,
    EditCosts,
    Fault,
    Grammar,
    Role,
    State,
    find_boundary_states,
)
from anteroom.llm.tasks import Columns, map_batches, with_computed
from anteroom.operators.joins import lookup

SEGMENT_TURNS = 10_000

_WHITESPACE = " \t\n\x0b\x0c\r"
_COUNT_COLUMNS = ["blank", "duplicate", "truncated", "illegal", "cost"]
_TURNS_TYPE = "array<struct<turn: long, role: string, text: string>>"
_REPAIR_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, audit string, first_role int, "
    "last_role int, outline array<struct<source: int, role: string>>"
)
_ROWS_PER_BATCH = 1024
_MAX_LONG = 2**63 - 1

# Valid role transitions, indexed by [previous role, next role].
_ALLOWED_TRANSITIONS = np.zeros((len(Role), len(Role)), bool)
_ALLOWED_TRANSITIONS[
    [Role.SYSTEM, Role.USER, Role.ASSISTANT], [Role.USER, Role.ASSISTANT, Role.USER]
] = True


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Compute minimum-cost repairs for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is assigned the first fault that applies: ``blank``, ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (does not end in one of ``.!?``). A turn is kept (K),
    relabeled with the expected role (R) or deleted (D), and empty turns can be inserted (I). Blank
    and duplicate turns are always deleted. ``audit`` records these edit codes, and cost ties are
    broken by the lexicographically smallest ``audit``. Roles are matched on their first letter.

    Returns one row per ``segment``, with its counts, ``cost``, ``audit`` and ``repaired`` turns.
    Pass it to ``explode_repaired_turns`` or ``build_repair_report``, whose results do not depend
    on ``segment_turns``.

    A null role or text is replaced with a single space. Null turn numbers sort first, and ties are
    ordered by role, then by the first 64 characters of text, then by a deterministic tiebreaker.
    Repeated rows count as duplicates. Rows with a null ID form one conversation. Long texts are
    compared in full. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    segments = corpus.written(_split_into_segments(turns, segment_turns))
    boundary_states = {
        "entry": lit(State.EMPTY.value),
        "exit": lit(State.ANSWERED.value),
    }
    complete_df = segments.where("is_whole").withColumns(
        {"symbols": _append_end_symbol(), **boundary_states}
    )
    parts = segments.where("NOT is_whole")
    resolved_df = parts.drop("symbols").join(
        _resolve_segment_context(parts, costs).hint("merge"), "segment"
    )
    repairs = with_computed(
        complete_df.unionByName(resolved_df),
        partial(_repair_segments, costs),
        _REPAIR_SCHEMA,
        "symbols",
        "entry",
        "exit",
    )

    def build_repaired_turn(plan_item: Column) -> Column:
        original = get("turns", plan_item["source"])
        return struct(
            original["turn"].alias("turn"),
            coalesce(plan_item["role"], original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
        )

    turn_numbers = array_distinct(array_compact("turns.turn"))
    return repairs.select(
        *[
            "conv_id",
            "segment",
            "is_whole",
            *_COUNT_COLUMNS,
            "audit",
            "first_role",
            "last_role",
        ],
        array_min(turn_numbers).alias("first_turn"),
        array_max(turn_numbers).alias("last_turn"),
        size(turn_numbers).alias("n_numbers"),
        transform("outline", build_repaired_turn).alias("repaired"),
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per retained or inserted turn. ``segment`` and ``position`` give the order.

    ``turn`` is the original turn number, or null for an inserted turn.
    """
    exploded = posexplode("repaired").alias("position", "one")
    return (
        repairs.select("conv_id", "segment", exploded).select("*", "one.*").drop("one")
    )


def build_repair_report(
    repairs: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return fault counts, ``cost``, ``audit`` and ``repaired_sha256``, one row per conversation.

    ``gaps`` counts missing turn numbers between the minimum and maximum, capped at the largest
    long. ``illegal`` counts invalid role transitions between adjacent turns. The digest covers the
    repaired turns as ``role:text`` lines. SHA-256 is sequential, so all of a conversation's
    segments are streamed through one task. A ``conv_id`` in ``expected`` that has no turns gets
    zero counts and an empty audit.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    serialized_df = repairs.withColumn(
        "repaired", array_join(lines, "\n").cast("binary")
    )
    count_columns = ["gaps", *_COUNT_COLUMNS]
    schema = (
        f"{_conv_id_ddl(repairs)}, {', '.join(f'{name} long' for name in count_columns)}, "
        "audit string, repaired_sha256 string"
    )
    report = _map_conversations(
        serialized_df.where("is_whole"), _summarize_conversation, schema
    ).unionByName(
        _map_conversations(
            _partition_by_conversation(serialized_df.where("NOT is_whole")),
            _summarize_conversation,
            schema,
        )
    )
    if expected is None:
        return report
    expected_ids = expected.select(col("conv_id").alias("expected")).distinct()
    joined_df = report.join(expected_ids, equal_null("conv_id", "expected"), "full")
    defaults = dict.fromkeys(count_columns, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    full_report = joined_df.withColumn("conv_id", coalesce("conv_id", "expected"))
    return full_report.select(*report.columns).fillna(defaults)


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments of ``turns`` and ``symbols``, with increasing IDs."""
    role, text = (
        coalesce(make_valid_utf8(col(name).cast("string")), lit(" ")).alias(name)
        for name in ("role", "text")
    )
    # The source partition ID acts as a salt, spreading identical rows across range partitions.
    tiebreakers = {
        "start": substring("text", 1, 64),
        "tie": xxhash64("text"),
        "origin": spark_partition_id(),
    }
    sort_keys = ["conv_id", "turn", "role", *tiebreakers]
    keyed_df = turns.select(
        "conv_id", col("turn").cast("long"), role, text
    ).withColumns(tiebreakers)
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*tiebreakers)
    )
    schema = f"{_conv_id_ddl(turns)}, is_whole boolean, turns {_TURNS_TYPE}, symbols array<tinyint>"
    segments = map_batches(sorted_df, partial(_pack_segments, segment_turns), schema)
    return segments.withColumn("segment", monotonically_increasing_id())


def _pack_segments(
    segment_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack sorted rows into segments. A slice's first and last conversations may be partial."""
    for batch in batches:
        for start in range(0, len(batch), segment_turns):
            rows = batch[start : start + segment_turns]
            segment_starts = np.flatnonzero(
                arrays.run_start_mask(_factorize(rows["conv_id"]))
            )
            offsets = np.append(segment_starts, len(rows))
            yield {
                "conv_id": rows["conv_id"].take(segment_starts),
                "is_whole": (segment_starts > 0) & (offsets[1:] < len(rows)),
                "turns": arrays.to_list_array(
                    rows.drop_columns("conv_id").to_struct_array(), offsets
                ),
                "symbols": arrays.to_list_array(
                    _encode_turns(rows["role"], rows["text"], offsets), offsets
                ),
            }


def _encode_turns(roles: pa.Array, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode each turn's role and first fault. Only duplicates within a segment are detected."""
    initials = pc.utf8_slice_codeunits(roles, 0, 1)
    role = (
        pc.index_in(initials, pa.array(list("sua")))
        .fill_null(Role.OTHER.value)
        .to_numpy()
    )
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim(texts, _WHITESPACE), -1)
    is_blank, is_terminated = (
        pc.is_in(last_chars, pa.array(chars)).to_numpy(zero_copy_only=False)
        for chars in ([""], list(".!?"))
    )
    is_duplicate = np.ones(len(texts), bool)
    is_duplicate[
        arrays.first_occurrence_indices(
            pa.array(_factorize(roles) << 32 | _factorize(texts)), offsets
        )
    ] = False
    fault = np.select(
        [is_blank, is_duplicate, ~is_terminated],
        [Fault.BLANK, Fault.DUPLICATE, Fault.TRUNCATED],
    )
    return (role * len(Fault) + fault).astype(np.int8)


@corpus.step
def _resolve_segment_context(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Resolve each segment's ``symbols``, ``entry`` and ``exit`` using its full conversation."""
    last_segments = parts.groupBy("conv_id").agg(F.max("segment").alias("segment"))
    flagged_df = (
        parts.select("conv_id", "segment", "symbols")
        .join(_find_cross_segment_duplicates(parts).hint("merge"), "segment", "left")
        .join(
            last_segments.select("segment", lit(True).alias("is_last")),
            "segment",
            "left",
        )
        .withColumn(
            "symbols",
            when(col("is_last"), _append_end_symbol()).otherwise(col("symbols")),
        )
    )
    schema = "symbols array<tinyint>, costs array<long>, ranks array<tinyint>"
    transfers_df = corpus.written(
        with_computed(
            flagged_df,
            partial(_compute_transfer_matrices, costs),
            schema,
            "symbols",
            "seen",
        )
    )
    matrices = _partition_by_conversation(
        transfers_df.select("conv_id", "segment", "costs", "ranks")
    )
    states = _map_conversations(
        matrices, _choose_states, "segment long, entry int, exit int"
    )
    return (
        transfers_df.select("segment", "symbols").hint("merge").join(states, "segment")
    )


def _find_cross_segment_duplicates(parts: DataFrame) -> DataFrame:
    """Collect into ``seen``, per ``segment``, the positions of turns found in earlier segments."""
    exploded = posexplode(arrays_zip("turns", "symbols")).alias("place", "one")
    dedup_key = to_json(struct("conv_id", "one.turns.role", "one.turns.text"))
    candidates = corpus.written(
        parts.select("conv_id", "segment", exploded)
        .where(col("one.symbols") % len(Fault) < Fault.DUPLICATE.value)
        .select(unhex(sha2(dedup_key, 256)).alias("said"), "segment", "place")
    )
    key_stats = candidates.groupBy("said").agg(
        F.min("segment").alias("first"), count("*").alias("n")
    )
    duplicate_keys = corpus.written(key_stats.where("n > 1").drop("n"))
    joined_df = lookup(
        candidates, duplicate_keys, "said", spread_by="segment", how="inner"
    )
    duplicates = joined_df.where("segment > first")
    return duplicates.groupBy("segment").agg(collect_list("place").alias("seen"))


def _compute_transfer_matrices(
    costs: EditCosts, symbols: pa.ListArray, seen: pa.ListArray
) -> Columns:
    sequences, (positions, seen_offsets) = _to_sequences(symbols), arrays.flattened(
        seen
    )
    duplicate_indices = (
        sequences.offsets[arrays.parent_indices(seen_offsets)] + positions.to_numpy()
    )
    sequences.data[duplicate_indices] = (
        sequences.data[duplicate_indices] // len(Fault) * len(Fault) + Fault.DUPLICATE
    )
    grammar = Grammar(sequences, costs)
    matrix_offsets = np.arange(len(symbols) + 1) * len(State) ** 2
    return {
        "symbols": arrays.to_list_array(
            sequences.data.view(np.int8), sequences.offsets
        ),
        "costs": arrays.to_list_array(
            grammar.costs[grammar.roots].ravel(), matrix_offsets
        ),
        "ranks": arrays.to_list_array(
            grammar.ranks[grammar.roots].ravel(), matrix_offsets
        ),
    }


def _choose_states(segments: Iterable[dict]) -> Iterator[dict]:
    segment_ids = array("q")

    def iter_matrices() -> Iterator[tuple[list[int], list[int]]]:
        for segment in segments:
            segment_ids.append(segment["segment"])
            yield segment["costs"], segment["ranks"]

    states = find_boundary_states(iter_matrices())
    for segment_id, entry_state, exit_state in zip(segment_ids, states, states[1:]):
        yield {"segment": segment_id, "entry": entry_state, "exit": exit_state}


def _repair_segments(
    costs: EditCosts, symbols: pa.ListArray, entry: pa.Array, leaving: pa.Array
) -> Columns:
    sequences = _to_sequences(symbols)
    entry_states = entry.to_numpy()
    exit_states = leaving.to_numpy()
    grammar = Grammar(sequences, costs)
    audits = grammar.audits(entry_states, exit_states)

    is_turn = sequences.data != END
    roles, faults = np.divmod(sequences.data[is_turn], len(Fault))
    offsets = arrays.counts_to_offsets(is_turn)[sequences.offsets]
    is_illegal = ~_ALLOWED_TRANSITIONS[np.roll(roles, 1), roles]
    is_illegal[offsets[:-1]] = False
    return {
        **{
            fault.name.lower(): arrays.segment_sums(faults == fault, offsets)
            for fault in Fault
        },
        "illegal": arrays.segment_sums(is_illegal, offsets),
        "cost": grammar.costs[grammar.roots, entry_states, exit_states],
        "audit": audits.column().cast(pa.string()),
        "first_role": roles[offsets[:-1]],
        "last_role": roles[offsets[1:] - 1],
        "outline": _build_repair_plan(audits, entry_states, roles, offsets),
    }


def _build_repair_plan(
    audits: Texts, entry_states: np.ndarray, roles: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each output turn's ``source`` index (null if inserted) and ``role`` (null if kept)."""
    edits = audits.data
    segment_indices = arrays.parent_indices(audits.offsets)
    is_inserted = edits == ord("I")
    is_kept = edits == ord("K")
    in_output = edits != ord("D")
    source_indices = np.cumsum(~is_inserted) - 1
    is_dialogue = in_output & ~(is_kept & (roles[source_indices] == Role.SYSTEM))
    turn_counts = arrays.counts_to_offsets(is_dialogue)
    role_indices = (
        turn_counts[:-1]
        - turn_counts[audits.offsets[segment_indices]]
        + (entry_states[segment_indices] == State.ASKED)
    ) % 2
    plan_items = arrays.to_struct_array(
        source=pa.array(
            source_indices - offsets[segment_indices], pa.int32(), mask=is_inserted
        ),
        role=pa.array(["user", "assistant"]).take(pa.array(role_indices, mask=is_kept)),
    )
    return arrays.to_list_array(
        plan_items.filter(in_output),
        arrays.counts_to_offsets(in_output)[audits.offsets],
    )


def _summarize_conversation(segments: Iterable[dict]) -> Iterator[dict]:
    """Aggregate segments in one streaming pass, including faults at segment boundaries."""
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    gaps = 0
    audits = []
    digest = sha256()
    separator = b""
    last_role = None
    last_turn = None
    for segment in segments:
        for name in _COUNT_COLUMNS:
            counts[name] += segment[name]
        audits.append(segment["audit"])
        if last_role is not None:
            counts["illegal"] += not _ALLOWED_TRANSITIONS[
                last_role, segment["first_role"]
            ]
        last_role = segment["last_role"]
        if segment["n_numbers"]:
            gaps += (
                segment["last_turn"] - segment["first_turn"] + 1 - segment["n_numbers"]
            )
            gaps += (
                0
                if last_turn is None
                else max(segment["first_turn"] - last_turn - 1, 0)
            )
            last_turn = segment["last_turn"]
        if segment["repaired"]:
            digest.update(separator + segment["repaired"])
            separator = b"\n"
    yield {
        "conv_id": segment["conv_id"],
        "gaps": min(gaps, _MAX_LONG),
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _partition_by_conversation(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")


def _map_conversations(
    segments: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each conversation's stream of segments, which must be contiguous."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            row
            for _, group in groupby(rows, itemgetter("conv_id"))
            for row in func(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield {name: [row[name] for row in chunk] for name in chunk[0]}

    return map_batches(segments, process_partition, schema)


def _append_end_symbol() -> Column:
    return array_append("symbols", lit(END).cast("tinyint"))


def _conv_id_ddl(df: DataFrame) -> str:
    return f"conv_id {df.select('conv_id').dtypes[0][1]}"


def _to_sequences(symbols: pa.ListArray) -> Texts:
    values, offsets = arrays.flattened(symbols)
    return Texts(values.to_numpy().astype(np.uint8), offsets)


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes. All nulls share one code."""
    return values.dictionary_encode("encode").indices.to_numpy().astype(np.int64)
