"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

The automaton indexes every word n-gram of every normalised benchmark item, so a single pass over a
normalised document finds all matches. It is broadcast to avoid shuffling the corpus.
"""

import math
from functools import partial, reduce
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    flatten,
    pmod,
    size,
    xxhash64,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.arrays import Spans, Texts
from anteroom.llm.tasks import Columns, with_computed
from anteroom.llm.word_automaton import BYTES_PER_WORD, WordAutomaton

# Words consist of digits, lowercase letters and any non-ASCII bytes.
_IS_WORD_BYTE = np.isin(
    np.arange(256), [*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)]
)

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_words {corpus.SPANS_TYPE}, hit_spans {corpus.SPANS_TYPE}, "
    "item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    fields: tuple[str, ...] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 2**28,
) -> DataFrame:
    """Find every match of ``window_words`` consecutive words from a benchmark item.

    ``items`` has an ``item_id`` and the text columns in ``fields``, such as a question and its
    answer. A field shorter than the window is matched as a whole. Matching ignores ASCII case and
    treats non-alphanumeric ASCII characters as word separators.

    Adds ``n_words``, ``n_hit`` (the number of matched words), ``hit_words`` (their maximal ranges),
    ``hit_spans`` (the same ranges in code points of the original text), ``item_ids`` (the sorted
    ids of the matched items, as strings) and ``contaminated``.

    Each Python worker loads the automaton. The default ``automaton_bytes`` fits 5.6 million words,
    or about 35 MB of items. Raise it as far as memory allows: larger benchmarks are sharded across
    several automata, which gives the same result but takes one sequential scan per shard.

    Null or blank text has no words, and long text is not truncated. Rows are scanned independently,
    so ids and duplicate rows have no effect. Duplicate items count once, and an item with a null id
    still matches but is omitted from ``item_ids``. Empty ``docs`` returns no rows, and empty
    ``items`` produces no hits. Other columns are preserved unless an added column has the same name.
    """
    if not 0 < window_words < 2**15:
        raise ValueError("window_words must be from 1 to 32,767")
    hashed_items = _hash_item_words(items, fields)
    n_words = hashed_items.agg(F.sum(size("words"))).first()[0] or 1
    n_shards = math.ceil(n_words * BYTES_PER_WORD / automaton_bytes)

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = hashed_items.where(
            pmod(xxhash64("item_id", "words"), n_shards) == shard
        )
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard_items.toArrow(), window_words)
        )

    scan = partial(_scan, broadcast_index(0))
    if n_shards == 1:
        scanned = with_computed(docs, scan, _HITS_SCHEMA, "text")
    else:
        shard_hits = [
            _find_hits(docs, broadcast_index(shard)) for shard in range(1, n_shards)
        ]
        agg_exprs = [
            flatten(collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
        ]
        earlier_hits = (
            reduce(DataFrame.unionByName, shard_hits).groupBy("doc").agg(*agg_exprs)
        )
        scanned = corpus.with_findings(docs, earlier_hits, scan, _HITS_SCHEMA)
    return scanned.withColumn("contaminated", col("n_hit") > 0)


class _BenchmarkIndex:
    """An automaton over benchmark fields, whose labels are indices into the sorted ``item_ids``."""

    def __init__(self, fields: pa.Table, length: int):
        ids = fields["item_id"].combine_chunks()
        self.item_ids = ids.unique().drop_null().sort()
        labels = (
            pc.index_in(ids, self.item_ids).fill_null(len(self.item_ids)).to_numpy()
        )
        hashes, offsets = arrays.flattened(fields["words"].combine_chunks())
        self.automaton = WordAutomaton(hashes.to_numpy(), offsets, labels, length)

    def items(self, patterns: np.ndarray) -> list[str]:
        """Return the ids of the items that contain any of the patterns."""
        labels = self.automaton.labels(patterns)
        return self.item_ids.take(labels[labels < len(self.item_ids)]).to_pylist()


@corpus.step
def _hash_item_words(items: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return the hashed ``words`` of each distinct field value per ``item_id``."""

    def hash_words(column: pa.Array) -> Columns:
        words, hashes = _tokenize_and_hash(Texts.of(column))
        return {"words": arrays.to_list_array(hashes, words.offsets)}

    item_id = col("item_id").cast("string")
    texts = items.select(item_id, explode(array(*fields)).alias("field")).distinct()
    return with_computed(texts, hash_words, "words array<long>", "field").drop("field")


def _find_hits(docs: DataFrame, automaton: Broadcast) -> DataFrame:
    scanned = with_computed(
        corpus.select_keyed_text(docs), partial(_scan, automaton), _HITS_SCHEMA, "text"
    )
    hits = corpus.written(
        scanned.where("n_hit > 0").select("doc", "hit_words", "item_ids")
    )
    automaton.destroy()
    return hits


def _tokenize_and_hash(texts: Texts) -> tuple[Spans, np.ndarray]:
    """Return each word's span in the original text and the hash used to match it."""
    lowercased = arrays.lower_ascii(texts)
    words = Spans.where(_IS_WORD_BYTE.take(lowercased.data), texts.offsets)
    return words, lowercased.hashes(words).view(np.int64)


def _scan(
    shared: Broadcast,
    column: pa.Array,
    earlier_words: pa.Array | None = None,
    earlier_items: pa.Array | None = None,
) -> Columns:
    index, texts = shared.value, Texts.of(column)
    words, hashes = _tokenize_and_hash(texts)
    matches, patterns = index.automaton.occurrences(hashes, words.offsets)

    hit_mask = matches.mask(len(hashes))
    item_ids = [set() for _ in range(len(column))]
    if earlier_words is not None:
        hit_mask |= Spans.of(earlier_words, words.offsets).mask(len(hit_mask))
        item_ids = [set(ids or ()) for ids in earlier_items.to_pylist()]
    for row in np.flatnonzero(np.diff(matches.offsets)):
        item_ids[row].update(
            index.items(patterns[matches.offsets[row] : matches.offsets[row + 1]])
        )

    hit_ranges = Spans.where(hit_mask, words.offsets)
    byte_offsets = (
        words.starts[hit_ranges.starts],
        words.ends[hit_ranges.ends - 1],
        texts.offsets,
    )
    char_starts, char_ends, char_offsets = map(texts.characters_before, byte_offsets)
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": arrays.segment_sums(
            hit_ranges.ends - hit_ranges.starts, hit_ranges.offsets
        ),
        "hit_words": hit_ranges.column(words.offsets),
        "hit_spans": Spans(char_starts, char_ends, hit_ranges.offsets).column(
            char_offsets
        ),
        "item_ids": pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    }
