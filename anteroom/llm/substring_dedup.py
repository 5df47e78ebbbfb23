"""Remove repeated word sequences by compacting the corpus's De Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a
text is a walk through the graph. A node is a junction if the walks through it do not all use the
same incoming and outgoing edges. Joining the junctions to the walks splits the walks into maximal
nonbranching paths of any length, as in TwoPaCo (Minkin, Pham and Medvedev, 2017).

Two paths that share an edge are equal, so deduplication runs per path rather than per window.
Node hashes can collide, so each path is read back from its source offsets and counts as a
duplicate only if the SHA-256 of its words matches that of an earlier path.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    lit,
    posexplode,
    size,
    struct,
    xxhash64,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.anchors import (
    Anchored,
    duplicate_window_mask,
    repeated_anchors,
    seed_length,
)
from anteroom.llm.arrays import RollingHash, Spans, Texts
from anteroom.llm.tasks import Columns
from anteroom.operators.joins import lookup


def remove_repeated_words(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``,
    ``removed_spans`` (the maximal ranges of removed word indices) and ``kept_text`` (the remaining
    words joined by single spaces). Sequences are matched against the original input, may overlap
    and never cross document boundaries.

    Null or blank texts have no words, and texts shorter than ``min_words`` keep all their words.
    Long texts are not truncated. See ``corpus`` for the handling of null ids, duplicate ids and
    duplicate rows. Empty input produces empty output. Other columns are preserved unless an output
    column has the same name.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    return corpus.with_findings(
        docs,
        _find_first_occurrences(docs.select("doc_id", "text"), min_words),
        partial(_remove_duplicate_spans, k=min_words),
        f"n_words long, removed_spans {corpus.SPANS_TYPE}, kept_text string",
    )


def find_nonbranching_paths(docs: DataFrame, k: int = 20) -> DataFrame:
    """Return the compacted graph's candidate duplicate paths, one row per path and ``doc``.

    ``start`` and ``end`` give the path's edge range, with each edge indexed by its first word.
    ``digest`` is the SHA-256 of the path's words. Edge cases are handled as in
    ``remove_repeated_words``. Duplicate rows emit their paths once, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return _build_paths(docs, _walks_with_junctions(docs, k), k)


@corpus.step
def _find_first_occurrences(docs: DataFrame, k: int) -> DataFrame:
    """Return the ``walks`` of each ``doc`` and their first-occurrence paths (``firsts``)."""
    walks = _walks_with_junctions(docs, k)
    first_paths = corpus.earliest(
        _build_paths(docs, walks, k), ["digest"], "doc", "start", "end"
    )
    firsts_by_doc = first_paths.groupBy("doc").agg(
        collect_list(struct("start", "end")).alias("firsts")
    )
    return walks.drop("junctions").join(firsts_by_doc, "doc", "left")


@corpus.step
def _walks_with_junctions(docs: DataFrame, k: int) -> DataFrame:
    """Return the ``walks`` over candidate duplicate edges and their ``junctions``, per ``doc``."""
    anchors = repeated_anchors(
        docs, lambda texts: _DeBruijnGraph(texts, k).anchored_edges()
    )
    docs_with_walks = corpus.with_findings(
        docs,
        anchors,
        partial(_trace_walks, k=k),
        "walks array<struct<start: int, end: int, nodes: array<long>>>",
    )
    walks = corpus.written(
        docs_with_walks.select(corpus.document_key().alias("doc"), inline("walks"))
    )

    visits = _explode_node_visits(walks)
    is_branching = (F.min("edges") != F.max("edges")).alias("branching")
    junctions = corpus.written(
        visits.groupBy("node").agg(is_branching).where("branching")
    )
    junction_visits = lookup(
        visits, junctions, "node", spread_by=["doc", "position"], how="left_semi"
    )
    return (
        walks.select("doc", struct("start", "end").alias("walk"))
        .unionByName(
            junction_visits.select("doc", "position"), allowMissingColumns=True
        )
        .groupBy("doc")
        .agg(
            collect_set("walk").alias("walks"),
            collect_set("position").alias("junctions"),
        )
    )


def _explode_node_visits(walks: DataFrame) -> DataFrame:
    """Return one row per ``node`` visit, with a hash of its incoming and outgoing ``edges``."""
    padded = concat(array(lit(0)), "nodes", array(lit(0)))
    steps = arrays_zip(
        *(
            F.slice(padded, start, size("nodes")).alias(name)
            for start, name in enumerate(["before", "node", "after"], 1)
        )
    )
    return walks.select(
        "doc", "start", posexplode(steps).alias("index", "step")
    ).select(
        "doc",
        (col("start") + col("index")).alias("position"),
        "step.node",
        xxhash64("step.before", "step.after").alias("edges"),
    )


def _build_paths(docs: DataFrame, walks: DataFrame, k: int) -> DataFrame:
    schema = "paths array<struct<start: int, end: int, digest: binary>>"
    docs_with_paths = corpus.with_findings(
        docs, walks, partial(_split_and_hash_walks, k=k), schema
    )
    return docs_with_paths.withColumn("doc", corpus.document_key()).select(
        "doc", inline("paths")
    )


class _DeBruijnGraph:
    """De Bruijn graph of a batch of texts, with edges and nodes indexed by their first word."""

    def __init__(self, texts: Texts, k: int):
        words = texts.words()
        self.bounds = words.offsets
        self._rolling = RollingHash(texts.hashes(words))
        self._k = k

    def anchored_edges(self) -> Anchored:
        seed = seed_length(self._k)

        def hash_seeds(start: int, stop: int) -> np.ndarray:
            return self._rolling.at(np.arange(start, stop), seed)

        return Anchored.find(hash_seeds, self.bounds, self._k, seed)

    def nodes(self, walks: Spans) -> pa.ListArray:
        counts = walks.ends - walks.starts + 1
        hashes = self._rolling.at(
            arrays.concat_ranges(walks.starts, counts), self._k - 1
        )
        return arrays.to_list_array(
            hashes.view(np.int64), arrays.counts_to_offsets(counts)
        )


def _trace_walks(column: pa.Array, repeated: pa.Array, k: int) -> Columns:
    graph = _DeBruijnGraph(Texts.of(column), k)
    candidates = graph.anchored_edges().among(repeated).runs
    walks = Spans.where(candidates.mask(graph.bounds[-1]), graph.bounds)
    return {"walks": walks.column(graph.bounds, nodes=graph.nodes(walks))}


def _split_and_hash_walks(
    column: pa.Array, walks: pa.Array, junctions: pa.Array, k: int
) -> Columns:
    """Split the walks at their junctions and hash the words of each resulting path."""
    texts = Texts.of(column)
    words = texts.words()
    bounds = words.offsets
    positions, junction_offsets = arrays.flattened(junctions)
    split_points = np.concatenate(
        [bounds, positions.to_numpy() + bounds[arrays.parent_indices(junction_offsets)]]
    )
    segments = Spans.where(Spans.of(walks, bounds).mask(bounds[-1]), split_points)
    paths = Spans(segments.starts, segments.ends, segments.offsets[: len(bounds)])

    spaced_words = texts.spaced(words)
    content = spaced_words.data.data
    byte_ranges = zip(
        spaced_words.offsets[paths.starts].data,
        spaced_words.offsets[paths.ends + k - 1].data,
    )
    digests = pa.array(
        (sha256(content[start:end]).digest() for start, end in byte_ranges), pa.binary()
    )
    distinct_indices = arrays.first_occurrence_indices(digests, paths.offsets)
    return {
        "paths": paths.only(distinct_indices).column(
            bounds, digest=digests.take(distinct_indices)
        )
    }


def _remove_duplicate_spans(
    column: pa.Array, walks: pa.Array, firsts: pa.Array, k: int
) -> Columns:
    texts = Texts.of(column)
    words = texts.words()
    bounds = words.offsets
    is_duplicate = duplicate_window_mask(
        Spans.of(walks, bounds), Spans.of(firsts, bounds), bounds, k
    )
    kept_words = words.only(np.flatnonzero(~is_duplicate))
    spaced_words = texts.spaced(kept_words)
    joined_text = Texts(
        spaced_words.data, spaced_words.offsets[kept_words.offsets]
    ).column()
    return {
        "n_words": np.diff(bounds),
        "removed_spans": Spans.where(is_duplicate, bounds).column(bounds),
        "kept_text": pc.ascii_rtrim(joined_text.view(pa.large_string()), " "),
    }
