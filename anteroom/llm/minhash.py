"""Cluster near-duplicate documents with circulant MinHash (Li and Li, 2021).

One permutation maps a document's shingles to positions on a ring. A second, circularly shifted once
per coordinate, produces the whole signature. Documents that match on a signature band share an LSH
bucket, and every link is verified against the full shingle sets.

Buckets are never truncated or expanded into all pairs:

1. Identical shingle sets are deduplicated.
2. Buckets with the same centre (most connected member) form one neighbourhood. Each document is
   compared with a single centre, which connects most of any cluster of duplicates.
3. Neighbourhoods that still contain several components are resolved exactly. Tiles of bounded size
   compare the outsiders (documents outside the largest component) with all other members.
4. Where one component's neighbourhoods have many outsiders in total, as happens with a template or
   a common passage, they are merged into one large neighbourhood (``crowds`` in the code). A prefix
   filter (Xiao et al., 2008) prunes documents that cannot reach the threshold with a member of
   another component. The rest are sent to their tiles as only their symmetric difference from the
   centre, since two sets have the same symmetric difference as these differences do.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.arrays import RollingHash, Texts
from anteroom.llm.overlaps import iter_overlap_counts
from anteroom.llm.tasks import Columns, map_groups, with_computed
from anteroom.operators.graph import connected_components
from anteroom.operators.joins import lookup

# Number of positions on the permutation ring.
PERMUTATION_SIZE = 2**22

# A tile is a pair of blocks. Block size is the shingle count per partition, clipped to this range.
BLOCK_SHINGLES = (50_000, 400_000)
_SHINGLES_PER_ROW = 400
_SHINGLES_PER_DIFFERENCE = 16

# Above this many blocks of outsiders, prefix filtering is cheaper than comparing all their tiles.
CROWDED_BLOCKS = 16

_SHINGLES_PER_PASS = 256
_MATRIX_CELLS = 2**22

_LINKS_SCHEMA = "doc struct<id: long, tie: long>, component struct<id: long, tie: long>"

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Documents are linked at a Jaccard similarity of ``percent`` or more.

    Each band has ``band_rows`` coordinates. The number of bands is chosen so that a pair exactly at
    the threshold has a false negative probability of at most ``max_miss``.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 7
    max_miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles and bands cannot be empty, and percent is from 1 to 100"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.max_miss, band_miss_prob)) if band_miss_prob else 1
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and a ``kept`` flag.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than one
    shingle becomes a single shingle. Each cluster is a connected component of the similarity graph
    and takes the id of its first document, which is the one kept.

    A null or blank text has no shingles and forms its own cluster. Long texts are not truncated.
    See ``corpus`` for the handling of null ids, duplicate ids and duplicate rows; a cluster whose
    ids are all null has a null ``component_id``. Empty input gives empty output. Other columns are
    preserved unless an added column has the same name.
    """
    joined, findings_col = corpus.join_findings(
        docs, _cluster_documents(corpus.select_keyed_text(docs), similarity)
    )
    findings = col(findings_col)
    return joined.withColumns(
        {
            "n_shingles": findings["n_shingles"],
            "component_id": corpus.document_id(findings["component"]),
            "kept": findings["component"] == findings["doc"],
        }
    ).drop(findings_col)


def drop_near_duplicates(
    docs: DataFrame,
    former: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep the first of ``docs`` in each cluster, even if their shared lines were already removed.

    Line deduplication reduces a near-duplicate to its unique lines, which no longer match anything.
    The earlier versions in ``former`` are therefore clustered along with ``docs``. A row is also
    linked to the former text with the same ``doc_id``, provided that text contains all its lines.
    If several former texts share an id, only one is checked. Texts with no similar document are
    almost never shuffled.

    A row with no id or no matching former text is compared as is, and null or blank texts are kept.
    Long texts are not truncated, and duplicate rows are kept or dropped together. Empty input gives
    empty output. All columns are preserved.
    """
    joined, findings_col = corpus.join_sparse_findings(
        docs, _find_duplicates_to_drop(docs, former, similarity)
    )
    return joined.where(isnull(findings_col)).drop(findings_col)


@corpus.step
def _find_duplicates_to_drop(
    docs: DataFrame, former: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``doc`` that is not the first in its cluster, ignoring former texts."""
    current_texts, former_texts = (
        corpus.select_keyed_text(df).withColumn("is_former", lit(is_former))
        for df, is_former in [(docs, False), (former, True)]
    )
    clustered = _cluster_documents(
        current_texts.union(former_texts),
        similarity,
        _link_former_versions(docs, former),
    ).where("NOT is_former")
    first = F.min("doc").alias("first")
    size = F.count("*").alias("size")
    first_docs = corpus.written(
        clustered.groupBy("component").agg(first, size).where("size > 1")
    )
    joined = lookup(clustered, first_docs, "component", spread_by="doc", how="inner")
    return joined.where("doc > first").select("doc")


@corpus.step
def _link_former_versions(docs: DataFrame, former: DataFrame) -> DataFrame:
    """Link each shortened ``doc`` to its former text, verified by comparing line hashes."""
    key = corpus.document_key()
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    current_hashes = docs.where(col("text").rlike(r"\S")).select(
        "doc_id", key, line_hashes
    )
    former_hashes = former.where(isnotnull("text")).select("doc_id", key, line_hashes)
    originals = corpus.earliest(
        former_hashes.toDF("doc_id", "origin", "all"), ["doc_id"], "origin", "all"
    )
    join_options = {
        "spread_by": "doc",
        "how": "inner",
        "counted": docs,
        "may_broadcast": False,
    }
    joined = lookup(
        current_hashes.toDF("doc_id", "doc", "left"),
        originals,
        "doc_id",
        **join_options,
    )
    is_shortened = (F.size(array_except("left", "all")) == 0) & (
        col("doc") != col("origin")
    )
    return joined.where(is_shortened).select("doc", col("origin").alias("component"))


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    texts = arrays.lower_ascii(Texts.of(column))
    words = texts.words()
    n_words = np.diff(words.offsets)
    lengths = np.clip(n_words, 1, length)
    counts = n_words - lengths + 1
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = RollingHash(texts.hashes(words)).at(starts, np.repeat(lengths, counts))
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in pairwise(arrays.counts_to_offsets(counts))
    )
    return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes]


def compute_signature(
    shingles: np.ndarray, coordinates: int, seed: int = 0
) -> np.ndarray:
    """Return the MinHash signature: the minimum value for each shift of the second permutation."""
    initial_permutation, shifts = _permutations(coordinates, seed)
    positions = initial_permutation[shingles % PERMUTATION_SIZE]
    signature = np.full(coordinates, PERMUTATION_SIZE, np.int32)
    for start in range(0, len(positions), _SHINGLES_PER_PASS):
        np.minimum(
            signature,
            shifts[positions[start : start + _SHINGLES_PER_PASS]].min(axis=0),
            out=signature,
        )
    return signature


@lru_cache(maxsize=1)
def _permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and each position's values under all shifts of the second."""
    rng = np.random.RandomState(seed)
    first, second = (
        rng.permutation(np.arange(PERMUTATION_SIZE, dtype=np.int32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.append(second, second[: coordinates - 1]), coordinates
    )


def _compute_lsh_buckets(column: pa.Array, similarity: SimilarityConfig) -> Columns:
    sets = shingle_sets(column, similarity.shingle_words)
    bands = similarity.bands
    signatures = [
        compute_signature(shingles, bands * similarity.band_rows, similarity.seed)
        for shingles in sets
    ]
    buckets = arrays.mix64(np.tile(np.arange(1, bands + 1, dtype=np.uint64), len(sets)))
    for row in np.reshape(signatures, (-1, similarity.band_rows)).T:
        buckets = arrays.mix64(buckets + row.astype(np.uint64))
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "set_digest": [sha256(shingles).digest() for shingles in sets],
        "buckets": arrays.to_list_array(
            buckets.view(np.int64), np.arange(len(sets) + 1) * bands
        ),
    }


@corpus.step
def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, twins: DataFrame | None = None
) -> DataFrame:
    """Return ``n_shingles`` and the connected ``component`` of each ``doc``.

    ``twins`` holds known links between two versions of a document. If it is given, ``docs`` needs
    an ``is_former`` column, and current texts are preferred as a shingle set's representative.
    """
    doc_cols = (
        ["doc", "n_shingles"] if twins is None else ["is_former", "doc", "n_shingles"]
    )
    schema = "n_shingles long, set_digest binary, buckets array<long>"
    compute_buckets = partial(_compute_lsh_buckets, similarity=similarity)
    hashed_docs = corpus.written(
        with_computed(docs, compute_buckets, schema, "text").drop("text")
    )
    distinct = corpus.written(
        corpus.earliest(
            hashed_docs.where("n_shingles > 0"), ["set_digest"], *doc_cols, "buckets"
        )
    )
    members = _assign_neighbourhoods(
        distinct, _shared if twins is None else _shared_buckets_excluding_versions
    )
    candidate_keys = members.select("doc").distinct()
    texts = corpus.written(
        corpus.among(docs.select("doc", "text"), candidate_keys).distinct()
    )

    centre_links = _verify_candidates(
        _pair_with_centres(members), texts, similarity, _links_to_centres
    )
    links = centre_links.unionByName(
        _find_outsider_links(
            _assign_components(members, centre_links), texts, similarity
        )
    )
    if twins is not None:
        representatives = distinct.select("set_digest", col("doc").alias("component"))
        exact_matches = lookup(
            hashed_docs, representatives, "set_digest", spread_by="doc", how="inner"
        )
        links = links.unionByName(twins).unionByName(
            exact_matches.select("doc", "component")
        )
    components = connected_components(links.toDF("a", "b")).withColumnRenamed(
        "node", "doc"
    )

    set_components = _assign_components(
        distinct.select("set_digest", "doc"), components
    ).drop("doc")
    labelled = lookup(hashed_docs, set_components, "set_digest", spread_by="doc")
    return labelled.select(*doc_cols, _component_or_self()).distinct()


def _shared(entries: DataFrame) -> DataFrame:
    """Return each ``bucket`` with more than one member, and its member ``count``."""
    return entries.groupBy("bucket").count().where("count > 1")


def _shared_buckets_excluding_versions(entries: DataFrame) -> DataFrame:
    """Like ``_shared``, but exclude buckets containing only a document and its own former text.

    Most shortened documents are still similar to their former text, and comparing all those pairs
    would shuffle much of the corpus. To detect them with a single sum, a current text is weighted
    1 plus a small epsilon hashed from its id, and a former text 1 minus that epsilon. Only the two
    versions of the same id sum to exactly 2.
    """
    epsilon = (pmod(xxhash64("doc.id"), 2**40) + 1) / 2**48
    weight = when(col("is_former"), 1 - epsilon).otherwise(1 + epsilon)
    buckets = entries.groupBy("bucket").agg(F.sum(weight).alias("weight"))
    count = F.round("weight").cast("long").alias("count")
    return buckets.where("weight > 1.5 AND weight != 2").select("bucket", count)


@corpus.step
def _assign_neighbourhoods(
    distinct: DataFrame, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each ``doc`` to the ``centre`` of each of its buckets.

    The centre is the member with the highest degree, measured as the total size of its buckets.
    """
    exploded = distinct.withColumn("bucket", explode("buckets"))
    entries = exploded.select("doc", "n_shingles", "bucket")
    shared_buckets = corpus.written(choose(exploded))
    members = corpus.written(
        lookup(entries, shared_buckets, "bucket", spread_by="doc", how="inner")
    )
    with_degree = members.withColumn(
        "mates", F.sum("count").over(Window.partitionBy("doc"))
    )
    most_central = F.max(struct("mates", "doc")).alias("centre")
    centres = corpus.written(with_degree.groupBy("bucket").agg(most_central))
    with_centres = lookup(members, centres, "bucket", spread_by="doc", how="inner")
    return with_centres.select("centre", "doc", "n_shingles").distinct()


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Build one tile per document, pairing it with its highest-degree centre."""
    pairs = (
        members.groupBy(col("doc").alias("follower"))
        .agg(F.max("centre")["doc"].alias("centre"))
        .where(col("follower") != col("centre"))
        .withColumn("doc", explode(array("follower", "centre")))
    )
    return pairs.select(
        xxhash64("follower").alias("tile"),
        "doc",
        col("doc").alias("component"),
        (col("doc") == col("follower")).alias("outsider"),
    )


def _find_outsider_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Link documents outside a neighbourhood's largest component to its other similar members."""
    members = corpus.written(members)
    mixed = _find_mixed_neighbourhoods(members, col("n_shingles") + _SHINGLES_PER_ROW)
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_weight = mixed.agg(F.sum(col("inside") + col("outside"))).first()[0] or 0
    block_size = int(np.clip(total_weight // n_partitions, *BLOCK_SHINGLES))

    def link_by_full_text(neighbourhoods: DataFrame) -> DataFrame:
        tiles = corpus.written(_build_tiles(members, neighbourhoods, block_size))
        return _verify_candidates(tiles, texts, similarity, _spanning_links)

    outsider_weights = mixed.groupBy("largest").agg(F.sum("outside").alias("outside"))
    skewed_components = outsider_weights.where(
        col("outside") > CROWDED_BLOCKS * block_size
    ).select("largest")
    if skewed_components.isEmpty():
        return link_by_full_text(mixed)
    skewed, non_skewed = (
        lookup(mixed, skewed_components, "largest", spread_by="centre", how=how)
        for how in ("semi", "anti")
    )
    skewed_members = lookup(members, skewed, "centre", spread_by="doc", how="inner")
    skewed_members = skewed_members.withColumn("centre", col("largest"))[
        members.columns
    ].distinct()
    return link_by_full_text(non_skewed).unionByName(
        _link_large_neighbourhoods(skewed_members, texts, similarity)
    )


def _build_tiles(
    members: DataFrame, neighbourhoods: DataFrame, block_size: int, *extra_cols: str
) -> DataFrame:
    """Build tiles that pair each outsider with all other members of its neighbourhood."""
    joined = lookup(members, neighbourhoods, "centre", spread_by="doc", how="inner")
    n_inside_blocks, n_outside_blocks = (
        ceil(col(side) / block_size) for side in ("inside", "outside")
    )
    is_outsider = col("component") != col("largest")
    doc_hash = xxhash64("doc")
    block = when(is_outsider, pmod(doc_hash, n_outside_blocks)).otherwise(
        n_outside_blocks + pmod(doc_hash, n_inside_blocks)
    )
    partner_blocks = sequence(
        lit(0), n_outside_blocks + when(is_outsider, n_inside_blocks).otherwise(0) - 1
    )
    tile = xxhash64("centre", least(block, "partner"), greatest(block, "partner"))
    return joined.withColumn(
        "partner", explode(array_remove(partner_blocks, block))
    ).select(
        tile.alias("tile"),
        "doc",
        "component",
        is_outsider.alias("outsider"),
        *extra_cols,
    )


@corpus.step
def _link_large_neighbourhoods(
    crowds: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links in large neighbourhoods using each member's ``difference`` from its centre."""
    candidates = corpus.step(_apply_prefix_filter)(
        corpus.written(crowds), texts, similarity
    )
    centres = corpus.among(
        texts, candidates.select(col("centre").alias("doc")).distinct()
    )
    centres = corpus.written(centres.toDF("centre", "centre_text"))
    can_broadcast = not corpus.has_broadcast_risk(centres)
    join_options = {
        "spread_by": "doc",
        "counted": candidates,
        "may_broadcast": can_broadcast,
    }
    joined = lookup(
        _join_texts(candidates, texts, spread_by="centre"),
        centres,
        "centre",
        **join_options,
    )

    compute_diffs = partial(_diff_against_centres, similarity=similarity)
    schema = "difference array<long>, excess long"
    input_cols = ["text", "centre_text"]
    members = corpus.written(
        with_computed(joined, compute_diffs, schema, *input_cols).drop(*input_cols)
    )
    mixed = _find_mixed_neighbourhoods(
        members, F.size("difference") + _SHINGLES_PER_DIFFERENCE
    )
    tiles = _build_tiles(
        members.hint("merge"), mixed, BLOCK_SHINGLES[1], "difference", "excess"
    )

    def find_links(rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        return _links_to_columns(
            rows,
            _spanning_links(
                rows, _find_similar_pairs_from_diffs(rows, offsets, similarity)
            ),
        )

    return map_groups(
        tiles.drop("doc"), "tile", find_links, _LINKS_SCHEMA, sized_by="difference"
    )


def _diff_against_centres(
    texts: pa.Array, centres: pa.Array, similarity: SimilarityConfig
) -> Columns:
    """Return each shingle set's symmetric ``difference`` from its centre, and its ``excess``.

    Two sets are similar if ``100 + percent`` times the size of their symmetric difference is at
    most ``100 - percent`` times the sum of their sizes. The excess is how far one set's weighted
    difference exceeds its own share of that bound.
    """
    centres, length = centres.dictionary_encode(), similarity.shingle_words
    sets = shingle_sets(texts, length)
    centre_sets = shingle_sets(centres.dictionary, length)
    differences = [
        np.setxor1d(shingles, centre_sets[centre], assume_unique=True).view(np.int64)
        for shingles, centre in zip(sets, centres.indices.to_pylist())
    ]
    excess = [
        (100 + similarity.percent) * len(difference)
        - (100 - similarity.percent) * len(shingles)
        for shingles, difference in zip(sets, differences)
    ]
    return {"difference": pa.array(differences, pa.list_(pa.int64())), "excess": excess}


def _find_similar_pairs_from_diffs(
    rows: pa.RecordBatch, tiles: np.ndarray, wanted: SimilarityConfig
) -> Iterator[Pairs]:
    """Yield (outsider, member) row indices where the differences' overlap offsets their excess."""
    for start, stop in pairwise(tiles):
        tile = rows[start:stop]
        shingles, offsets = arrays.flattened(tile["difference"])
        excess = tile["excess"].to_numpy()
        outsiders = np.flatnonzero(tile["outsider"].to_numpy(zero_copy_only=False))
        for probes, overlap in iter_overlap_counts(
            shingles.to_numpy(), offsets, outsiders
        ):
            overlap *= 2 * (100 + wanted.percent)
            overlap -= excess
            probe_idx, match_idx = np.divmod(
                np.flatnonzero(overlap >= excess[probes, None]), len(excess)
            )
            yield start + probes[probe_idx], start + match_idx


@corpus.step
def _find_mixed_neighbourhoods(members: DataFrame, shingles: Column) -> DataFrame:
    """Return the neighbourhoods that contain more than one component.

    Each row has the ``largest`` component and the shingle totals ``inside`` and ``outside`` it.
    """
    weight = F.sum(shingles).alias("weight")
    return (
        members.groupBy("centre", "component")
        .agg(weight)
        .groupBy("centre")
        .agg(
            F.max(struct("weight", "component"))["component"].alias("largest"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        .where("outside > 0")
    )


def _apply_prefix_filter(
    crowds: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match a member of another component in their neighbourhood.

    With shingles sorted rarest first, the overlap of two sets is bounded by either set's suffix
    length (``rest``) from their first shared shingle. That shingle must therefore be in the prefix
    of both sets.
    """

    def compute_shingles(column: pa.Array) -> Columns:
        sets = shingle_sets(column, similarity.shingle_words)
        return {
            "shingles": pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )
        }

    with_texts = _join_texts(crowds, texts, spread_by="centre")
    with_shingles = with_computed(
        with_texts, compute_shingles, "shingles array<long>", "text"
    )
    exploded = (
        corpus.written(with_shingles.drop("text"))
        .select(*crowds.columns, explode("shingles").alias("shingle"))
        .withColumn("shingle", xxhash64("centre", "shingle"))
    )
    size = col("n_shingles")
    suffix_length = col("rest")
    percent = similarity.percent
    frequency_window = Window.partitionBy("centre", "doc").orderBy(
        desc("count"), "shingle"
    )
    prefixes = corpus.written(
        lookup(
            exploded,
            corpus.written(exploded.groupBy("shingle").count()),
            "shingle",
            spread_by="doc",
        )
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where((100 * suffix_length >= percent * size) & (col("count") > 1))
    )
    spans_components = (F.min("component") != F.max("component")).alias("across_groups")
    shingle_stats = prefixes.groupBy("shingle").agg(
        spans_components, F.min(size).alias("smallest")
    )
    joined = lookup(
        prefixes,
        corpus.written(shingle_stats.where("across_groups")),
        "shingle",
        spread_by="doc",
    )
    can_reach_threshold = (100 + percent) * suffix_length >= percent * (
        size + col("smallest")
    )
    return joined.where(can_reach_threshold)[crowds.columns].distinct()


@corpus.step
def _verify_candidates(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    choose: Callable[..., Pairs],
) -> DataFrame:
    """Return the ``doc`` to ``component`` links that ``choose`` selects from the verified pairs."""

    def find_links(rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        return _links_to_columns(
            rows, choose(rows, _find_similar_pairs(rows, offsets, similarity))
        )

    with_texts = _join_texts(tiles, texts, spread_by="tile")
    return map_groups(with_texts, "tile", find_links, _LINKS_SCHEMA, sized_by="text")


def _links_to_columns(rows: pa.RecordBatch, links: Pairs) -> Columns:
    return {
        name: rows["component"].take(indices)
        for name, indices in zip(["doc", "component"], links)
    }


def _join_texts(rows: DataFrame, texts: DataFrame, spread_by: str) -> DataFrame:
    can_broadcast = not corpus.has_broadcast_risk(texts)
    return lookup(
        rows,
        texts,
        "doc",
        spread_by=spread_by,
        how="inner",
        may_broadcast=can_broadcast,
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, tiles: np.ndarray, wanted: SimilarityConfig
) -> Iterator[Pairs]:
    """For each tile, yield the (outsider, member) row indices that meet the Jaccard threshold."""
    sets = shingle_sets(rows["text"], wanted.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    is_outsider = rows["outsider"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(tiles):
        probes = np.flatnonzero(is_outsider[start:stop])
        intersection_sizes = _count_intersections(sets[start:stop], probes)
        intersection_sizes[np.arange(len(probes)), probes] = 0
        union_sizes = (
            sizes[start + probes, None] + sizes[start:stop] - intersection_sizes
        )
        probe_idx, match_idx = np.nonzero(
            100 * intersection_sizes >= wanted.percent * union_sizes
        )
        yield start + probes[probe_idx], start + match_idx


def _links_to_centres(_: pa.RecordBatch, similar: Iterator[Pairs]) -> Pairs:
    members, centres = map(np.concatenate, zip(*similar))
    is_first = arrays.run_start_mask(members)
    return members[is_first], centres[is_first]


def _spanning_links(rows: pa.RecordBatch, similar: Iterator[Pairs]) -> Pairs:
    """Return a spanning forest that connects the same components as the full set of pairs."""
    keys = np.column_stack(rows["component"].flatten())
    _, first_rows, labels = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_rows))
    for left, right in similar:
        roots = _union_components(roots, labels[left], labels[right])
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return first_rows[merged], first_rows[roots[merged]]


def _count_intersections(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Count the shingles each probe shares with every other set, using matrix multiplication."""
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freq > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared
    ]
    columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(doc_freq > 1)
    chunk_size = _MATRIX_CELLS // len(sets)

    intersection_sizes = np.zeros((len(probes), len(sets)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence[probes] @ incidence.T).astype(np.int64)
    return intersection_sizes


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each component's root (smallest member)."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc", "left").withColumn(
        "component", _component_or_self()
    )


def _component_or_self() -> Column:
    return coalesce("component", "doc").alias("component")
