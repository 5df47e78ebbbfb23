"""Extract the main text of web pages using a per-host suffix array.

Each page is parsed once. The token streams of a host's pages are concatenated and their suffixes
sorted. Adjacent suffixes that share a long prefix across many distinct pages identify the host's
template, and blocks covered by these maximal repeats are removed. Repetition cannot detect adverts
or comments that differ on every page, so the remaining blocks are also filtered by their markup.

A host too large for one task is split into sections, each with its own suffix array. The extent of
a repeat then depends on the other sections, so each reports page counts for its minimum-length runs
(token n-grams). Runs with enough support across the host cover exactly the same tokens as the
host's maximal repeats.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from anteroom.llm import arrays, corpus
from anteroom.llm.markup import Block, Region
from anteroom.llm.parsed_pages import PAGE_COLUMNS, PARSED_SCHEMA, TokenStream, parse
from anteroom.llm.tasks import Columns, arrow_schema, with_computed
from anteroom.operators.joins import lookup
from anteroom.session import using_defaults

# A host with more HTML than this is split evenly into sections, each with its own suffix array.
SECTION_BYTES = 2**21

# Process sections in waves so only part of their shuffle data is on disk alongside the parsed pages.
_TASK_WAVES = 2

# If at most this fraction of a page's main text is unique, it is a near-duplicate, not template.
_LEAST_LEFT, _LEAST_LEFT_MARKED = 0.05, 0.5

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"
_PAGE_OVERHEAD = 2**13
_SECTION_KEY = ["host", "section"]
_EXTRACTED_SCHEMA = "text string, n_template_blocks long, n_markup_blocks long"
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

Ranges = tuple[np.ndarray, np.ndarray]
_EMPTY_RANGES = np.zeros(0, np.int64), np.zeros(0, np.int64)


@dataclass(frozen=True)
class SupportThreshold:
    """The minimum count and fraction of a host's distinct pages that must contain a template run."""

    pages: int
    share: float

    def is_met(self, pages: Column, total: Column) -> Column:
        """Return whether ``pages`` out of ``total`` meets the threshold."""
        return (pages >= max(self.pages, 2)) & (pages >= self.share * total)

    def least_pages(self, total: int) -> int:
        """Return the minimum number of pages out of ``total`` that meets the threshold."""
        return max(self.pages, 2, ceil(self.share * total))


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for template detection.

    A block is template if repeats of at least ``min_tokens`` tokens cover ``min_cover`` of it.
    Articles quote and copy one another, so a repeat inside explicitly marked main content needs
    higher support and is removed only if most of that content remains.
    """

    min_tokens: int = 6
    min_cover: float = 0.7
    support: SupportThreshold = SupportThreshold(2, 0.4)
    support_in_article: SupportThreshold = SupportThreshold(5, 0.75)

    @property
    def supports(self) -> tuple[SupportThreshold, SupportThreshold]:
        """The general and in-article support thresholds."""
        return self.support, self.support_in_article


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each row.

    ``n_template_blocks`` counts the blocks removed as template, and ``n_markup_blocks`` counts
    those removed based on markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Pages with the same text outside their boilerplate count as one. Support is
    computed across the whole host, so ``section_bytes`` limits the work per task without affecting
    the result.

    Null or empty HTML produces empty text, and long HTML is not truncated. Rows without a URL are
    grouped as a separate host. Ids have no effect, and duplicate rows are preserved. Empty input
    returns no rows. Other columns are ignored.
    """
    parsed = _parse_pages(pages)
    host_sizes = corpus.written(parsed.groupBy("host").agg(F.sum("size").alias("size")))
    section_counts = host_sizes.select(
        "host", F.ceil(col("size") / section_bytes).alias("sections")
    )
    large_hosts = corpus.written(section_counts.where("sections > 1"))
    join_large_hosts = partial(
        lookup, parsed.hint("merge"), large_hosts, "host", spread_by="row"
    )

    # Sorting costs far more than reading, so keep partitions no larger than those of a file scan.
    spark = pages.sparkSession
    total_bytes = host_sizes.agg(F.sum("size")).first()[0] or 0
    n_partitions = (
        total_bytes // spark._jconf.filesMaxPartitionBytes()
        + spark.sparkContext.defaultParallelism
    )
    extracted = _extract_single_section_hosts(
        join_large_hosts(how="left_anti"), rules, n_partitions
    )
    if large_hosts.isEmpty():
        return extracted
    return extracted.union(
        _extract_multi_section_hosts(join_large_hosts(how="inner"), rules, n_partitions)
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and materialise each page with its host, size, HTML hash (``page``) and ``row`` hash."""
    html = make_valid_utf8("html")
    with_metadata = pages.select(
        "page_id",
        "url",
        html.alias("html"),
        coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host"),
        (zeroifnull(octet_length(html)).cast("long") + _PAGE_OVERHEAD).alias("size"),
        xxhash64(html).alias("page"),
        xxhash64("page_id", "url", html).alias("row"),
    )
    with using_defaults(pages.sparkSession, _COMPRESSION_CONF):
        return corpus.written(
            with_computed(with_metadata, parse, PARSED_SCHEMA, "html").drop("html")
        )


def _extract_single_section_hosts(
    parsed: DataFrame, rules: TemplateRules, n_partitions: int
) -> DataFrame:
    """Extract main text for hosts that fit in one section, using one suffix array per host."""
    id_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in parsed.select("page_id", "url").dtypes
    )
    batch_schema = arrow_schema(schema := f"{id_schema}, {_EXTRACTED_SCHEMA}")

    def extract_host(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        rows = rows.sort_by([("digest", "ascending"), ("page", "ascending")])
        is_representative = arrays.run_start_mask(
            rows["digest"].to_numpy(zero_copy_only=False)
        )
        stream = TokenStream(rows["tokens"])
        n_distinct = int(is_representative.sum())
        thresholds = [support.least_pages(n_distinct) for support in rules.supports]
        repeats = [_EMPTY_RANGES] * len(thresholds)
        if min(thresholds) <= n_distinct:
            suffixes = stream.suffixes(is_representative)
            repeats = [
                suffixes.maximal_repeats(rules.min_tokens, min_pages)
                for min_pages in thresholds
            ]
        texts = _strip_repeats(stream, rows["blocks"], rows["elements"], repeats, rules)
        yield pa.record_batch(
            {"page_id": rows["page_id"], "url": rows["url"], **texts}, batch_schema
        )

    pages = parsed.select("page_id", "url", "host", "digest", "page", *PAGE_COLUMNS)
    return (
        pages.repartition(n_partitions, "host")
        .groupBy("host")
        .applyInArrow(extract_host, schema)
    )


def _extract_multi_section_hosts(
    parsed: DataFrame, rules: TemplateRules, n_partitions: int
) -> DataFrame:
    """Extract main text for hosts with multiple ``sections``, using one shared template per host."""
    sectioned = parsed.withColumn("section", pmod("row", "sections"))
    partitioned = sectioned.select(*_SECTION_KEY, "page", "tokens").repartition(
        n_partitions, *_SECTION_KEY
    )
    candidates = partitioned.join(
        _select_representative_pages(sectioned).hint("merge"), _SECTION_KEY
    )
    representatives = candidates.where(array_contains("originals", col("page"))).drop(
        "originals"
    )
    templates = _detect_templates(representatives, rules)
    can_broadcast = not corpus.has_broadcast_risk(templates)
    joined = lookup(
        parsed, templates, "host", spread_by="row", may_broadcast=can_broadcast
    )
    extract = partial(_strip_template_runs, rules=rules)
    extracted = with_computed(
        joined, extract, _EXTRACTED_SCHEMA, *PAGE_COLUMNS, "repeated", "widespread"
    )
    return extracted.select("page_id", "url", *arrow_schema(_EXTRACTED_SCHEMA).names)


@corpus.step
def _select_representative_pages(placed: DataFrame) -> DataFrame:
    """Deduplicate pages by host and text digest, and collect their HTML hashes per section."""
    deduplicated = corpus.earliest(placed, ["host", "digest"], "page", "section")
    return deduplicated.groupBy(*_SECTION_KEY).agg(
        collect_list("page").alias("originals")
    )


@corpus.step
def _detect_templates(dealt: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return, per ``host``, the run hashes that meet the general and the in-article threshold.

    Most runs occur on only one page, so the first pass prunes each section's rare runs, which gives
    lower and upper bounds on each count. If the bounds are inconclusive for any run, its host is
    recounted without pruning.
    """
    supports = rules.supports
    lower_bound = col("pages")
    upper_bound = col("at_most")
    total = col("total")
    # A run that is pruned in every section has at most half the required page fraction.
    counts = _count_runs(
        dealt, rules.min_tokens, min(support.share for support in supports) / 2
    )
    meets_general, meets_article = (
        support.is_met(lower_bound, total) for support in supports
    )
    met_at_upper_bound = array(
        *(support.is_met(upper_bound, total) for support in supports)
    )
    is_ambiguous = array(meets_general, meets_article) != met_at_upper_bound
    ambiguous_hosts = corpus.written(
        counts.where(is_ambiguous).select("host").distinct()
    )
    if not ambiguous_hosts.isEmpty():
        pages_to_recount = lookup(
            dealt, ambiguous_hosts, "host", spread_by="section", how="left_semi"
        )
        resolved_counts = lookup(
            counts, ambiguous_hosts, "host", spread_by="run", how="left_anti"
        )
        counts = resolved_counts.unionByName(
            _count_runs(pages_to_recount, rules.min_tokens, 0)
        )

    agg_exprs = [
        collect_list(when(is_met, col("run")))
        for is_met in (meets_general, meets_article)
    ]
    by_host = counts.where(meets_general | meets_article).groupBy("host")
    return by_host.agg(*agg_exprs).toDF("host", "repeated", "widespread")


def _count_runs(dealt: DataFrame, run_length: int, prune_fraction: float) -> DataFrame:
    """Bound each run's page count between ``pages`` and ``at_most``, out of its host's ``total``.

    Each section prunes runs found on at most ``prune_fraction`` of its pages. At 0 counts are exact.
    """
    schema = "host string, run long, pages long, rare long"
    batch_schema = arrow_schema(schema)

    def count_section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_by_page: dict[int, str] = {}
        for batch in batches:
            tokens_by_page |= zip(
                batch["page"].to_pylist(), batch["tokens"].to_pylist()
            )
        stream = TokenStream(pa.array(tokens_by_page.values(), pa.large_string()))
        starts, page_counts = stream.suffixes(np.ones(len(tokens_by_page), bool)).runs(
            run_length
        )
        is_frequent = page_counts > (
            cutoff := int(prune_fraction * len(tokens_by_page))
        )
        runs = stream.run_hashes(starts[is_frequent], run_length)
        # The null run is a sentinel that carries the section's total page count.
        runs = [None, *runs.tolist()]
        page_counts = np.append(len(tokens_by_page), page_counts[is_frequent])
        host = pa.repeat(batch["host"][0], len(runs))
        yield pa.record_batch(
            [host, runs, page_counts, np.full(len(runs), cutoff)], batch_schema
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("pages", "rare"))
        return corpus.written(df.groupBy("host", "run").agg(*sums))

    waves = (
        dealt.where(col("section") % _TASK_WAVES == wave) for wave in range(_TASK_WAVES)
    )
    wave_counts = (
        sum_counts(df.groupBy(*_SECTION_KEY).applyInArrow(count_section, schema))
        for df in waves
    )
    counts = sum_counts(reduce(DataFrame.union, wave_counts))
    totals = counts.where(isnull("run")).selectExpr(
        "host", "pages total", "rare all_rare"
    )
    with_totals = lookup(
        counts.where(isnotnull("run")), totals, "host", spread_by="run"
    )
    return with_totals.withColumn(
        "at_most", col("pages") + col("all_rare") - col("rare")
    )


def _strip_template_runs(
    tokens: pa.Array,
    blocks: pa.ListArray,
    elements: pa.ListArray,
    *templates: pa.ListArray,
    rules: TemplateRules,
) -> Columns:
    """Extract main text, given each page's template run hashes for each support threshold."""
    stream = TokenStream(tokens)
    repeats = [
        _find_template_ranges(stream, runs, rules.min_tokens) for runs in templates
    ]
    return _strip_repeats(stream, blocks, elements, repeats, rules)


def _find_template_ranges(
    stream: TokenStream, templates: pa.ListArray, run_length: int
) -> Ranges:
    runs, page_offsets = arrays.flattened(templates)
    if not len(runs):
        return _EMPTY_RANGES
    counts = np.maximum(np.diff(stream.bounds) - run_length + 1, 0)
    starts = arrays.concat_ranges(stream.bounds[:-1], counts)
    is_template = pc.is_in(
        stream.run_hashes(starts, run_length)
        + arrays.parent_indices(arrays.counts_to_offsets(counts)),
        pa.array(runs.to_numpy() + arrays.parent_indices(page_offsets)),
    )
    starts = starts[is_template.to_numpy(zero_copy_only=False)]
    return starts, starts + run_length


def _strip_repeats(
    stream: TokenStream,
    blocks: pa.ListArray,
    elements: pa.ListArray,
    repeats: list[Ranges],
    rules: TemplateRules,
) -> Columns:
    """Extract main text, given the repeated token ranges for each support threshold."""
    prefix_sums = [
        arrays.counts_to_offsets(arrays.covered(stream.bounds[-1], *ranges)).data
        for ranges in repeats
    ]

    def is_covered(block: Block, offset: int) -> Iterator[bool]:
        min_covered = rules.min_cover * (block.end - block.start)
        return (
            sums[offset + block.end] - sums[offset + block.start] >= min_covered
            for sums in prefix_sums
        )

    texts, template_counts, markup_counts = [], [], []
    for offset, page_blocks in zip(
        stream.bounds.tolist(), stream.blocks(blocks, elements)
    ):
        non_template = _drop_template_blocks(
            [(block, *is_covered(block, offset)) for block in page_blocks]
        )
        main_blocks = _select_main_blocks(non_template)
        texts.append("\n".join(block.text for block in main_blocks))
        template_counts.append(len(page_blocks) - len(non_template))
        markup_counts.append(len(non_template) - len(main_blocks))
    return {
        "text": texts,
        "n_template_blocks": template_counts,
        "n_markup_blocks": markup_counts,
    }


def _drop_template_blocks(
    block_coverage: list[tuple[Block, bool, bool]],
) -> list[Block]:
    """Drop template blocks, given whether each block is covered at each support threshold."""
    blocks = [block for block, _, _ in block_coverage]
    if not any(
        meets_general or meets_article
        for _, meets_general, meets_article in block_coverage
    ):
        return blocks
    main_starts = {block.start for block in _select_main_blocks(blocks)}
    template_flags = [
        meets_article if block.region and block.start in main_starts else meets_general
        for block, meets_general, meets_article in block_coverage
    ]
    char_counts, is_marked = [0, 0], False
    for block, is_template in zip(blocks, template_flags):
        if block.start in main_starts:
            char_counts[is_template] += len(block.text)
            is_marked |= block.region > Region.UNMARKED
    is_near_duplicate = char_counts[False] <= (
        _LEAST_LEFT_MARKED if is_marked else _LEAST_LEFT
    ) * sum(char_counts)
    protected = main_starts if is_near_duplicate else ()
    return [
        block
        for block, is_template in zip(blocks, template_flags)
        if not is_template or block.start in protected
    ]


def _select_main_blocks(blocks: list[Block]) -> list[Block]:
    """Select the blocks of the most explicitly marked region that has the title or enough text."""
    content = [
        block
        for block in blocks
        if not block.is_furniture
        and (block.is_title or block.region == Region.ARTICLE or not block.is_links)
    ]
    total_chars = sum(len(block.text) for block in content)
    for region in (Region.ARTICLE, Region.MAIN, Region.NAMED_CONTENT):
        in_region = [block for block in content if block.region >= region]
        has_title = any(block.is_title for block in in_region)
        if (has_title and len(in_region) > 1) or 4 * sum(
            len(block.text) for block in in_region
        ) > total_chars:
            content = [
                block
                for block in content
                if block.region >= region or (block.is_title and not has_title)
            ]
            return (
                content
                if region == Region.ARTICLE
                else _select_blocks_around_title(content)
            )
    return _select_blocks_around_title(content)


def _select_blocks_around_title(blocks: list[Block]) -> list[Block]:
    """Select the blocks of the title's smallest enclosing element with over a third of the text.

    Returns all blocks if there is no such element or not exactly one title.
    """
    titles = [block for block in blocks if block.is_title]
    starts = [block.start for block in blocks]
    char_offsets = [
        0,
        *accumulate(0 if block.is_title else len(block.text) for block in blocks),
    ]
    element = titles[0].element if len(titles) == 1 else None
    while element:
        start, stop = (
            bisect_left(starts, boundary) for boundary in (element.start, element.end)
        )
        if 3 * (char_offsets[stop] - char_offsets[start]) > char_offsets[-1]:
            return blocks[start:stop]
        element = element.outer
    return blocks
