"""Store parsed pages as columns, so HTML is parsed once and only its tokens pass downstream."""

from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from anteroom.llm import arrays
from anteroom.llm.arrays import RollingHash, Texts
from anteroom.llm.markup import Block, Extent, Page, parse_page
from anteroom.llm.page_suffixes import PageSuffixArray
from anteroom.llm.tasks import Columns

# Columns stored per page. Block text is rebuilt from tokens, and only titles need their elements.
PAGE_COLUMNS = ["tokens", "blocks", "elements"]
PARSED_SCHEMA = """
    tokens string,
    blocks array<struct<start: int, end: int, element: int, region: int, marks: int>>,
    elements array<struct<start: int, end: int, outer: int>>,
    digest binary
"""

_TITLE, _LINKS, _FURNITURE = 1, 2, 4
_NO_ELEMENT, _NEVER_CLOSED = -1, 2**31 - 1


def parse(htmls: pa.Array) -> Columns:
    """Parse HTML pages into columns, including a ``digest`` of their non-boilerplate text."""
    pages = [parse_page(html or "") for html in htmls.to_pylist()]
    blocks, elements = zip(*map(_flatten_page, pages))
    texts = (
        "\n".join(block.text for block in page.blocks if not block.is_furniture)
        for page in pages
    )
    return {
        "tokens": pa.array([page.tokens for page in pages], pa.string()),
        "blocks": _tables(blocks, "start", "end", "element", "region", "marks"),
        "elements": _tables(elements, "start", "end", "outer"),
        "digest": [blake2b(text.encode(), digest_size=16).digest() for text in texts],
    }


class TokenStream:
    """The concatenated tokens of a batch of pages. Page ``i`` starts at ``bounds[i]``."""

    def __init__(self, tokens: pa.Array):
        self._texts = Texts.of(tokens)
        self._words = self._texts.words()
        self.bounds = self._words.offsets

    def suffixes(self, counted: np.ndarray) -> PageSuffixArray:
        """Build a suffix array in which only ``counted`` pages contribute to a repeat's support."""
        symbols = pa.array(self._hashes).dictionary_encode().indices.to_numpy()
        return PageSuffixArray(symbols, self.bounds, counted)

    def run_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the token n-grams at ``starts``. Hashes are stable across streams."""
        return self._rolling.at(starts, length).view(np.int64)

    def blocks(self, blocks: pa.ListArray, elements: pa.ListArray) -> list[list[Block]]:
        """Reconstruct each page's parsed blocks from the stored columns."""
        data = self._texts.data.tobytes()
        byte_starts = self._words.starts
        byte_ends = self._words.ends
        pages = []
        for offset, block_rows, element_rows in zip(
            self.bounds.tolist(), _rows(blocks), _rows(elements)
        ):
            extents = {_NO_ELEMENT: None}
            for index, (start, end, parent) in enumerate(element_rows):
                extents[index] = Extent(start, extents[parent], end)
            pages.append(page := [])
            for start, end, element, region, bitmask in block_rows:
                text = data[
                    byte_starts[offset + start] : byte_ends[offset + end - 1]
                ].decode()
                flags = (
                    bitmask & _TITLE > 0,
                    bitmask & _LINKS > 0,
                    bitmask & _FURNITURE > 0,
                )
                page.append(Block(text, start, end, extents[element], region, *flags))
        return pages

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._texts.hashes(self._words)

    @cached_property
    def _rolling(self) -> RollingHash:
        return RollingHash(self._hashes)


def _flatten_page(page: Page) -> tuple[list[tuple], list[tuple]]:
    """Flatten a page into rows for its blocks and its titles' ancestor elements, parents first."""
    index_by_id = {id(None): _NO_ELEMENT}
    blocks = []
    elements = []
    for block in page.blocks:
        element = extent = block.element if block.is_title else None
        unindexed = []
        while id(extent) not in index_by_id:
            unindexed.append(extent)
            extent = extent.outer
        for node in reversed(unindexed):
            index_by_id[id(node)] = len(elements)
            elements.append(
                (node.start, min(node.end, _NEVER_CLOSED), index_by_id[id(node.outer)])
            )
        bitmask = (
            _TITLE * block.is_title
            + _LINKS * block.is_links
            + _FURNITURE * block.is_furniture
        )
        blocks.append(
            (block.start, block.end, index_by_id[id(element)], block.region, bitmask)
        )
    return blocks, elements


def _tables(pages: tuple[list[tuple], ...], *field_names: str) -> pa.ListArray:
    values = np.array([row for rows in pages for row in rows], np.int32).reshape(
        -1, len(field_names)
    )
    structs = arrays.to_struct_array(
        **dict(zip(field_names, np.ascontiguousarray(values.T)))
    )
    return arrays.to_list_array(
        structs, arrays.counts_to_offsets([len(rows) for rows in pages])
    )


def _rows(list_array: pa.ListArray) -> list[list[tuple]]:
    structs, offsets = arrays.flattened(list_array)
    rows = list(zip(*(field.to_numpy().tolist() for field in structs.flatten())))
    return [rows[start:stop] for start, stop in pairwise(offsets)]
