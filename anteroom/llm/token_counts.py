"""Update token counts incrementally, at a cost that scales with edit size rather than text size.

Each document has a segment tree whose leaves are short runs of pre-tokens and whose nodes hold
their subtree's character and token counts. The tree is an ordinary column that can be stored with
the text. An edit re-encodes the affected leaves and updates the sums in their ancestors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, struct, transform

from anteroom.llm import arrays
from anteroom.llm.arrays import Texts
from anteroom.llm.tasks import Columns, with_computed
from anteroom.llm.tokenizer import Tokenizer, get_broadcast_tokenizer

EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"
PIECES_PER_LEAF = 32

# A pre-token boundary depends on fewer than this many characters on either side.
CONTEXT_CHARS = 8

_TREE_SCHEMA = "token_tree struct<chars: array<int>, tokens: array<int>>"

Edit = tuple[int, int, str]
Leaves = tuple[list[int], list[int]]


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, consistent with ``bpe.encode``, and the ``token_tree`` needed for edits.

    Null or empty texts have no tokens. Long texts are not truncated. Rows are counted
    independently, so ids, duplicate rows and nulls in other columns have no effect. Empty input
    produces empty output. Other columns are preserved unless an output column has the same name.
    """
    broadcast_tokenizer = get_broadcast_tokenizer(docs.sparkSession, ranks_path)

    def count_batch(column: pa.Array) -> Columns:
        return _tree_columns(
            [
                _Tree.over(*leaves)
                for leaves in _leaves(broadcast_tokenizer.value, column)
            ]
        )

    return with_computed(
        docs, count_batch, f"n_tokens long, {_TREE_SCHEMA}", make_valid_utf8("text")
    )


def apply_edits(
    counted_docs: DataFrame,
    edits: Column | str = "edits",
    ranks_path: str | None = None,
) -> DataFrame:
    """Apply edits to ``count_tokens`` output, updating ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` is an array of ``start``, ``length`` and ``replacement`` structs, with zero-based
    code point offsets into the original text. Adds ``n_reencoded_chars``, the number of characters
    that were re-encoded. The result can be edited again.

    Edits are applied in order of ``start``, with ties in input order. An edit that overlaps an
    earlier one or is out of bounds is clipped. A null array, edit or start is a no-op, a null
    length is 0 and a null replacement is empty. A null text is treated as empty, and stays null if
    there are no edits. A tree that is null or does not match the text's length is rebuilt. Rows
    are edited independently, so ids and duplicate rows have no effect. Empty input produces empty
    output. Other columns are preserved unless an output column has the same name.
    """
    broadcast_tokenizer = get_broadcast_tokenizer(counted_docs.sparkSession, ranks_path)

    def edit_batch(
        column: pa.Array, tree_column: pa.Array, edit_column: pa.Array
    ) -> Columns:
        rows = zip(
            column.to_pylist(), _read_trees(tree_column), edit_column.to_pylist()
        )
        revisions = [_Revision(*row) for row in rows]
        changed_texts = [
            region.text for revision in revisions for region in revision.regions
        ]
        leaves = _leaves(
            broadcast_tokenizer.value, pa.array(changed_texts, pa.large_string())
        )
        return {
            "text": pa.array([revision.text for revision in revisions], pa.string()),
            **_tree_columns([revision.updated_tree(leaves) for revision in revisions]),
            "n_reencoded_chars": [revision.n_reencoded_chars for revision in revisions],
        }

    projected_edits = transform(
        edits, lambda edit: struct(edit.start, edit.length, edit.replacement)
    )
    schema = f"text string, n_tokens long, {_TREE_SCHEMA}, n_reencoded_chars long"
    text = make_valid_utf8("text")
    return with_computed(
        counted_docs,
        edit_batch,
        schema,
        text,
        "token_tree",
        projected_edits.cast(EDITS_TYPE),
    )


@dataclass
class _Tree:
    """Segment tree in heap order: root at 1, children of ``i`` from ``2 * i``, leaves last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "_Tree":
        width = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.assign(0, chars, tokens)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and character range of the leaf containing ``position``."""
        node, start, width = 1, 0, self.width
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - width, start, start + self.chars[node]

    def assign(self, first_leaf: int, chars: list[int], tokens: list[int]) -> None:
        """Overwrite leaves starting at ``first_leaf`` and recompute only their ancestors' sums."""
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            low = self.width + first_leaf
            high = low + len(values)
            sums[low:high] = values
            while low > 1:
                low, high = low // 2, (high + 1) // 2
                for node in range(low, high):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _Region:
    """A range of leaves affected by edits, with its original character range and new text."""

    first: int
    stop: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)
    text: str = ""


class _Revision:
    """An edited document: its new text and the regions that must be re-encoded."""

    def __init__(self, text: str | None, tree: _Tree, edits: list[dict | None] | None):
        old_text = text or ""
        sorted_edits = list(_normalize_edits(edits or [], len(old_text)))
        self.text = (
            _apply_text_edits(old_text, 0, len(old_text), sorted_edits)
            if sorted_edits
            else text
        )
        if old_text and tree.chars[1:2] == [len(old_text)]:
            self._tree = tree
            self.regions = _find_affected_regions(tree, sorted_edits)
        else:
            self._tree = _Tree.over([], [])
            self.regions = [_Region(0, 1, 0, len(old_text), sorted_edits)]
        for region in self.regions:
            region.text = _apply_text_edits(
                old_text, region.start, region.end, region.edits
            )
        self.n_reencoded_chars = sum(len(region.text) for region in self.regions)

    def updated_tree(self, leaves: Iterator[Leaves]) -> _Tree:
        """Apply each region's new leaves, rebuilding the tree only if a region overflows."""
        tree = self._tree
        updates = [(region, next(leaves)) for region in self.regions]
        if all(
            len(new_leaves[0]) <= 2 * (region.stop - region.first)
            for region, new_leaves in updates
        ):
            for region, new_leaves in updates:
                num_slots = region.stop - region.first
                tree.assign(
                    region.first,
                    *(_sum_into_bins(values, num_slots) for values in new_leaves),
                )
            return tree
        chars = tree.chars[tree.width :]
        tokens = tree.tokens[tree.width :]
        for region, new_leaves in reversed(updates):
            chars[region.first : region.stop], tokens[region.first : region.stop] = (
                new_leaves
            )
        return _Tree.over(list(filter(None, chars)), list(filter(None, tokens)))


def _normalize_edits(edits: list[dict | None], text_length: int) -> Iterator[Edit]:
    end = 0
    valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        yield start, end, edit["replacement"] or ""


def _find_affected_regions(tree: _Tree, edits: list[Edit]) -> list[_Region]:
    regions: list[_Region] = []
    for edit in edits:
        first_leaf, start, _ = tree.leaf_at(max(edit[0] - CONTEXT_CHARS, 0))
        last_leaf, _, end = tree.leaf_at(
            min(edit[1] + CONTEXT_CHARS, tree.chars[1] - 1)
        )
        if not regions or first_leaf >= regions[-1].stop:
            regions.append(_Region(first_leaf, last_leaf + 1, start, end))
        regions[-1].stop, regions[-1].end = last_leaf + 1, end
        regions[-1].edits.append(edit)
    return regions


def _apply_text_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += (text[start:edit_start], replacement)
        start = edit_end
    return "".join([*parts, text[start:end]])


def _sum_into_bins(values: list[int], num_bins: int) -> list[int]:
    """Split the values evenly into ``num_bins`` consecutive bins and return each bin's sum."""
    bin_edges = [len(values) * i // num_bins for i in range(num_bins + 1)]
    return [sum(values[start:stop]) for start, stop in pairwise(bin_edges)]


def _leaves(tokenizer: Tokenizer, column: pa.Array) -> Iterator[Leaves]:
    """Encode texts and yield the per-leaf character and token counts of each text.

    Only the last leaf may end in whitespace, because whitespace is split according to what follows
    it. This ensures that a leaf encodes the same in isolation as it does within the full text.
    """
    pieces = tokenizer.splitter.split(Texts.of(column))
    _, token_offsets = tokenizer.encode(pieces.texts)
    can_start_leaf = np.append(~pieces.follows_blank, True)
    can_start_leaf[pieces.offsets] = True
    candidate_starts = np.flatnonzero(can_start_leaf)
    counts = np.diff(
        np.searchsorted(candidate_starts, pieces.offsets), append=len(candidate_starts)
    )
    leaf_bounds = candidate_starts[
        arrays.concat_ranges(np.zeros_like(counts), counts) % PIECES_PER_LEAF == 0
    ]
    chars = np.diff(arrays.counts_to_offsets(pieces.n_chars)[leaf_bounds]).tolist()
    tokens = np.diff(token_offsets[leaf_bounds]).tolist()
    for start, stop in pairwise(np.searchsorted(leaf_bounds, pieces.offsets).tolist()):
        yield chars[start:stop], tokens[start:stop]


def _read_trees(column: pa.StructArray) -> list[_Tree]:
    (chars, offsets), (tokens, _) = map(arrays.flattened, column.flatten())
    chars, tokens = chars.to_numpy().tolist(), tokens.to_numpy().tolist()
    return [
        _Tree(chars[start:stop], tokens[start:stop])
        for start, stop in pairwise(offsets)
    ]


def _tree_columns(trees: list[_Tree]) -> Columns:
    list_type = pa.list_(pa.int32())
    return {
        "n_tokens": [tree.tokens[1] for tree in trees],
        "token_tree": arrays.to_struct_array(
            chars=pa.array([tree.chars for tree in trees], list_type),
            tokens=pa.array([tree.tokens for tree in trees], list_type),
        ),
    }
