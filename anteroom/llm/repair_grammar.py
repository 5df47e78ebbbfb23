"""Find the minimum-cost edits that make roles alternate in grammar-compressed conversations.

Each turn is encoded as one symbol combining its role and fault. Re-Pair (Larsson and Moffat, 1999)
replaces the most frequent adjacent pairs with rules until each sequence is a single symbol. Every
symbol has a min-plus transfer matrix holding the minimum cost of consuming it between each pair of
role automaton states. A rule's matrix is the product of its two children's matrices, so a pattern
is solved once for all conversations that contain it.

The edit script (audit) for a matrix entry is stored as a rope: the intermediate state selects one
entry from each child. Every script ends with a turn's edit, so scripts for the same turns are
prefix-free. One rank per entry can therefore break ties lexicographically without expanding ropes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from enum import IntEnum
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa

from anteroom.llm import arrays
from anteroom.llm.arrays import Texts

Role = IntEnum("Role", "SYSTEM USER ASSISTANT OTHER", start=0)
Fault = IntEnum("Fault", "NONE TRUNCATED DUPLICATE BLANK", start=0)

# States of the role automaton. EMPTY and ANSWERED are the accepting states.
State = IntEnum("State", "EMPTY INSTRUCTED ASKED ANSWERED", start=0)

# End-of-conversation sentinel. Turns are encoded as ``role * len(Fault) + fault``.
END = len(Role) * len(Fault)

_INFINITE_COST = 2**58


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation. Keeping a turn is free unless it is ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "Costs cannot be negative, and an insertion cannot be free"
            )


class Grammar:
    """A Re-Pair grammar with optimal edits precomputed for every rule.

    Each sequence must be non-empty and derives from one of the ``roots``. For each symbol and state
    pair, ``costs`` holds the minimum cost and ``ranks`` holds the lexicographic rank of its edit
    script among those with the same start state.
    """

    def __init__(self, sequences: Texts, costs: EditCosts):
        levels, self.roots = re_pair(sequences)
        self.halves = np.concatenate([np.zeros((END + 1, 2), np.int64), *levels])
        shape = (len(self.halves), len(State), len(State))
        self.costs = np.zeros(shape, np.int64)
        self.ranks = np.zeros(shape, np.int8)
        self._between = np.zeros(shape, np.int8)
        n_solved = END + 1
        self.costs[:n_solved], self.ranks[:n_solved], self._leaves = _build_terminals(
            costs
        )
        for level in levels:
            self._solve(slice(n_solved, n_solved := n_solved + len(level)))

    def audits(self, start_states: np.ndarray, end_states: np.ndarray) -> Texts:
        """Expand each sequence's rope into its edit script between the given states."""
        nodes = np.column_stack([self.roots, start_states, end_states])
        offsets = np.arange(len(nodes) + 1)
        while (is_rule := nodes[:, 0] > END).any():
            rules = nodes[is_rule]
            new_positions = arrays.counts_to_offsets(1 + is_rule)
            nodes = np.repeat(nodes, 1 + is_rule, axis=0)
            offsets = new_positions[offsets]
            left = new_positions[:-1][is_rule]
            nodes[left, 0], nodes[left + 1, 0] = self.halves[rules[:, 0]].T
            nodes[left, 2] = nodes[left + 1, 1] = self._between[tuple(rules.T)]
        leaves = np.ravel_multi_index(tuple(nodes.T), self.costs.shape)
        edits = self._leaves.cut(
            self._leaves.offsets[leaves], self._leaves.offsets[leaves + 1]
        )
        return Texts(edits.data, edits.offsets[offsets])

    def _solve(self, rules: slice) -> None:
        left, right = self.halves[rules].T
        self.costs[rules], self.ranks[rules], self._between[rules] = _min_plus_multiply(
            self.costs[left], self.ranks[left], self.costs[right], self.ranks[right]
        )


def re_pair(sequences: Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """Run Re-Pair and return the rules' symbol pairs by level and each sequence's root symbol.

    Rule ids start at ``END + 1``. Once no pair repeats, adjacent symbols are paired left to right.
    """
    symbols, seq_ids = sequences.data.astype(np.int64), arrays.parent_indices(
        sequences.offsets
    )
    levels, n_symbols = [], END + 1
    while len(starts := np.flatnonzero(seq_ids[:-1] == seq_ids[1:])):
        pair_keys = symbols[starts] * n_symbols + symbols[starts + 1]
        unique_keys, pair_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        pairs = np.column_stack(np.divmod(unique_keys, n_symbols))
        selected = np.flatnonzero(_select_frequent_pairs(pairs, counts)[pair_ids])
        selected = selected[_select_non_overlapping(starts[selected])]
        used_pair_ids, rule_indices = np.unique(pair_ids[selected], return_inverse=True)
        symbols[starts[selected]] = n_symbols + rule_indices
        symbols, seq_ids = (
            np.delete(values, starts[selected] + 1) for values in (symbols, seq_ids)
        )
        levels.append(pairs[used_pair_ids])
        n_symbols += len(used_pair_ids)
    return levels, symbols


def find_boundary_states(matrices: Iterable[tuple[list[int], list[int]]]) -> bytearray:
    """Return the optimal path's state before each chunk of a conversation and after the last.

    Each chunk is given as flattened ``costs`` and ``ranks``. Only four bytes of backpointers are
    stored per chunk.
    """
    shape = (1, len(State), len(State))
    costs = np.where(np.arange(len(State)) == State.EMPTY, 0, _INFINITE_COST)[
        None, None
    ]
    ranks = np.zeros_like(costs)
    backpointers = bytearray()
    for matrix in matrices:
        costs, ranks, mid_states = _min_plus_multiply(
            costs, ranks, *(np.reshape(m, shape) for m in matrix)
        )
        backpointers += mid_states.astype(np.uint8).tobytes()
    path = bytearray([State.ANSWERED])
    for offset in reversed(range(0, len(backpointers), len(State))):
        path.append(backpointers[offset + path[-1]])
    return path[::-1]


def _min_plus_multiply(
    costs: np.ndarray, ranks: np.ndarray, next_costs: np.ndarray, next_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute batched min-plus matrix products, returning costs, ranks and intermediate states."""
    totals = costs[:, :, :, None] + next_costs[:, None, :, :]
    mid_states = (totals * len(State) + ranks[:, :, :, None]).argmin(axis=2)
    batch, start, end = np.indices(mid_states.shape, sparse=True)
    sort_keys = (
        ranks[batch, start, mid_states] * len(State)
        + next_ranks[batch, mid_states, end]
    )
    min_costs = np.minimum(totals[batch, start, mid_states, end], _INFINITE_COST)
    return min_costs, sort_keys.argsort().argsort(), mid_states


def _select_frequent_pairs(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Greedily select pairs with over half the top count that cannot overlap an earlier pick."""
    if (max_count := counts.max()) == 1:
        return np.ones(len(counts), bool)
    is_selected = np.zeros(len(counts), bool)
    left_symbols = set()
    right_symbols = set()
    candidates = np.flatnonzero(2 * counts > max_count)
    candidates = candidates[np.argsort(-counts[candidates], kind="stable")]
    for pair_id, (left, right) in zip(candidates.tolist(), pairs[candidates].tolist()):
        if left not in right_symbols and right not in left_symbols:
            is_selected[pair_id] = True
            left_symbols.add(left)
            right_symbols.add(right)
    return is_selected


def _select_non_overlapping(starts: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping pairs. Consecutive starts share a symbol."""
    index = np.arange(len(starts))
    run_start = np.maximum.accumulate(
        np.where(arrays.run_start_mask(starts - index), index, 0)
    )
    return (index - run_start) % 2 == 0


@lru_cache(maxsize=4)
def _build_terminals(costs: EditCosts) -> tuple[np.ndarray, np.ndarray, Texts]:
    """Compute the costs, ranks and edit scripts for every turn symbol and ``END``."""
    shape = (END + 1, len(State), len(State))
    best = dict.fromkeys(np.ndindex(shape), (_INFINITE_COST, ""))
    for symbol, start in product(range(END + 1), State):
        state = start
        for n_inserted in range(len(State)):
            for edit, cost, end in _candidate_edits(symbol, state, costs):
                candidate = (n_inserted * costs.insert + cost, "I" * n_inserted + edit)
                best[symbol, start, end] = min(best[symbol, start, end], candidate)
            _, state = _expected_turn(state)
    min_costs, edit_scripts = zip(*best.values())
    ranks = np.reshape(edit_scripts, shape).argsort().argsort()
    return np.reshape(min_costs, shape), ranks, Texts.of(pa.array(edit_scripts))


def _candidate_edits(
    symbol: int, state: State, costs: EditCosts
) -> Iterator[tuple[str, int, State]]:
    """Yield ``(edit, cost, next_state)`` for each valid edit of ``symbol`` in ``state``."""
    if symbol == END:
        if state in (State.EMPTY, State.ANSWERED):
            yield "", 0, State.ANSWERED
        return
    role, fault = divmod(symbol, len(Fault))
    yield "D", costs.delete, state
    if fault in (Fault.NONE, Fault.TRUNCATED):
        penalty = costs.truncated if fault == Fault.TRUNCATED else 0
        expected, next_state = _expected_turn(state)
        yield (
            ("K", penalty, next_state)
            if role == expected
            else ("R", penalty + costs.rerole, next_state)
        )
        if (role, state) == (Role.SYSTEM, State.EMPTY):
            yield "K", penalty, State.INSTRUCTED


def _expected_turn(state: State) -> tuple[Role, State]:
    """Return the next expected role and the state after its turn."""
    return (
        (Role.ASSISTANT, State.ANSWERED)
        if state == State.ASKED
        else (Role.USER, State.ASKED)
    )
