r"""Pre-tokenize text for byte-level BPE without using a regular expression.

The pre-tokens are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, which defines a transition function of a small automaton.
Function composition is associative, so a vectorized prefix scan computes the state at every
position. A new pre-token starts wherever the previous state cannot consume the character class.
"""

import sys
import unicodedata
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

from anteroom.llm.arrays import Texts

# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Letters and numbers added in Unicode 16.0, which unicodedata lacks before Python 3.14.
_NEW_LETTERS = (
    "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 "
    "1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C "
    "18CFF 1E5D0-1E5ED 1E5F0"
)
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


class CharClass(IntEnum):
    """The character class of a code point. The last four require lookahead."""

    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LAST_SPACE = 4
    LAST_BLANK = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """What the current pre-token can consume next. The first four extend a run of that class."""

    LETTERS = CharClass.LETTER
    NUMBERS = CharClass.NUMBER
    OTHERS = CharClass.OTHER
    BLANKS = CharClass.BLANK
    ANY_RUN = 4
    NOTHING = 5
    ONE_MORE = 6
    TWO_MORE = 7


@dataclass(frozen=True)
class Pieces:
    """The pre-tokens of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    offsets: np.ndarray
    n_chars: np.ndarray
    follows_blank: np.ndarray


class Pretokenizer:
    """A pre-tokenizer with lookup tables for character classes and composed transitions."""

    def __init__(self):
        self._kinds = _build_char_class_table()
        transitions = [
            [_transition(state, char_class) for state in State]
            for char_class in CharClass
        ]
        self._begins = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

        # List the constant functions first, so each one's index equals the state it returns.
        by_class = [tuple(state for state, _ in row) for row in transitions]
        functions = list(
            dict.fromkeys([(state,) * len(State) for state in State] + by_class)
        )
        for function in functions:
            compositions = dict.fromkeys(
                _compose(function, second) for second in by_class
            )
            functions += [
                composed for composed in compositions if composed not in functions
            ]
        self._function = np.array(
            [functions.index(function) for function in by_class], np.uint16
        )
        self._composed = np.array(
            [
                [functions.index(_compose(first, second)) for second in functions]
                for first in functions
            ],
            np.uint16,
        )

    def split(self, texts: Texts) -> Pieces:
        """Split valid UTF-8 texts into pre-tokens that share and fully cover the input buffer."""
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)
        bounds = np.searchsorted(byte_offsets, texts.offsets)
        text_starts = bounds[bounds < len(code_points)]

        classes = self._kinds.take(code_points)
        is_whitespace = classes == CharClass.BLANK
        _apply_lookahead(classes, is_whitespace, code_points, bounds)
        prev_states = np.roll(self._states(classes, text_starts), 1)
        prev_states[text_starts] = State.NOTHING
        starts = np.flatnonzero(
            self._begins.take(classes * np.uint16(len(State)) + prev_states)
        )
        return Pieces(
            Texts(texts.data, np.append(byte_offsets[starts], len(texts.data))),
            np.searchsorted(starts, bounds),
            np.diff(starts, append=len(code_points)),
            is_whitespace[starts - 1],
        )

    def _states(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Scan for the state after each code point, doubling until every prefix is constant."""
        prefixes = self._function.take(classes)
        prefixes[text_starts] = self._composed[State.NOTHING, prefixes[text_starts]]
        stride = 1
        while prefixes.max(initial=0) >= len(State):
            pairs = (
                prefixes[:-stride] * np.uint16(len(self._composed)) + prefixes[stride:]
            )
            prefixes[stride:] = self._composed.take(pairs)
            stride *= 2
        return prefixes


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new pre-token."""
    if state == State.TWO_MORE and char_class == CharClass.LETTER:
        return State.ONE_MORE, False
    if state == State.ONE_MORE and char_class == CharClass.LETTER:
        return State.NOTHING, False
    if char_class == CharClass.LAST_SPACE:
        return State.ANY_RUN, True
    if char_class == CharClass.LAST_BLANK:
        return State.NOTHING, True
    if char_class in (CharClass.SHORT_CONTRACTION, CharClass.LONG_CONTRACTION):
        if state in (State.OTHERS, State.ANY_RUN):
            return State.OTHERS, False
        return (
            State.ONE_MORE
            if char_class == CharClass.SHORT_CONTRACTION
            else State.TWO_MORE
        ), True
    return State(char_class), state not in (State(char_class), State.ANY_RUN)


def _compose(first: tuple[State, ...], second: tuple[State, ...]) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _apply_lookahead(
    classes: np.ndarray,
    is_whitespace: np.ndarray,
    code_points: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Reclassify whitespace directly before non-whitespace, and possible contraction starts."""
    is_word_start = np.zeros(len(code_points) + 1, bool)
    is_word_start[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_word_start[bounds] = False
    last = np.flatnonzero(is_word_start) - 1
    classes[last] = np.where(
        code_points[last] == ord(" "), CharClass.LAST_SPACE, CharClass.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    n_remaining = bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    for suffix in _CONTRACTIONS:
        starts = apostrophes[n_remaining > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            starts = starts[code_points[starts + offset] == ord(letter)]
        classes[starts] = (
            CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharClass.LONG_CONTRACTION
        )


def _build_char_class_table() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major_categories = np.frombuffer(categories[::2].encode(), "S1")
    classes = np.full(len(major_categories), CharClass.OTHER, np.uint8)
    for category, char_class, extra_ranges in (
        (b"L", CharClass.LETTER, _NEW_LETTERS),
        (b"N", CharClass.NUMBER, _NEW_NUMBERS),
        (b"Z", CharClass.BLANK, "09-0D 85"),
    ):
        classes[major_categories == category] = char_class
        for hex_range in extra_ranges.split():
            first, _, last = hex_range.partition("-")
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes
