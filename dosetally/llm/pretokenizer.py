r"""Split texts into pre-tokens (pieces) for byte-level BPE without using a regular expression.

BPE merges stay within a piece. The pieces are the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a class that encodes the pattern's two-character lookahead. A small
finite automaton then detects piece boundaries. Each class is a state transition function, and
function composition is associative, so a prefix scan gives the state at every character in a
logarithmic number of array passes (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosetally.llm.words import byte_slices

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *(0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# English contraction suffixes that form a separate piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    WHITE = 3
    LAST_SPACE = 4  # space followed by non-whitespace
    LAST_WHITE = 5  # any other whitespace followed by non-whitespace
    SHORT_QUOTE = 6  # apostrophe before a one-letter contraction suffix
    LONG_QUOTE = 7  # apostrophe before a two-letter contraction suffix


class _State(IntEnum):
    OTHERS = 0
    LETTERS = 1
    NUMBERS = 2
    WHITES = 3
    AFTER_SPACE = 4
    CLOSED = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


class _Automaton(NamedTuple):
    """Lookup tables for composed transition functions. Single-class ones have the lowest ids."""

    composed: np.ndarray
    state_from_closed: np.ndarray
    begins_piece: np.ndarray


def piece_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return each piece's start byte offset, plus the final end offset. Requires valid UTF-8."""
    if not len(data):
        return np.zeros(1, np.int64)
    char_starts = _char_starts(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 2, bool)
    is_text_start[np.searchsorted(char_starts, text_bounds)] = True
    classes = _classify(code_points, is_text_start)

    automaton = _build_automaton()
    is_text_start = is_text_start[: len(code_points)]
    transitions = classes + is_text_start * np.uint16(len(_CharClass))
    states = automaton.state_from_closed.take(_scan(transitions, automaton.composed))
    is_piece_start = automaton.begins_piece.take(
        np.roll(states, 1) * np.uint8(len(_CharClass)) + classes
    )
    return np.append(
        char_starts.take(np.flatnonzero(is_piece_start | is_text_start)), len(data)
    )


def _char_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Classify each character without looking ahead across text boundaries."""
    classes = _build_class_table().take(code_points)
    is_whitespace = classes == _CharClass.WHITE.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1 : len(code_points)]
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), _CharClass.LAST_SPACE, _CharClass.LAST_WHITE
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_QUOTE if len(suffix) == 1 else _CharClass.LONG_QUOTE
        )
    return classes


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state == _State.TWO_TO_GO:
        return _State.ONE_TO_GO, False
    if state == _State.ONE_TO_GO:
        return _State.CLOSED, False
    # A contraction only matches at the start of a piece.
    if char_class >= _CharClass.SHORT_QUOTE and state in (
        _State.OTHERS,
        _State.AFTER_SPACE,
    ):
        return _State.OTHERS, False
    # Each class maps to the state with the same enum value. The first four classes form runs.
    continues_piece = (
        state == _State.AFTER_SPACE or state == char_class <= _CharClass.WHITE
    )
    return _State(char_class), not continues_piece


def _scan(transitions: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan of the transitions by recursively composing adjacent pairs."""

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(first * np.int64(len(composition_table)) + second)

    scanned = transitions.copy()
    if len(transitions) > 1:
        scanned[1::2] = _scan(
            compose(transitions[:-1:2], transitions[1::2]), composition_table
        )
        scanned[2::2] = compose(scanned[1:-1:2], transitions[2::2])
    return scanned


@cache
def _build_automaton() -> _Automaton:
    class_transitions = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    # Reset the state at the start of each text so it does not carry over from the previous one.
    start_transitions = [
        (transition[_State.CLOSED],) * len(_State) for transition in class_transitions
    ]
    transitions = class_transitions + start_transitions
    for first in transitions:
        compositions = {
            tuple(second[state] for state in first) for second in class_transitions
        }
        transitions.extend(sorted(compositions.difference(transitions)))
    table = np.array(transitions)
    # Encode each transition as a unique integer key by treating its output states as digits.
    place_values = len(_State) ** np.arange(len(_State))
    order = np.argsort(table @ place_values)
    composition_table = order[
        np.searchsorted(
            table @ place_values, table[:, table] @ place_values, sorter=order
        )
    ].T
    return _Automaton(
        np.ascontiguousarray(composition_table, np.uint16),
        table[:, _State.CLOSED].astype(np.uint8),
        np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _State
            ]
        ),
    )


@cache
def _build_class_table() -> np.ndarray:
    """Map every code point to its class using Arrow's Unicode tables, as Python's are older."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    data = np.frombuffer(
        code_points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
    )
    chars = byte_slices(data, np.append(_char_starts(data), len(data))).view(
        pa.large_string()
    )
    table = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(chars))]] = _CharClass.LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(chars))]] = _CharClass.NUMBER
    table[_WHITE_SPACE] = _CharClass.WHITE
    return table
