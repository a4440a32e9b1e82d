"""Estimate the guesses needed to crack a value, given knowledge of common password patterns (after Wheeler, 2016).

The estimate is the minimum-cost segmentation of the value into dictionary words, dates, repeats, keyboard walks,
character sequences and brute-force spans. All costs are log10 guess counts, so segment costs are additive.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick

# US keyboard rows as (indent in half keys, unshifted keys, shifted keys).
_KEYBOARD = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, indent + 2 * column)
    for row, (indent, *layers) in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Map common leetspeak characters back to letters.
_LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")

_YEAR = r"(?:19|20)?[0-9]{2}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_YEAR_GUESSES = 200
# Date patterns mapped to their number of possible values. Lookaheads allow overlapping matches.
_DATE_PATTERNS = {
    re.compile(r"(?=((?:19|20)[0-9]{2}))"): _YEAR_GUESSES,
    **{
        re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"): _YEAR_GUESSES * 366
        for first, second, third in (
            (_YEAR, _MONTH, _DAY),
            (_DAY, _MONTH, _YEAR),
            (_MONTH, _DAY, _YEAR),
        )
    },
}
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{1,32})\1+", re.DOTALL),
)
_MIN_PATTERN_LENGTH = 3
# Per-segment overhead for guessing which of the six segment kinds is used.
SEGMENT_COST = math.log10(6)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


def build_word_automaton(ranked_words: Sequence[str]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton from a non-empty sequence of lowercase words, ordered most likely first."""
    automaton = ahocorasick.Automaton()
    for rank, word in reversed(list(enumerate(ranked_words, 1))):
        automaton.add_word(word, (len(word), math.log10(rank)))
    automaton.make_automaton()
    return automaton


def guess_cost(segments: Sequence[Segment]) -> float:
    """Return the log10 guess count of a segmentation."""
    return sum(segment.cost + SEGMENT_COST for segment in segments)


def find_min_cost_segmentation(
    value: str, automaton: ahocorasick.Automaton
) -> list[Segment]:
    """Find the minimum-cost segmentation in linear time, using dynamic programming over the value's prefixes."""
    segments_by_end = defaultdict(list)
    for segment in find_patterns(value, automaton):
        segments_by_end[segment.end].append(segment)
    char_cost = character_cost(value)
    min_costs = [0.0]
    last_segments = []
    span_start = 0
    for end in range(1, len(value) + 1):
        # The best start for a brute-force span is either the previous best or the current character.
        if (
            min_costs[end - 1]
            < min_costs[span_start] + (end - 1 - span_start) * char_cost
        ):
            span_start = end - 1
        brute_force = Segment(
            "brute_force", span_start, end, (end - span_start) * char_cost
        )
        best = min(
            (*segments_by_end.pop(end, ()), brute_force),
            key=lambda seg: min_costs[seg.start] + seg.cost,
        )
        min_costs.append(min_costs[best.start] + best.cost + SEGMENT_COST)
        last_segments.append(best)
    segments, end = [], len(value)
    while end:
        segments.append(last_segments[end - 1])
        end = segments[-1].start
    return segments[::-1]


def character_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in the value."""
    classes = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    chars = set(value)
    alphabet_size = sum(
        len(char_class) for char_class in classes if not chars.isdisjoint(char_class)
    )
    return math.log10(
        max(
            alphabet_size + len(string.punctuation) * bool(chars.difference(*classes)),
            1,
        )
    )


def find_patterns(value: str, automaton: ahocorasick.Automaton) -> Iterator[Segment]:
    """Yield a segment for each substring matching a pattern that is cheaper to guess than brute force."""
    yield from _find_dictionary_words(value, automaton)
    for pattern, n_guesses in _DATE_PATTERNS.items():
        yield from (
            Segment("date", *match.span(1), math.log10(n_guesses))
            for match in pattern.finditer(value)
        )
    for (start, end), unit in {
        m.span(): m[1]
        for pattern in _REPEAT_PATTERNS[::-1]
        for m in pattern.finditer(value)
    }.items():
        unit_cost = (
            guess_cost(find_min_cost_segmentation(unit, automaton)) - SEGMENT_COST
        )
        yield Segment(
            "repeat", start, end, unit_cost + math.log10((end - start) // len(unit))
        )
    yield from _find_walks(
        value,
        "keyboard",
        _keyboard_step,
        len(_KEY_POSITIONS),
        len(_ADJACENT_KEY_OFFSETS),
    )
    yield from _find_walks(
        value, "sequence", _sequence_step, len(string.ascii_letters + string.digits), 2
    )


def _find_dictionary_words(
    value: str, automaton: ahocorasick.Automaton
) -> Iterator[Segment]:
    lowered = value.translate(_LOWER_CASE)
    for variant in dict.fromkeys((lowered, lowered.translate(_LEET_SUBSTITUTIONS))):
        for last_idx, (length, rank_cost) in automaton.iter(variant):
            start, end = last_idx + 1 - length, last_idx + 1
            token = value[start:end]
            n_upper = 1 if token.isupper() else sum(map(str.isupper, token))
            n_substitutions = sum(
                a != b for a, b in zip(lowered[start:end], variant[start:end])
            )
            yield Segment(
                "word",
                start,
                end,
                rank_cost + (n_upper + n_substitutions) * math.log10(2),
            )


def _keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[first],
        _KEY_POSITIONS[second],
    )
    return (
        step
        if (step := (next_row - row, next_column - column)) in _ADJACENT_KEY_OFFSETS
        else None
    )


def _sequence_step(first: str, second: str) -> int | None:
    return step if abs(step := ord(second) - ord(first)) == 1 else None


def _find_walks(
    value: str, kind: str, step_fn: Callable, n_starts: int, degree: int
) -> Iterator[Segment]:
    """Yield maximal runs of valid steps, costed by start character, length, and each turn's position and direction."""
    start = 0
    for is_walk, run in groupby((step_fn(*pair) for pair in pairwise(value)), key=bool):
        steps = list(run)
        if is_walk and len(steps) + 1 >= _MIN_PATTERN_LENGTH:
            turns = sum(a != b for a, b in pairwise(steps))
            log_binomial = (
                math.lgamma(len(steps))
                - math.lgamma(turns + 1)
                - math.lgamma(len(steps) - turns)
            )
            cost = (
                math.log10(n_starts * len(steps))
                + log_binomial / math.log(10)
                + (turns + 1) * math.log10(degree)
            )
            yield Segment(kind, start, start + len(steps) + 1, cost)
        start += len(steps)
