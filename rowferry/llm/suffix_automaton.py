"""Suffix automaton construction for word sequences (Blumer et al., 1985) and matching statistics for texts."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Parallel lists indexed by state: transitions, suffix link, longest string length and end of first occurrence.

    The automaton for a sequence of n words has at most 2n states and 3n transitions.
    """

    edges: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]


def build_automaton(words: Iterable[Hashable]) -> SuffixAutomaton:
    """Build the automaton that recognizes exactly the substrings of ``words``, in linear time."""
    edges, links, lengths, first_ends = automaton = SuffixAutomaton(
        [{}], [-1], [0], [-1]
    )

    def add_state(
        transitions: dict[Hashable, int], link: int, length: int, first_end: int
    ) -> int:
        edges.append(transitions)
        links.append(link)
        lengths.append(length)
        first_ends.append(first_end)
        return len(edges) - 1

    current = 0
    for position, word in enumerate(words):
        suffix = current
        current = add_state({}, 0, position + 1, position)
        while (
            suffix >= 0
            and (target := edges[suffix].setdefault(word, current)) == current
        ):
            suffix = links[suffix]
        if suffix < 0:
            continue
        if lengths[target] == lengths[suffix] + 1:
            links[current] = target
            continue
        clone = add_state(
            edges[target].copy(), links[target], lengths[suffix] + 1, first_ends[target]
        )
        links[target] = links[current] = clone
        while suffix >= 0 and edges[suffix][word] == target:
            edges[suffix][word] = clone
            suffix = links[suffix]
    return automaton


def matching_statistics(
    automaton: SuffixAutomaton, words: Iterable[Hashable], max_length: int
) -> tuple[list[int], list[int]]:
    """Find the longest match ending at each word, capped at ``max_length``.

    Returns the match lengths and the end position of each match's first occurrence in the indexed sequence.
    """
    edges, links, lengths, first_ends = automaton
    match_lengths = []
    match_ends = []
    state = 0
    length = 0
    for word in words:
        while state and word not in edges[state]:
            state = links[state]
            length = lengths[state]
        state = edges[state].get(word, 0)
        if length < max_length:
            length += state > 0
        elif lengths[links[state]] >= max_length:
            state = links[state]
        match_lengths.append(length)
        match_ends.append(first_ends[state])
    return match_lengths, match_ends
