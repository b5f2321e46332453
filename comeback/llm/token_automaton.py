"""Compile templates with optional and replaceable regions into word-level automata.

Markup:

- ``[[ ... ]]`` marks an optional region. Optional regions can be nested.
- ``<<holder:1-12>>`` is a wildcard that matches any 1 to 12 words.
- ``<<released|made available>>`` matches one of the listed alternatives.

Everything else is mandatory and must match word for word, ignoring case, spacing and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from comeback.llm.tokens import split_words

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<.*?>>)", re.DOTALL)
_FREE_REGION_PATTERN = re.compile(r"<<\w+:(\d+)-(\d+)>>")

_START_STATE = 0
_ANY_WORD = b""


class TokenAutomaton:
    """A position automaton (Glushkov NFA) with one state per word position in a template."""

    def __init__(self, template: str) -> None:
        self.mandatory_words: set[bytes] = set()
        self._moves: list[dict[bytes, list[int]]] = [defaultdict(list)]

        # The frontier holds the states reachable after matching the template parsed so far.
        frontier, optional_stack = {_START_STATE}, []
        for part in _MARKUP_PATTERN.split(template):
            if part == "[[":
                optional_stack.append(frontier)
            elif part == "]]":
                if not optional_stack:
                    raise ValueError(
                        "An optional region is closed but was never opened."
                    )
                frontier = frontier | optional_stack.pop()
            elif wildcard := _FREE_REGION_PATTERN.fullmatch(part):
                frontier = self._add_free_words(
                    frontier, int(wildcard[1]), int(wildcard[2])
                )
            elif part.startswith("<<") and part.endswith(">>"):
                end_states = [
                    self._add_words(frontier, split_words(choice))
                    for choice in part.split("|")
                ]
                frontier = set().union(*end_states)
            elif "<<" in part or ">>" in part:
                raise ValueError("A replaceable region lacks one of its brackets.")
            else:
                frontier = self._add_words(frontier, split_words(part))
                if not optional_stack:
                    self.mandatory_words.update(split_words(part))
        if optional_stack:
            raise ValueError("An optional region is never closed.")
        if not self.mandatory_words:
            raise ValueError("A template needs some mandatory wording.")
        self._accepting = frontier

    def _add_words(self, frontier: set[int], words: Sequence[bytes]) -> set[int]:
        for word in words:
            new_state = len(self._moves)
            self._moves.append(defaultdict(list))
            for state in frontier:
                self._moves[state][word].append(new_state)
            frontier = {new_state}
        return frontier

    def _add_free_words(
        self, frontier: set[int], min_words: int, max_words: int
    ) -> set[int]:
        frontier = last_states = self._add_words(frontier, [_ANY_WORD] * min_words)
        for _ in range(max_words - min_words):
            last_states = self._add_words(last_states, [_ANY_WORD])
            frontier = frontier | last_states
        return frontier

    def places(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Return the first and last word index of each match, keeping the longest per start index.

        All active states advance together, so the run time is linear in the length of any text.
        """
        start_transitions = self._moves[_START_STATE]
        starts_with_wildcard = _ANY_WORD in start_transitions
        start_by_state: dict[int, int] = {}
        end_by_start: dict[int, int] = {}
        for position, word in enumerate(words):
            if not (
                start_by_state or starts_with_wildcard or word in start_transitions
            ):
                continue
            next_start_by_state: dict[int, int] = {}
            # Partial matches are ordered by start index, so each state keeps its earliest start.
            for state, start in (*start_by_state.items(), (_START_STATE, position)):
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_start_by_state.setdefault(target, start)
            start_by_state = next_start_by_state
            if accepted := self._accepting.intersection(start_by_state):
                end_by_start[min(start_by_state[state] for state in accepted)] = (
                    position
                )
        return iter(end_by_start.items())
