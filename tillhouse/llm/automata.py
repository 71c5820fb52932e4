"""Deterministic finite automata (DFAs) over UTF-8 bytes, compiled from regular expressions.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and the `i`
flag, with ASCII semantics. They are compiled into one Thompson NFA, which is determinised by subset
construction and minimised by partition refinement. No pattern matches the text separator byte, so
a single scan can cover many texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

from tillhouse.llm.text import SEPARATOR

_BYTES = frozenset(range(256)) - {SEPARATOR}
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_MAX_PATTERNS = 63
_MAX_STATES = 50_000
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A DFA that starts in state 0, where `transitions[state, byte]` is the next state.

    Bit `i` of `accepted[state]` is set if pattern `i` matches in that state. No accepting state is
    reachable from the `dead` state.
    """

    transitions: np.ndarray
    accepted: np.ndarray
    dead: int | None

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes for a vectorised scan, each starting in state 0. Each lane's
        final state is then propagated into the next lane until it converges with the states
        already computed there, which usually takes a few bytes.
        """
        padded = np.append(data, np.full(-len(data) % _LANE_BYTES, SEPARATOR, np.uint8))
        steps = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.reshape(-1)
        states = np.empty(steps.shape, table.dtype)
        current = np.zeros(steps.shape[1], table.dtype)
        for step_bytes, step_states in zip(steps, states):
            current = step_states[:] = table[(current << 8) + step_bytes]

        lanes = np.arange(1, len(current))
        current = current[:-1]
        while len(lanes):
            for step_bytes, step_states in zip(steps, states):
                current = table[(current << 8) + step_bytes[lanes]]
                changed = current != step_states[lanes]
                lanes, current = lanes[changed], current[changed]
                step_states[lanes] = current
            has_next = lanes + 1 < steps.shape[1]
            lanes = lanes[has_next] + 1
            current = current[has_next]
        return states.T.reshape(-1)[: len(data)]

    def longest_match(self, data: Iterable[int]) -> int:
        """Return the length of the longest accepted prefix, or 0 if there is none."""
        state = longest = 0
        for length, byte in enumerate(data, 1):
            state = self.transitions.item(state, byte)
            if state == self.dead:
                break
            if self.accepted.item(state):
                longest = length
        return longest


def compile_search(patterns: Sequence[str]) -> Automaton:
    """Compile the patterns into one unanchored DFA that accepts where a match first completes.

    Matches are not extended any further, which avoids state explosion across patterns.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"An automaton takes at most {_MAX_PATTERNS} patterns")
    return _minimise(*_determinise(_Nfa(patterns, backwards=False), searching=True))


def compile_match(pattern: str, backwards: bool = False) -> Automaton:
    """Compile a DFA that accepts exactly the pattern's matches, read forwards or backwards."""
    return _minimise(*_determinise(_Nfa([pattern], backwards), searching=False))


class _Nfa:
    """A Thompson NFA with byte-set transitions in `moves` and epsilon transitions in `skips`."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.skips: list[list[int]] = [[]]
        self.finals: list[int] = []
        self._backwards = backwards
        for pattern in patterns:
            parsed = syntax.parse(pattern.encode())
            if parsed.getwidth()[0] == 0:
                raise ValueError(f"The pattern {pattern!r} matches the empty text")
            end = self._sequence(parsed, self._state(after=[0]), parsed.state.flags)
            self.finals.append(self._state(after=[end]))

    def closure(self, state: int) -> frozenset[int]:
        """Return the epsilon closure of a state, including the state itself."""
        visited, stack = {state}, [state]
        while stack:
            unvisited = set(self.skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)

    def _state(self, after: Iterable[int] = ()) -> int:
        state = len(self.moves)
        self.moves.append([])
        self.skips.append([])
        for predecessor in after:
            self.skips[predecessor].append(state)
        return state

    def _sequence(self, items, state: int, flags: int) -> int:
        for opcode, value in reversed(items) if self._backwards else items:
            state = self._item(opcode, value, state, flags)
        return state

    def _item(self, opcode, value, state: int, flags: int) -> int:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self._sequence(items, state, (flags | add_flags) & ~del_flags)
        if opcode is syntax.BRANCH:
            return self._state(
                [self._sequence(items, state, flags) for items in value[1]]
            )
        if opcode is syntax.MAX_REPEAT:
            return self._repeat(*value, state, flags)
        target = self._state()
        self.moves[state].append((_to_byte_set(opcode, value, flags) & _BYTES, target))
        return target

    def _repeat(
        self, min_count: int, max_count: int, items, state: int, flags: int
    ) -> int:
        for _ in range(min_count):
            state = self._sequence(items, state, flags)
        if max_count is syntax.MAXREPEAT:
            loop = self._state(after=[state])
            self.skips[self._sequence(items, loop, flags)].append(loop)
            return self._state(after=[loop])
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self._sequence(items, exits[-1], flags))
        return self._state(after=exits)


def _to_byte_set(opcode, value, flags: int) -> frozenset[int]:
    if opcode is syntax.LITERAL:
        return _to_byte_set(syntax.RANGE, (value, value), flags)
    if opcode is syntax.NOT_LITERAL:
        return _BYTES - _to_byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.RANGE:
        members = bytes(range(value[0], value[1] + 1))
        return frozenset(
            members + members.swapcase() if flags & re.IGNORECASE else members
        )
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[value], bytes(range(256)))))
    if opcode is syntax.ANY:
        return _BYTES if flags & re.DOTALL else _BYTES - {ord("\n")}
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_to_byte_set(*item, flags) for item in value[negated:])
        )
        return _BYTES - members if negated else members
    raise ValueError(f"An automaton cannot express {opcode}")


def _determinise(
    nfa: _Nfa, searching: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = list({members for moves in nfa.moves for members, _ in moves})
    membership = [
        [True, *(byte in members for members in byte_sets)] for byte in range(256)
    ]
    _, class_bytes, classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    closures = [nfa.closure(state) for state in range(len(nfa.moves))]
    if searching:
        closures = [closure.intersection(nfa.finals) or closure for closure in closures]
    restart_states = closures[0] if searching else frozenset()

    subsets = [closures[0]]
    state_ids = {closures[0]: 0}
    table = []
    for subset in subsets:
        moves = [move for state in subset for move in nfa.moves[state]]
        table.append([])
        for byte in class_bytes.tolist():
            target = restart_states.union(
                *(closures[to] for members, to in moves if byte in members)
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            table[-1].append(state_ids[target])
        if len(subsets) > _MAX_STATES:
            raise ValueError(f"The patterns need more than {_MAX_STATES} states")
    accepted = [
        sum(
            1 << pattern_id
            for pattern_id, final in enumerate(nfa.finals)
            if final in subset
        )
        for subset in subsets
    ]
    return np.array(table), np.array(accepted), classes


def _minimise(
    table: np.ndarray, accepted: np.ndarray, classes: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm, splitting blocks until their states are equivalent."""
    _, first_states, blocks = np.unique(
        accepted, return_index=True, return_inverse=True
    )
    num_blocks = 0
    while len(first_states) > num_blocks:
        num_blocks = len(first_states)
        signatures = np.column_stack((blocks, blocks[table]))
        _, first_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    # Number the blocks by their first state so that the start state remains 0.
    state_ids = np.argsort(np.argsort(first_states))[blocks]
    first_states = np.sort(first_states)
    transitions = np.ascontiguousarray(
        state_ids[table[first_states]][:, classes], np.int32
    )
    is_sink = (transitions == np.arange(num_blocks)[:, None]).all(axis=1)
    dead = np.flatnonzero(is_sink & (accepted[first_states] == 0))
    return Automaton(
        transitions, accepted[first_states], int(dead[0]) if len(dead) else None
    )
