"""A minimal acyclic transducer: a set of byte strings that share prefixes and suffixes, each with its number.

Strings are added in sorted order, and a state is kept once however many strings end the same way. Every
transition carries how many strings come before those that take it, so the sum along a path is the string's
place in the sorted set. Transitions lie in one hash table of plain arrays, which can be mapped from a file
and followed for very many strings at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_SPREAD = np.uint32(2654435769)


def minimal_states(strings: Iterable[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """The states of the smallest automaton for sorted, distinct strings: whether one ends there, and (byte, state) pairs.

    A state comes after all that it leads to, so the last one is the start.
    """
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # the states of the latest string, which may still get transitions
    latest = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            final, ways = path.pop()
            path[-1][1].append((latest[len(path) - 1], known.setdefault((final, tuple(ways)), len(known))))

    for string in strings:
        shared = 0
        while shared < min(len(latest), len(string)) and latest[shared] == string[shared]:
            shared += 1
        settle(shared)
        path += [[False, []] for _ in string[shared:]]
        path[-1][0], latest = True, string
    settle(0)
    return [*known, (path[0][0], tuple(path[0][1]))]


def compile_arrays(strings: Iterable[bytes]) -> dict[str, np.ndarray]:
    """The automaton for sorted, distinct strings as arrays: keys, targets and weights of transitions, and final states."""
    states = minimal_states(strings)
    keys, targets, weights, below = [], [], [], []
    for state, (final, ways) in enumerate(states):
        count = int(final)
        for byte, target in ways:
            keys.append(state << 8 | byte)
            targets.append(target)
            weights.append(count)
            count += below[target]
        below.append(count)
    size = 1 << max(4, (2 * len(keys)).bit_length())
    keys = np.array(keys, dtype=np.uint32)
    table = {"keys": np.full(size, 2**32 - 1, np.uint32), "targets": np.zeros(size, np.int32), "weights": np.zeros(size, np.int32)}
    slot, left = _slots(keys, size), np.arange(len(keys))
    while len(left):  # a transition whose slot is taken goes to the next one
        free = table["keys"][slot[left]] == 2**32 - 1
        table["keys"][slot[left[free]]] = keys[left[free]]
        left = left[table["keys"][slot[left]] != keys[left]]
        slot[left] = (slot[left] + 1) % size
    table["targets"][slot], table["weights"][slot] = targets, weights
    return {**table, "final": np.array([final for final, _ in states], dtype=bool)}


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys * _SPREAD) >> np.uint32(33 - size.bit_length())).astype(np.int64)


def look_up(table: dict[str, np.ndarray], data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of many strings, given as spans of data; -1 for those not in the set."""
    number, state = np.zeros(len(start), np.int32), np.full(len(start), len(table["final"]) - 1, np.int32)
    keys, size = table["keys"], len(table["keys"])
    live, step = np.flatnonzero(length > 0), 0
    while len(live):
        key = (state[live].astype(np.uint32) << np.uint32(8)) | data[start[live] + step]
        slot = _slots(key, size)
        found = keys[slot]
        wrong = np.flatnonzero((found != key) & (found != 2**32 - 1))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % size
            found[wrong] = keys[slot[wrong]]
            wrong = wrong[(found[wrong] != key[wrong]) & (found[wrong] != 2**32 - 1)]
        known = found == key
        if not known.all():
            number[live[~known]], live, slot = -1, live[known], slot[known]
        state[live] = table["targets"][slot]
        number[live] += table["weights"][slot]
        step += 1
        live = live[length[live] > step]
    return np.where((number >= 0) & table["final"][state], number, -1)
