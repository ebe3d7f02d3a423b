"""A minimal acyclic automaton over byte strings that numbers its words in sorted order."""

from __future__ import annotations

import numpy as np

LONGEST = 32  # bytes in a word


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """Arrays of the automaton for sorted, distinct, non-empty ``words``.

    States with the same future are one state, so common suffixes are stored once. ``keys`` holds
    ``state * 256 + byte`` for every arc in order, ``targets`` where it leads, ``skipped`` how many
    words sort before those behind the arc, and ``final`` marks states that end a word.
    """
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []  # of finished states: ((byte, state), ...)
    ends: list[bool] = []
    behind: list[int] = []  # words that can be read from a state on

    def finish(node: list) -> int:
        signature = (node[0], *node[1])
        if (state := known.get(signature)) is None:
            state = known[signature] = len(arcs)
            arcs.append(tuple(node[1]))
            ends.append(node[0])
            behind.append(node[0] + sum(behind[to] for _, to in node[1]))
        return state

    path: list[list] = [[False, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = finish(path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0], last = True, word
    close(0)
    root = finish(path[0])
    rows = []
    for state, leaving in enumerate(arcs):
        before = int(ends[state])
        for byte, to in leaving:
            rows.append((state * 256 + byte, to, before))
            before += behind[to]
    keys, targets, skipped = np.array(rows, np.int64).reshape(-1, 3).T
    return {"keys": keys, "targets": targets.astype(np.int32), "skipped": skipped.astype(np.int32), "final": np.array(ends, np.uint8), "root": np.array([root])}


def numbers(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word in the lexicon, or -1. All words take their next byte together."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    found = np.full(len(words), -1)
    keys, targets, skipped = automaton["keys"], automaton["targets"], automaton["skipped"]
    alive = np.flatnonzero((sizes <= LONGEST) & (sizes > 0))
    if not len(keys) or not len(alive):
        return found
    text = np.array([words[i] for i in alive.tolist()], f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
    sizes, state, number = sizes[alive], np.full(len(alive), automaton["root"][0]), np.zeros(len(alive), np.int64)
    for at in range(LONGEST):
        key = state * 256 + text[:, at]
        arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        ok = keys[arc] == key
        alive, sizes, text, arc, number = alive[ok], sizes[ok], text[ok], arc[ok], number[ok]
        state, number = targets[arc].astype(np.int64), number + skipped[arc]
        done = sizes == at + 1
        ended = done & (automaton["final"][state] == 1)
        found[alive[ended]] = number[ended]
        alive, sizes, text, state, number = alive[~done], sizes[~done], text[~done], state[~done], number[~done]
        if not len(alive):
            break
    return found
