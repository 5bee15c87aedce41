"""The cheapest edits that give a conversation its proper order, found while its messages stream by.

A proper conversation is an optional system message, then user and assistant in
turn, or nothing at all. After each message only four things matter about a
series of edits: what the conversation ends with so far, the cost, and, among
equally cheap ones, which series comes first in ASCII order. Series share their
beginnings as linked nodes. Two of them are compared by finding the end of their
common beginning: each node has a hash of all edits so far and a link far back,
so that takes a logarithmic number of steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

START, SYSTEM, USER, ASSISTANT = range(4)  # what the conversation ends with so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
PRIME = (1 << 61) - 1
PARENT, FAR, DEPTH, HASH, EDIT = range(5)  # the parts of a node
ROOT = (None, None, 0, 0, "")


def extended(node: tuple, edit: str) -> tuple:
    """A series with one more edit. Its far link depends only on its length, and spans grow like powers of two."""
    far = node[FAR]
    if far is not None and far[FAR] is not None and node[DEPTH] - far[DEPTH] == far[DEPTH] - far[FAR][DEPTH]:
        far = far[FAR]
    else:
        far = node
    return (node, far, node[DEPTH] + 1, (node[HASH] * 1_000_003 + ord(edit)) % PRIME, edit)


def _cut(node: tuple, depth: int) -> tuple:
    """The first ``depth`` edits of a series."""
    while node[DEPTH] > depth:
        node = node[FAR] if node[FAR][DEPTH] >= depth else node[PARENT]
    return node


def edits_after(node: tuple, begin: tuple = ROOT) -> str:
    """The edits of a series that follow its beginning ``begin``."""
    found = []
    while node is not begin:
        found.append(node[EDIT])
        node = node[PARENT]
    return "".join(reversed(found))


def comes_first(a: tuple, b: tuple) -> bool:
    """Whether series ``a`` is before ``b`` in ASCII order. Equal hashes of different nodes are checked edit by edit."""
    depth = min(a[DEPTH], b[DEPTH])
    x, y = _cut(a, depth), _cut(b, depth)
    if x is y:
        return a[DEPTH] < b[DEPTH]
    if x[HASH] != y[HASH]:
        while x[PARENT][HASH] != y[PARENT][HASH]:
            if x[FAR][HASH] != y[FAR][HASH]:
                x, y = x[FAR], y[FAR]
            else:
                x, y = x[PARENT], y[PARENT]
        if x[PARENT] is y[PARENT]:
            return x[EDIT] < y[EDIT]
    return edits_after(a) < edits_after(b)


def common_beginning(a: tuple, b: tuple) -> tuple:
    """The last node that two series share."""
    depth = min(a[DEPTH], b[DEPTH])
    a, b = _cut(a, depth), _cut(b, depth)
    while a is not b:
        a, b = (a[FAR], b[FAR]) if a[FAR] is not b[FAR] else (a[PARENT], b[PARENT])
    return a


class Repair:
    """Takes a conversation's messages in order and gives its edits as soon as they are certain.

    Edits are ``K`` (keep), ``R`` (change the role), ``D`` (delete) and ``I``
    (insert an empty message). Every edit comes with the role and text of the
    resulting message, or None for a deleted one.
    """

    def __init__(self, waiting: int = 1000) -> None:
        self.paths: dict[int, tuple[int, tuple]] = {START: (0, ROOT)}
        self.cost = 0
        self._waiting = self._most_waiting = waiting
        self._messages: deque[tuple[str, str]] = deque()
        self._end = START  # what the certain part ends with
        self._allow_insertions()

    def _offer(self, end: int, cost: int, node: tuple, edit: str) -> None:
        best = self.paths.get(end)
        if best is None or cost < best[0]:
            self.paths[end] = (cost, extended(node, edit))
        elif cost == best[0]:
            node = extended(node, edit)
            if comes_first(node, best[1]):
                self.paths[end] = (cost, node)

    def _allow_insertions(self) -> None:
        for end in (START, SYSTEM, ASSISTANT, USER):
            if end in self.paths:
                cost, node = self.paths[end]
                self._offer(NEXT[end], cost + INSERT_COST, node, "I")
        # A system message later on costs at most a deletion, so costlier series that still allow one can't win.
        most = self.paths[ASSISTANT][0]
        for end, more in ((START, DELETE_COST), (SYSTEM, 0)):
            if end in self.paths and self.paths[end][0] > most + more:
                del self.paths[end]

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> Iterator[tuple[str, str | None, str | None]]:
        """Take the next message; gives the edits that no later message can change, a thousand messages at a time."""
        self._messages.append((role, text))
        before, self.paths = self.paths, {}
        extra = TRUNCATED_COST if truncated else 0
        for end, (cost, node) in before.items():
            self._offer(end, cost + DELETE_COST, node, "D")
            if not must_go:
                kept = KEPT.get((end, role[:1]))
                if kept is not None:
                    self._offer(kept, cost + extra, node, "K")
                if kept != NEXT[end]:
                    self._offer(NEXT[end], cost + REROLE_COST + extra, node, "R")
        self._allow_insertions()
        if len(self._messages) >= self._most_waiting:
            yield from self._certain()
            self._most_waiting = max(self._waiting, 2 * len(self._messages))

    def finish(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The remaining edits; :attr:`cost` then holds the cost of all."""
        ends = [self.paths[end] for end in (START, ASSISTANT) if end in self.paths]
        best = ends[0]
        for path in ends[1:]:
            if path[0] < best[0] or path[0] == best[0] and comes_first(path[1], best[1]):
                best = path
        self.cost = best[0]
        yield from self._apply(edits_after(best[1]))

    def _certain(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Edits that all series share; the series then go on from there, and the nodes before are freed."""
        nodes = [node for _, node in self.paths.values()]
        shared = nodes[0]
        for node in nodes[1:]:
            shared = common_beginning(shared, node)
        yield from self._apply(edits_after(shared))
        moved = {id(shared): ROOT}
        for end, (cost, node) in self.paths.items():
            chain = []
            while id(node) not in moved:
                chain.append(node)
                node = node[PARENT]
            copy = moved[id(node)]
            for old in reversed(chain):
                copy = moved[id(old)] = extended(copy, old[EDIT])
            self.paths[end] = (cost, copy)

    def _apply(self, edits: str) -> Iterator[tuple[str, str | None, str | None]]:
        for edit in edits:
            if edit == "I":
                role, text = "", ""
            else:
                role, text = self._messages.popleft()
            if edit == "D":
                yield edit, None, None
                continue
            self._end = KEPT[self._end, role[:1]] if edit == "K" else NEXT[self._end]
            yield edit, role if edit == "K" else NAMES[self._end], text
