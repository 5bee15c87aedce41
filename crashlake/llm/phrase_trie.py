"""Phrase counts in a trie over their first words, whose leaves are hash tables."""

from __future__ import annotations

from collections.abc import Iterator


class _Branch(dict):
    """Subtrees by the next word of a phrase."""


class PhraseTrie:
    """Counts phrases until it holds ``most`` of them; then :attr:`full` says that it should be emptied.

    A leaf maps what is left of a phrase to its count. With more than ``burst``
    entries it is replaced by a branch with one leaf for each next word, so that
    every subtree keeps to one beginning and can be written as a sorted run.
    """

    def __init__(self, most: int = 400_000, burst: int = 20_000) -> None:
        self.most, self.burst, self.size = most, burst, 0
        self._roots: dict[str, dict] = {}

    @property
    def full(self) -> bool:
        return self.size >= self.most

    def add(self, root: str, phrase: bytes, count: int) -> None:
        """Count ``phrase``, words with one space between them, below ``root``."""
        parent, key, left = self._roots, root, phrase
        node = parent.setdefault(key, {})
        while type(node) is _Branch:
            parent = node
            key, _, left = left.partition(b" ")
            node = parent.get(key)
            if node is None:
                node = parent[key] = {}
        if left in node:
            node[left] += count
            return
        node[left] = count
        self.size += 1
        if len(node) > self.burst:
            branch = parent[key] = _Branch()
            for rest, n in node.items():
                word, _, rest = rest.partition(b" ")
                branch.setdefault(word, {})[rest] = n

    def spill(self) -> Iterator[tuple[str, bytes, int]]:
        """Empty the trie: every root, phrase and count, each subtree as one sorted run."""
        roots, self._roots, self.size = self._roots, {}, 0
        for root in sorted(roots):
            for phrase, count in _in_order(roots.pop(root), b""):
                yield root, phrase, count


def _in_order(node: dict, before: bytes) -> Iterator[tuple[bytes, int]]:
    for key in sorted(node):
        phrase = before + b" " + key if before and key else before + key
        if type(node) is _Branch:
            yield from _in_order(node[key], phrase)
        else:
            yield phrase, node[key]
