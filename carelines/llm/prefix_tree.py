"""Exact Jaccard similarity self-join of the sets within one task, using a prefix tree.

The elements of every set are sorted in one global order, rarest first, and stored as a path in the tree, so sets with
a common prefix share nodes. Each set probes the tree for matches: its overlap with a node is computed once for all
sets below that node, and a subtree is pruned as soon as the remaining lengths on either side cannot reach the required
overlap. When only connected components are needed, subtrees entirely within the probing set's component are pruned
too, so a group of n near duplicates takes about n steps instead of n^2.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from carelines.llm.batches import sizes_to_offsets


@dataclass(slots=True)
class _Node:
    """A path-compressed node holding a `run` of elements with no branches.

    Among the sets passing through the node, `least_size` is the minimum size, `longest_rest` is the maximum number of
    elements after the run, and `owners` holds at least one representative per group. `ends` lists the sets whose path
    ends here, in ascending order of size.
    """

    run: list[int]
    least_size: int
    longest_rest: int = 0
    owners: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)


def find_similar_groups(
    elements: np.ndarray,
    offsets: np.ndarray,
    percent: int,
    known: Sequence[Hashable] = (),
) -> list[int]:
    """Return the lowest set index in each set's connected component, linking sets at `percent` Jaccard or above.

    Set i is `elements[offsets[i]:offsets[i + 1]]` and must not contain duplicates. Empty sets match nothing. Sets with
    the same label in `known` are treated as already connected.
    """
    tree = _PrefixTree(np.diff(offsets).tolist(), percent, known)
    for set_id, other_id, _ in tree.join(elements, offsets):
        tree.unite(set_id, other_id)
    return [tree.group_of(set_id) for set_id in range(len(offsets) - 1)]


def find_similar_pairs(
    elements: np.ndarray,
    offsets: np.ndarray,
    percent: int,
    known: Sequence[Hashable] = (),
) -> Iterator[tuple[int, int, int]]:
    """Yield each pair of similar sets with its overlap size, excluding pairs with the same label in `known`."""
    tree = _PrefixTree(np.diff(offsets).tolist(), percent, known)
    return (
        pair
        for pair in tree.join(elements, offsets)
        if tree.group_of(pair[0]) != tree.group_of(pair[1])
    )


def _iter_rank_paths(
    elements: np.ndarray, offsets: np.ndarray, percent: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the index and sorted element ranks of each set that could have a match, smallest set first.

    An element that occurs in only one set counts towards its size but never an overlap, so it is omitted from the path.
    """
    sizes = np.diff(offsets).astype(np.int64)
    _, codes, frequencies = np.unique(elements, return_inverse=True, return_counts=True)
    ranks = np.empty(len(frequencies), np.int64)
    ranks[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies))
    is_shared = frequencies[codes] > 1
    paths = ranks[codes[is_shared]]
    path_offsets = sizes_to_offsets(is_shared)[offsets]
    candidates = np.flatnonzero(
        (sizes > 0) & (100 * np.diff(path_offsets) >= percent * sizes)
    )
    for set_id in candidates[np.argsort(sizes[candidates], kind="stable")].tolist():
        yield set_id, np.sort(
            paths[path_offsets[set_id] : path_offsets[set_id + 1]]
        ).tolist()


class _PrefixTree:
    """A prefix tree of sets, with a union-find structure that tracks the groups merged so far."""

    def __init__(self, sizes: list[int], percent: int, known: Sequence[Hashable]):
        self._sizes, self._percent = sizes, percent
        self._parents = list(range(len(sizes)))
        self._root = _Node([], 0)
        first_id_by_label: dict[Hashable, int] = {}
        for set_id, label in enumerate(known):
            self.unite(set_id, first_id_by_label.setdefault(label, set_id))

    def join(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """For each set in turn, yield its matches among the sets already in the tree, then insert it."""
        for set_id, path in _iter_rank_paths(elements, offsets, self._percent):
            yield from self._links(set_id, path)
            self._insert(set_id, path)

    def group_of(self, set_id: int) -> int:
        parents = self._parents
        while parents[set_id] != set_id:
            parents[set_id] = set_id = parents[parents[set_id]]
        return set_id

    def unite(self, set_id: int, other_id: int) -> None:
        low, high = sorted((self.group_of(set_id), self.group_of(other_id)))
        self._parents[high] = low

    def _links(self, set_id: int, path: list[int]) -> Iterator[tuple[int, int, int]]:
        """Yield a set's matches. Sets of sizes a and b match if (100 + percent) * overlap >= percent * (a + b)."""
        path_elements = set(path)
        size = self._sizes[set_id]
        percent = self._percent
        stack = [(child, 0) for child in self._root.children.values()]
        while stack:
            node, overlap = stack.pop()
            if self._wholly_with(node, set_id):
                continue
            overlap += len(path_elements.intersection(node.run))
            max_remaining = min(
                node.longest_rest, len(path) - bisect_right(path, node.run[-1])
            )
            if (100 + percent) * (overlap + max_remaining) < percent * (
                size + node.least_size
            ):
                continue
            for other_id in node.ends:
                if (100 + percent) * overlap < percent * (size + self._sizes[other_id]):
                    break
                yield set_id, other_id, overlap
                if self._wholly_with(node, set_id):
                    break
            stack += [(child, overlap) for child in node.children.values()]

    def _insert(self, set_id: int, path: list[int]) -> None:
        node, depth = self._root, 0
        while depth < len(path):
            siblings = node.children
            node = siblings.get(path[depth]) or _Node(path[depth:], self._sizes[set_id])
            prefix_length = _common_prefix_length(
                node.run, path[depth : depth + len(node.run)]
            )
            if prefix_length < len(node.run):
                node = _split_node(node, prefix_length)
            siblings[path[depth]] = node
            depth += prefix_length
            node.longest_rest = max(node.longest_rest, len(path) - depth)
            if not node.owners or self.group_of(node.owners[-1]) != self.group_of(
                set_id
            ):
                node.owners.append(set_id)
        node.ends.append(set_id)

    def _wholly_with(self, node: _Node, set_id: int) -> bool:
        """Check whether all sets under `node` are in the group of `set_id`. Drops redundant owners of merged groups."""
        owners = node.owners
        group = self.group_of(owners[0])
        while len(owners) > 1 and self.group_of(owners[-1]) == group:
            owners.pop()
        return len(owners) == 1 and group == self.group_of(set_id)


def _common_prefix_length(run: list[int], path: list[int]) -> int:
    if run == path:
        return len(run)
    return next(
        (i for i, (left, right) in enumerate(zip(run, path)) if left != right),
        len(path),
    )


def _split_node(node: _Node, length: int) -> _Node:
    """Move the first `length` elements of the run into a new parent, returned with `node` as its only child."""
    prefix, node.run = node.run[:length], node.run[length:]
    return _Node(
        prefix,
        node.least_size,
        node.longest_rest + len(node.run),
        node.owners.copy(),
        [],
        {node.run[0]: node},
    )
