"""In-memory z-fast trie (Belazzougui, Boldi and Vigna, 2010) over the paths of a single task.

A path lists the digests of a conversation's prefixes, starting at its first turn. Non-branching chains are compacted
into one edge, which is indexed by a single prefix, its handle: the one whose depth has the most trailing zero bits.
A search that always probes such depths cannot skip a handle, so it needs only a logarithmic number of probes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

Path = Sequence[bytes]

_PATHS_PER_BATCH = 1024


def two_fattest(low: int, high: int) -> int:
    """Return the 2-fattest number in ``(low, high]``: the one divisible by the highest power of two."""
    return high & -(1 << (low ^ high).bit_length() - 1)


@dataclass(slots=True, eq=False)
class Edge:
    """A compacted node covering the prefixes with depth in ``(top, bottom]`` of the path at index ``owner``."""

    owner: int
    top: int
    bottom: int
    parent: Edge | None = None
    children: dict[bytes, Edge] = field(default_factory=dict)


class ZFastTrie:
    """A compacted trie over non-empty paths."""

    def __init__(self, paths: Sequence[Path]):
        self._paths, self._root = paths, Edge(-1, 0, 0)
        self._handles: dict[bytes, Edge] = {}
        # Digest order is effectively random, so a deferred path rarely needs many retries.
        order = sorted(range(len(paths)), key=lambda index: paths[index][-1])
        for start in range(0, len(order), _PATHS_PER_BATCH):
            batch = order[start : start + _PATHS_PER_BATCH]
            while batch:
                batch = self._insert(batch)

    def edges(self) -> Iterable[Edge]:
        return self._handles.values()

    def locate(self, path: Path) -> tuple[Edge, int]:
        """Return the edge and depth at which ``path`` exits the trie or ends, using fat binary search."""
        edge, high = self._root, len(path)
        while edge.bottom < high:
            depth = two_fattest(edge.bottom, high)
            if found := self._handles.get(path[depth - 1]):
                edge = found
            else:
                high = depth - 1
        # If the path exits an edge above its handle, the search only reaches that edge's parent.
        if edge.bottom < len(path):
            edge = edge.children.get(path[edge.bottom], edge)
        overlap = range(edge.top, min(edge.bottom, len(path)))
        return edge, edge.top + bisect_left(
            overlap, True, key=lambda turn: path[turn] != self._paths[edge.owner][turn]
        )

    def _insert(self, batch: list[int]) -> list[int]:
        """Locate the whole batch, then update the trie. Return the indices of paths deferred by a leaf conflict."""
        exits = [(*self.locate(self._paths[index]), index) for index in batch]
        deferred = []
        for edge, depth, index in sorted(exits, key=lambda exit_point: exit_point[1]):
            path = self._paths[index]
            if depth < len(path):
                parent = self._fork(edge, depth)
                if path[depth] in parent.children:
                    deferred.append(index)
                else:
                    self._hang(Edge(index, depth, len(path)), parent)
        return deferred

    def _fork(self, edge: Edge, depth: int) -> Edge:
        """Return the edge ending at ``depth``, splitting if needed. ``edge`` keeps the lower part for deeper exits."""
        if depth == edge.bottom:
            return edge
        if depth > edge.top:
            self._hang(upper := Edge(edge.owner, edge.top, depth), edge.parent)
            edge.top = depth
            self._hang(edge, upper)
        return edge.parent

    def _hang(self, edge: Edge, parent: Edge) -> None:
        """Attach an edge to its parent and index its handle. After a split, one of the two parts reuses the old handle."""
        path, edge.parent = self._paths[edge.owner], parent
        parent.children[path[edge.top]] = self._handles[
            path[two_fattest(edge.top, edge.bottom) - 1]
        ] = edge
