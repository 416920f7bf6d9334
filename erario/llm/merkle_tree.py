"""Hash trees over numbered leaves: nodes, the nodes a set of leaves lacks, and proofs.

Every two consecutive nodes of a level have a parent; the last node of an odd
level has a parent of its own. A level with one node is the root's. Nodes are
SHA-256 digests, and a parent hashes its children's hexadecimal digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

# A node's level (0 for leaves) and its number there.
Place = tuple[int, int]


def parent(*children: bytes) -> bytes:
    return sha256("".join(child.hex() for child in children).encode()).digest()


def height(leaves: int) -> int:
    """The root's level."""
    return max(0, leaves - 1).bit_length()


def width(leaves: int, level: int) -> int:
    """The number of nodes on a level."""
    return -(-leaves // (1 << level))


def climb(nodes: dict[Place, bytes], level: int, top: int, leaves: int) -> None:
    """Add all nodes above those of ``level``, up to level ``top``, that follow from ``nodes`` alone."""
    known = {number for at, number in nodes if at == level}
    for at in range(level, top):
        above = set()
        for number in known:
            pair = [nodes.get((at, child)) for child in (number & ~1, number | 1) if child < width(leaves, at)]
            if None not in pair:
                nodes[at + 1, number >> 1] = parent(*pair)
                above.add(number >> 1)
        known = above | {number for upper, number in nodes if upper == at + 1}


def missing_nodes(numbers: Iterable[int], level: int, leaves: int) -> list[Place]:
    """The fewest nodes that, with the given ones of ``level``, prove each of them to the root."""
    known, missing = set(numbers), []
    for at in range(level, height(leaves)):
        missing += [(at, n ^ 1) for n in sorted(known) if n ^ 1 not in known and n ^ 1 < width(leaves, at)]
        known = {n >> 1 for n in known}
    return missing


def siblings(nodes: dict[Place, bytes], number: int, level: int, leaves: int) -> list[tuple[int, bytes | None]]:
    """Per level from ``level`` to below the root: 1 if the sibling is on the left, and the sibling if there is one."""
    return [(number >> (at - level) & 1, nodes[at, number >> (at - level) ^ 1]
             if number >> (at - level) ^ 1 < width(leaves, at) else None) for at in range(level, height(leaves))]


def fold(node: bytes, path: list[tuple[int, bytes | None]]) -> bytes:
    """The root that follows from a node and its siblings."""
    for left, sibling in path:
        node = parent(node) if sibling is None else parent(sibling, node) if left else parent(node, sibling)
    return node
