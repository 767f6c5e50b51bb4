"""Post-order layout of a Merkle tree, where each node is appended as soon as it is complete.

Every group of ``ARITY`` consecutive nodes has a parent, as does the partial group at the end of a
level. A node is identified by its level (0 for leaves) and the index of its last leaf.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

ARITY = 16


class Node(NamedTuple):
    """A Merkle tree node with its lowercase hex digest."""

    level: int
    last_leaf: int
    digest: str


# The concatenated digests of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


def position(level: int, last_leaf: int) -> int:
    """Return a node's index in the post-order log.

    A leaf is preceded by the complete subtrees to its left, ``last_leaf // ARITY**height`` of each
    height. It is followed by the ancestors that end at that leaf, in level order.
    """
    offset = level
    while last_leaf:
        offset += last_leaf
        last_leaf //= ARITY
    return offset


def append_nodes(nodes: Iterable[Node], num_levels: int) -> Iterator[Node]:
    """Yield the consecutive ``nodes`` of an aligned subtree and their ancestors in post-order.

    The subtree has height ``num_levels``. If it is the whole tree, iteration stops at the root.
    Only one incomplete sibling group per level is buffered.
    """
    pending: list[list[Node]] = [[] for _ in range(num_levels + 1)]

    def flush_level(height: int) -> Node:
        children, pending[height] = pending[height], []
        digest = hashlib.sha256(
            "".join(node.digest for node in children).encode()
        ).hexdigest()
        pending[height + 1].append(
            Node(children[0].level + 1, children[-1].last_leaf, digest)
        )
        return pending[height + 1][-1]

    for node in nodes:
        pending[0].append(node)
        yield node
        for height in range(num_levels):
            if len(pending[height]) < ARITY:
                break
            yield flush_level(height)
    for height in range(num_levels):
        if pending[height] and not is_root(*pending[height][-1][:2]):
            yield flush_level(height)


def is_root(level: int, last_leaf: int) -> bool:
    """Check if the last node of a level is the only node on that level."""
    return last_leaf < ARITY**level


def extract_proofs(
    digests: Mapping[int, str], level: int, num_levels: int, last_leaf: int
) -> Iterator[list[ProofStep]]:
    """Yield the bottom-up Merkle proof of each node at ``level`` within an aligned subtree.

    The subtree has height ``num_levels`` and ends at ``last_leaf``. ``digests`` is keyed by log
    position, and each sibling is looked up by its computed position.
    """

    def descend(
        parent_level: int, parent_idx: int, proof: list[ProofStep]
    ) -> Iterator[list[ProofStep]]:
        if parent_level == level:
            yield proof
            return
        stride = ARITY ** (parent_level - 1)
        child_indices = range(
            parent_idx * ARITY, min((parent_idx + 1) * ARITY, last_leaf // stride + 1)
        )
        last_leaves = [
            min((child_idx + 1) * stride - 1, last_leaf) for child_idx in child_indices
        ]
        child_digests = [
            digests[position(parent_level - 1, leaf)] for leaf in last_leaves
        ]
        for i, child_idx in enumerate(child_indices):
            step = "".join(child_digests[:i]), "".join(child_digests[i + 1 :])
            yield from descend(parent_level - 1, child_idx, [step, *proof])

    root_level = level
    while root_level < level + num_levels and not is_root(root_level, last_leaf):
        root_level += 1
    return descend(root_level, last_leaf // ARITY**root_level, [])
