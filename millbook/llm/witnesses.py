"""An append-only Merkle tree that builds each node's inclusion proof incrementally."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from typing import NamedTuple

# One entry per level from the node upwards: the concatenated hex digests of its (left, right) siblings.
MerkleProof = list[tuple[str, str]]


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[MerkleProof]


class IncrementalMerkleTree:
    """Merkle tree that stores only open subtrees (those still missing siblings), fewer than `arity` per level.

    An open subtree holds the partial proofs of its nodes. Once a sibling group is complete, each proof is extended
    by one step and the group's parent is appended one level up. Completed nodes are never revisited.
    """

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._open: defaultdict[int, list[_Subtree]] = defaultdict(list)

    def append(self, digest: str) -> MerkleProof:
        """Append a node and return its proof, which is extended in place and is complete only after `finish`."""
        proof: MerkleProof = []
        self._add(0, _Subtree(digest, [proof]))
        return proof

    def finish(self, min_height: int = 0) -> str:
        """Close the partial sibling groups on the right edge and return the root digest, at `min_height` or above."""
        while (
            (level := min(self._open)) < min_height
            or len(self._open) > 1
            or len(self._open[level]) > 1
        ):
            self._close(level)
        return self._open[level][0].digest

    def _add(self, level: int, subtree: _Subtree) -> None:
        self._open[level].append(subtree)
        if len(self._open[level]) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        siblings = self._open.pop(level)
        digests = [subtree.digest for subtree in siblings]
        proofs = []
        for index, subtree in enumerate(siblings):
            step = "".join(digests[:index]), "".join(digests[index + 1 :])
            for proof in subtree.witnesses:
                proof.append(step)
            proofs += subtree.witnesses
        self._add(
            level + 1,
            _Subtree(hashlib.sha256("".join(digests).encode()).hexdigest(), proofs),
        )
