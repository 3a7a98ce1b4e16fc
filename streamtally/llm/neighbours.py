"""Exact cosine neighbours among weighted term vectors, through an inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The most frequent terms, whose weights are kept as rows over all examples.
ROWS = 256
#: Texts searched together.
TOGETHER = 128

Vector = tuple[np.ndarray, np.ndarray]


@dataclass
class NeighbourIndex:
    """Postings of unit vectors: short lists for rare terms, rows over all examples for frequent ones.

    ``row`` is a frequent term's row in ``frequent``, or -1.  The postings of a
    rare term begin at ``starts[term]``.
    """

    row: np.ndarray
    frequent: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @staticmethod
    def build(vectors: list[Vector], terms: int) -> NeighbourIndex:
        """``vectors`` hold the terms and weights of each example; each has length 1 or is empty."""
        sizes = np.zeros(terms, np.int64)
        for found, _ in vectors:
            sizes[found] += 1
        rows = np.argsort(-sizes, kind="stable")[:ROWS]
        row = np.full(terms, -1, np.int32)
        row[rows] = np.arange(len(rows))
        sizes[rows] = 0
        starts = np.concatenate([[0], np.cumsum(sizes)])
        index = NeighbourIndex(row, np.zeros((len(rows), len(vectors))), starts,
                               np.empty(starts[-1], np.int32), np.empty(starts[-1]))
        free = starts[:-1].copy()
        for at, vector in enumerate(vectors):  # one at a time, as copies of all postings take much memory
            (rows, own), (found, weights) = index._parted(vector)
            index.frequent[rows, at] = own
            index.examples[free[found]], index.weights[free[found]] = at, weights
            free[found] += 1
        return index

    def _parted(self, vector: Vector) -> tuple[Vector, Vector]:
        """The frequent terms of a vector, as rows, and the rare ones."""
        terms, weights = vector
        rows = self.row[terms]
        often = rows >= 0
        return (rows[often], weights[often]), (terms[~often], weights[~often])

    def nearest(self, vectors: list[Vector], count: int) -> list[Vector]:
        """The ``count`` most similar examples of each vector and their cosines; ties go to the earlier example."""
        return [near for at in range(0, len(vectors), TOGETHER) for near in self._nearest(vectors[at:at + TOGETHER], count)]

    def _nearest(self, vectors: list[Vector], count: int) -> list[Vector]:
        asked = np.zeros((len(vectors), len(self.frequent)))
        rare = []
        for own, vector in zip(asked, vectors):
            (rows, weights), others = self._parted(vector)
            own[rows] = weights
            rare.append(others)
        found = []
        for cosines, own in zip(asked @ self.frequent, rare):
            cosines += self._rare_products(*own)
            last = np.partition(cosines, -count)[-count] if len(cosines) > count else 0.0
            near = np.flatnonzero(cosines >= last - 1e-12)
            scores = np.round(cosines[near], 12)  # sums of equal weights may differ in their last bits
            best = np.argsort(-scores, kind="stable")[:count]
            best = best[scores[best] > 0]
            found.append((near[best], scores[best]))
        return found

    def _rare_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the rare terms of one vector add to its cosine with each example."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        postings = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.examples[postings], weights=np.repeat(weights, sizes) * self.weights[postings],
                           minlength=self.frequent.shape[1])
