"""The best few of many scored rows for each of a fixed set of queries, kept while they stream by."""

from __future__ import annotations

import numpy as np

NO_ID = np.iinfo(np.int64).max


class Best:
    """For each query the ``width`` highest scores above ``floor`` and their ids, equal scores by smaller id."""

    def __init__(self, queries: int, width: int, floor: float, kind: type = np.float64):
        self.floor, self.width = floor, width
        self.scores = np.full((queries, width), floor, kind)
        self.ids = np.full((queries, width), NO_ID)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer some scored rows; ``queries`` says whose they are."""
        changed = np.unique(queries)
        queries = np.concatenate([np.repeat(changed, self.width), queries])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        first = np.searchsorted(queries[order], changed)
        best = order[first[:, None] + np.arange(self.width)]
        self.scores[changed], self.ids[changed] = scores[best], ids[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What was found: queries, ids and scores."""
        known = self.scores > self.floor
        return np.repeat(np.arange(len(known)), known.sum(axis=1)), self.ids[known], self.scores[known]
