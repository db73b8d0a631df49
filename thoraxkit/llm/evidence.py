"""How much the text of a document speaks for its quality.

A logistic regression over the presence of words, word endings and repetition, fitted
on a bounded sample of labelled texts. Features are hashes, so texts never leave
the executors; of the features, those most telling about the label are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from thoraxkit.llm.hashing import mix, random_integers, range_hashes

CHUNK_BYTES = 1 << 20
#: Shares of repeated words at which a text gets one more feature.
REPETITION = (0.05, 0.1, 0.2, 0.4, 0.6, 0.8)


def features(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct hashes for the words of each text, their endings and repetition."""
    letters = random_integers(7, 256)
    endings, repeats = np.uint64(1), mix(np.arange(2, 2 + len(REPETITION), dtype=np.uint64))
    at = 0
    while at < len(texts):
        chunk, size = [], 0
        while at < len(texts) and (not chunk or size < CHUNK_BYTES):
            chunk.append((texts[at] or "").encode("utf-8", "surrogatepass").lower())
            size += len(chunk[-1]) + 1
            at += 1
        raw = np.frombuffer(b"\n".join(chunk), dtype=np.uint8)
        inside = np.zeros(len(raw) + 2, dtype=np.int8)
        inside[1:-1] = raw > 32
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        words = range_hashes(letters[raw], starts, ends)
        tails = range_hashes(letters[raw], np.maximum(starts, ends - 3), ends) ^ endings
        same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(0)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in chunk)]))
        for first, last in zip(bounds[:-1], bounds[1:]):
            if first == last:
                yield np.zeros(0, np.uint64)
                continue
            share = (same[last - 1] - same[first]) / (last - first)
            extra = repeats[: np.searchsorted(REPETITION, share, side="right")]
            yield np.unique(np.concatenate([words[first:last], tails[first:last], extra]))


@dataclass(frozen=True)
class Evidence:
    """Hashes of features in ascending order, their weights, and the weight of none."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def of(self, found: np.ndarray) -> float:
        """Log-odds that a text with the features ``found`` is good."""
        if not len(self.hashes):
            return self.intercept
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return self.intercept + float(self.weights[place[self.hashes[place] == found]].sum())


def fit(found: Sequence[np.ndarray], good: np.ndarray, size: int = 1000, least: int = 5, penalty: float = 0.3) -> Evidence:
    """Fit weights to labelled texts by Newton steps on the penalised likelihood.

    ``size`` features are kept, each found in ``least`` texts or more. Without both
    kinds of label nothing can be told apart, and the evidence is 0 for any text.
    """
    good = np.asarray(good, dtype=np.float64)
    if not 0 < good.sum() < len(good):
        return Evidence(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    # Most features are rare words. They go first, so that what follows stays small.
    everything = np.sort(np.concatenate(found))
    starts = np.flatnonzero(np.concatenate([[True], everything[1:] != everything[:-1]]))
    hashes = everything[starts[np.diff(starts, append=len(everything)) >= least]]
    del everything, starts
    if not len(hashes):
        return Evidence(hashes, np.zeros(0), float(np.log(good.sum() / (len(good) - good.sum()))))
    hits = []
    for f in found:
        place = np.minimum(np.searchsorted(hashes, f), len(hashes) - 1)
        hits.append(place[hashes[place] == f].astype(np.int32))
    total = np.bincount(np.concatenate(hits), minlength=len(hashes))
    of_good = np.bincount(np.concatenate([h for h, g in zip(hits, good) if g]), minlength=len(hashes))
    rate = good.mean()
    telling = (of_good - total * rate) ** 2 / (total * rate * (1 - rate)) * (1 - total / len(found))
    chosen = np.sort(np.argsort(-telling, kind="stable")[:size])
    chosen = chosen[telling[chosen] > 0]
    number = np.full(len(hashes), -1)
    number[chosen] = np.arange(len(chosen))
    table = np.zeros((len(found), len(chosen) + 1))
    for row, hit in zip(table, hits):
        row[number[hit][number[hit] >= 0]] = 1.0
    table[:, -1] = 1.0
    ridge = np.full(len(chosen) + 1, penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(len(chosen) + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        gradient = table.T @ (good - p) - ridge * weights
        curvature = (table * (p * (1 - p))[:, None]).T @ table + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Evidence(hashes[chosen], weights[:-1], float(weights[-1]))
