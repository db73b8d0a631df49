"""Sets of word shingles for batches of texts.

Words are runs of characters other than space and 0x09 to 0x0D, with A-Z in
lower case. In UTF-8 all of these are single bytes, so words are found and
hashed on the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from thoraxkit.llm.hashing import mix, random_integers, range_hashes

CHUNK_BYTES = 1 << 20


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return starts, range_hashes(random_integers(1, 256)[raw], starts, ends)


def shingle_sets(texts: Sequence[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``width`` words has its whole sequence as the only
    shingle; one without words, or null, has none.
    """
    factors = random_integers(2, width + 1) | np.uint64(1)
    at = 0
    while at < len(texts):
        chunk, size = [], 0
        while at < len(texts) and (not chunk or size < CHUNK_BYTES):
            chunk.append((texts[at] or "").encode("utf-8", "surrogatepass").lower())
            size += len(chunk[-1]) + 1
            at += 1
        starts, words = _word_hashes(b"\n".join(chunk))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in chunk)]))
        long = len(words) - width + 1
        runs = np.zeros(max(0, long), dtype=np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                yield np.unique(runs[first : last - width + 1])
            elif last > first:
                # The number of words takes part, so no shorter sequence equals a longer one.
                length = factors[width:] * np.uint64(last - first)
                yield mix(length + (words[first:last] * factors[: last - first]).sum(dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
