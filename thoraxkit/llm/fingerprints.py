"""Fingerprints of texts from locally consistent parsing.

A text is cut into short phrases, the phrases get names, the sequence of names is
cut again, and so on up to one name for the whole text. Where to cut is decided by
deterministic coin tossing: a symbol is compared with its left neighbour and
relabelled with the lowest bit in which they differ and its value there. After
three rounds there are 8 labels, neighbours still differ, and phrases begin at
their local maxima, every 2 to 14 symbols. A cut thus depends on a handful of
symbols around it and not on its offset, so equal passages get equal names but for
their edges, wherever they stand.

The fingerprint keeps the minima of many hash functions over the names from the
second level up. The share of equal minima estimates how many names two texts
share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thoraxkit.llm.hashing import minima, mix, range_hashes

MINIMA = 128
CHUNK_CHARS = 1 << 19
#: Position of the only set bit of x, at index (x * factor) >> 58.
_FACTOR = 0x03F79D71B4CB0A89
_POSITION = np.zeros(64, dtype=np.uint8)
for _bit in range(64):
    _POSITION[((1 << _bit) * _FACTOR % (1 << 64)) >> 58] = _bit


def _toss(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Twice the lowest bit position in which the two differ, plus the right one's bit there."""
    differ = left ^ right
    lowest = differ & (~differ + np.uint64(1))
    position = _POSITION[(lowest * np.uint64(_FACTOR)) >> np.uint64(58)]
    return position * np.uint8(2) + ((right & lowest) != 0)


def _toss_table(labels: int) -> np.ndarray:
    pairs = np.arange(labels, dtype=np.uint64)
    return _toss(np.repeat(pairs, labels), np.tile(pairs, labels))


_SECOND, _THIRD = _toss_table(128), _toss_table(16)


def _without_runs(symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace every run of one symbol by a name for the symbol and its number."""
    new = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    new[firsts] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols = symbols[starts]
    runs = np.flatnonzero(lengths > 1)
    symbols[runs] = mix(symbols[runs] + mix(lengths[runs]))
    return symbols, np.searchsorted(starts, firsts)


def _phrases(symbols: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of texts in which neighbouring symbols differ."""
    left = np.concatenate([np.zeros(1, np.uint64), symbols[:-1]])
    left[firsts] = 0
    labels = _toss(left, symbols).astype(np.uint16)
    for table, size in ((_SECOND, 128), (_THIRD, 16)):
        alone = labels[firsts] % 8
        labels[1:] = table[labels[:-1] * np.uint16(size) + labels[1:]]
        labels[firsts] = alone
    begins = np.zeros(len(labels), dtype=bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    begins[firsts - 1] = False
    begins[firsts] = True
    starts = np.flatnonzero(begins)
    return range_hashes(symbols, starts, np.append(starts[1:], len(symbols))), np.searchsorted(starts, firsts)


def phrase_names(texts: Sequence[str]) -> list[np.ndarray]:
    """Names of all phrases of each text, from the second level up to the whole text.

    The texts stand in one array so that each step is taken for all of them at
    once; no text sees a symbol of another.
    """
    names: list[list[np.ndarray]] = [[] for _ in texts]
    open_texts = np.flatnonzero([len(t) > 0 for t in texts])
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    firsts = np.cumsum([0, *(len(texts[i]) for i in open_texts)])[:-1]
    level = 0
    while len(open_texts):
        symbols, firsts = _phrases(*_without_runs(symbols, firsts))
        level += 1
        if level > 1:
            sizes = np.diff(firsts, append=len(symbols))
            for text, part in zip(open_texts, np.split(symbols, firsts[1:])):
                names[text].append(part)
            more = sizes > 1
            symbols, open_texts, sizes = symbols[np.repeat(more, sizes)], open_texts[more], sizes[more]
            firsts = np.cumsum(sizes) - sizes
    return [np.concatenate(found) if found else np.zeros(0, np.uint64) for found in names]


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """The minima over the names of each text as hex digits; empty for no text."""
    found: list[str] = []
    at = 0
    while at < len(texts):
        chunk, size = [], 0
        while at < len(texts) and (not chunk or size < CHUNK_CHARS):
            chunk.append(texts[at] or "")
            size += len(chunk[-1])
            at += 1
        found += [minima(names, MINIMA).tobytes().hex() if len(names) else "" for names in phrase_names(chunk)]
    return found


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps text to result.

    Null and empty texts have an empty fingerprint. Other columns stay; one named
    like a result is replaced.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [pa.array(fingerprints(batch.column(c).to_pylist()), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *prints], [*kept, *columns.values()])

    schema = StructType([*(docs.schema[c] for c in kept), *(StructField(c, StringType()) for c in columns.values())])
    return docs.select(*kept, *columns).mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal minima of two fingerprints, 0 to 1; two empty ones are alike."""
    places = F.sequence(F.lit(0), F.lit(MINIMA - 1))
    same = F.filter(places, lambda i: F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2)))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(F.size(same) / float(MINIMA))
