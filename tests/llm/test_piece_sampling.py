"""Sampled segmentations: their distribution, reproducibility and exact decoding."""

from collections import Counter

import numpy as np
import pytest

from thoraxkit.llm.piece_sampling import Lattice, Vocabulary, decode_pieces, encode_sampled

PIECES = {" ": 0.2, "a": 0.1, "b": 0.2, " a": 0.3, "ab": 0.4, " ab": 0.1, "ba": 0.3, "é": 0.1}
VOCABULARY = Vocabulary(
    (b"", *(bytes([i]) for i in range(256)), *(p.encode() for p in PIECES)),
    (1.0, *[0.01] * 256, *PIECES.values()),
    (False, *[True] * 256, *[False] * len(PIECES)),
)
ODD = ["", " ", "a", "ab ba\n\n\tab", "  ab", "▁a", "漢字 é😀", "ab" * 3000, "\x00<0x0A>", None]


def _ways(text):
    if not text:
        yield (), 1.0
    for piece, weight in PIECES.items():
        if text.startswith(piece):
            for rest, product in _ways(text[len(piece) :]):
                yield (piece, *rest), weight * product


def test_segmentations_are_drawn_by_their_weight():
    drawn = Lattice(VOCABULARY).sample(["abab"] * 40000, np.arange(40000, dtype=np.uint64))
    counts = Counter(tuple(VOCABULARY.surfaces[p].decode() for p in pieces) for pieces in drawn)
    ways = dict(_ways(" abab"))
    total = sum(ways.values())
    assert set(counts) <= set(ways)
    assert all(counts[way] / 40000 == pytest.approx(weight / total, abs=0.012) for way, weight in ways.items())


def test_decoding_gives_back_the_text(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)] + [(None, "ab", "old")], "doc_id long, text string, pieces string")
    encoded = encode_sampled(docs, VOCABULARY)
    decoded = decode_pieces(encoded, VOCABULARY).collect()
    assert all(r.text == r.decoded for r in decoded) and len(decoded) == len(ODD) + 1
    again = encode_sampled(docs.repartition(5), VOCABULARY).collect()
    assert sorted((str(r.doc_id), r.pieces) for r in again if r.text) == sorted((str(r.doc_id), r.pieces) for r in decoded if r.text)
    other = encode_sampled(docs, VOCABULARY, seed=1).collect()
    assert {r.doc_id: r.pieces for r in other} != {r.doc_id: r.pieces for r in decoded}
    assert encode_sampled(docs.limit(0), VOCABULARY).count() == 0
