"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

A text usually has many segmentations, and showing a model several of them makes
it robust. All segmentations form a lattice. Forward filtering adds up, for every
position, the weight of all ways to get there; backward sampling then walks from
the end and picks each piece by its part of that weight, which draws a whole
segmentation in proportion to the product of its pieces' weights.

No piece crosses the start of a word, so the lattice is a chain of words. The
forward pass runs once per distinct word, and its results are kept for the texts
that follow. The backward walks of all words of a batch take their steps together. Random numbers depend on the row's key, the word's
place and the step only, so neither the order of rows nor their batches change a
segmentation.

Characters outside the vocabulary are spelled in byte pieces, and line breaks,
tabs and repeated spaces are kept: decoding gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from thoraxkit.llm.hashing import mix, random_integers, range_hasher

SPACE = "▁"
WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
CHUNK_CHARS = 3 << 17
CHUNK_ROWS = 256
#: Positions of words whose ways are kept for the next batches.
KEPT_POSITIONS = 1 << 19


#: The key of each way, its piece and the position before it, and for each position its first way.
Ways = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Text and weight of each piece. Byte pieces have one byte and control pieces none."""

    surfaces: tuple[bytes, ...]
    weights: tuple[float, ...]
    is_byte: tuple[bool, ...]


def _letters(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte, to hash them by."""
    return random_integers(6, 256)[data]


def read_vocabulary(path: str | None = None, smoothing: float = 0.5) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    ``path`` defaults to the 32,000-piece model in the folder TOKENIZER_DIR. A model
    of merges has ranks instead of probabilities, so a piece of rank r weighs
    1 / r (Zipf's law), normalised and raised to ``smoothing``: 1 follows the
    weights, values near 0 make all segmentations equally likely.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = model.get_piece_size()
    surfaces, weights, is_byte = [], [], []
    total = sum(1 / rank for rank in range(1, size + 1))
    for i in range(size):
        piece = model.id_to_piece(i)
        is_byte.append(model.is_byte(i))
        if model.is_byte(i):
            surfaces.append(bytes([int(piece[3:5], 16)]))
        else:
            surfaces.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(SPACE, " ").encode())
        rank = size if model.is_byte(i) else 1 - model.get_score(i)
        weights.append((1 / max(1.0, rank) / total) ** smoothing)
    return Vocabulary(tuple(surfaces), tuple(weights), tuple(is_byte))


class Lattice:
    """All ways to spell words in pieces of a vocabulary.

    The positions of all words of a batch are numbered through: position j of a word
    that begins at ``base`` is ``base + j``. A way is a piece between two positions.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        kinds = list(zip(vocabulary.surfaces, vocabulary.is_byte))
        pieces = [i for i, (surface, is_byte) in enumerate(kinds) if surface and not is_byte]
        data = np.frombuffer(b"".join(vocabulary.surfaces[i] for i in pieces), dtype=np.uint8)
        ends = np.cumsum([len(vocabulary.surfaces[i]) for i in pieces])
        hashes = range_hasher(_letters(data))(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array(pieces, dtype=np.int32)[order]
        self.longest = max(len(vocabulary.surfaces[i]) for i in pieces)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.byte_pieces = np.zeros(256, dtype=np.int32)
        for i, (surface, is_byte) in enumerate(kinds):
            if is_byte:
                self.byte_pieces[surface[0]] = i
        self.log_weights = np.log(np.array(vocabulary.weights))
        self.known: dict[str, int] = {}
        self.kept: Ways = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.positions = 0

    def _ways(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every way; ``left`` counts the bytes to the end of the word."""
        hashes = range_hasher(_letters(data))
        at = np.arange(len(data))
        character = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.zeros(len(data), dtype=np.int64)
        width[character] = np.diff(character, append=len(data))
        at = character
        spelled = width > 0
        starts, sizes, pieces = [], [], []
        for size in range(1, self.longest + 1):
            at = at[left[at] >= size]
            found = hashes(at, at + size)
            likely = np.flatnonzero(self.maybe[found >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.hashes, found[likely]), len(self.hashes) - 1)
            hit = self.hashes[place] == found[likely]
            start = at[likely[hit]]
            spelled[start[width[start] == size]] = False
            starts.append(start)
            sizes.append(np.full(len(start), size))
            pieces.append(self.pieces[place[hit]])
        # Characters that aren't pieces are spelled byte by byte.
        single = np.flatnonzero(np.repeat(spelled[character], width[character]))
        starts.append(single)
        sizes.append(np.ones(len(single), dtype=np.int64))
        pieces.append(self.byte_pieces[data[single]])
        return np.concatenate(starts), np.concatenate(sizes), np.concatenate(pieces)

    def forward(self, words: Sequence[str]) -> tuple[np.ndarray, Ways]:
        """The last position of each of the distinct ``words``, and the ways into all positions.

        A way has a key, a piece and the position before it, -1 at the start of a
        word. Its key is the position it leads to, less 1, plus the share that it and
        the ways before it have of the position's weight. Keys ascend, so the first one
        above the position less 1 plus a random number picks a way by its share.
        """
        spelled = [w.encode() for w in words]
        sizes = np.array([len(w) for w in spelled], dtype=np.int64)
        data = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        ends = np.cumsum(sizes)
        of_word = np.repeat(np.arange(len(words)), sizes)
        start, size, piece = self._ways(data, ends[of_word] - np.arange(len(data)))
        word = of_word[start]
        base = ends - sizes + np.arange(len(words))
        start = start + word
        end = start + size
        depth = end - base[word]
        by_end = np.argsort(end, kind="stable")
        start, end, piece, depth = start[by_end], end[by_end], piece[by_end], depth[by_end]
        weight = self.log_weights[piece]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        # Weights stay logarithms: those of long words would vanish otherwise.
        reached = np.full(len(data) + len(words), -np.inf)
        reached[base] = 0.0
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for first, last in zip(bounds[:-1], bounds[1:]):
            now = order[first:last]
            groups = np.flatnonzero(np.diff(end[now], prepend=-1))
            reached[end[now[groups]]] = np.logaddexp.reduceat(reached[start[now]] + weight[now], groups)
        possible = np.isfinite(reached[start])
        start, end, piece, weight = start[possible], end[possible], piece[possible], weight[possible]
        share = np.cumsum(np.exp(reached[start] + weight - reached[end]))
        lasts = np.flatnonzero(np.diff(end, append=-1))
        ways = np.diff(lasts, prepend=-1)
        before = np.repeat(np.concatenate([[0.0], share[lasts[:-1]]]), ways)
        keys = end - 1 + (share - before) / np.repeat(np.diff(share[lasts], prepend=0.0), ways)
        is_start = np.zeros(len(reached), dtype=bool)
        is_start[base] = True
        firsts = np.concatenate([[0], np.cumsum(np.bincount(end, minlength=len(reached)))[:-1]])
        return base + sizes, (keys, piece, np.where(is_start[start], -1, start), firsts)

    def _ends(self, words: Sequence[str]) -> tuple[np.ndarray, Ways]:
        """The last position of each word, and the ways into all positions, those of kept words first.

        New words are kept as long as there is room. The common ones come early.
        """
        ends = np.array([self.known.get(w, -1) for w in words], dtype=np.int64)
        new = np.flatnonzero(ends < 0)
        if not len(new):
            return ends, self.kept
        last, (keys, piece, before, firsts) = self.forward([words[i] for i in new])
        ends[new] = last + self.positions
        found = keys + self.positions, piece, np.where(before < 0, before, before + self.positions), firsts + len(self.kept[0])
        ways = tuple(np.concatenate(both) for both in zip(self.kept, found))
        if self.positions + last[-1] < KEPT_POSITIONS:
            self.known.update(zip((words[i] for i in new), ends[new].tolist()))
            self.kept = ways
            self.positions += int(last[-1]) + 1
        return ends, ways

    def sample(self, texts: Sequence[str], keys: np.ndarray) -> list[np.ndarray]:
        """Draw a segmentation for each text, by the 64-bit key of its row."""
        number: dict[str, int] = {}
        # The space before the first word is part of the format and goes in decoding.
        words = [[number.setdefault(w, len(number)) for w in WORD.findall(" " + t)] if t else [] for t in texts]
        if not number:
            return [np.zeros(0, np.int32) for _ in texts]
        counts = np.array([len(w) for w in words])
        spoken = np.concatenate([np.array(w, dtype=np.int64) for w in words])
        last, (ways, piece, before, firsts) = self._ends(list(number))
        position = last[spoken]
        place = np.arange(len(position)) - np.repeat(np.cumsum(counts) - counts, counts)
        draws = mix(np.repeat(keys, counts) + mix(place.astype(np.uint64) + np.uint64(1)))
        walking, steps, length = np.arange(len(position)), [], np.zeros(len(position), dtype=np.int64)
        while len(walking):
            random = mix(draws[walking] + np.uint64(len(steps) + 1)) >> np.uint64(32)
            wanted = position - 1 + random.astype(np.float64) / (1 << 32)
            # A position has few ways, so trying them in turn beats a search among all.
            way = firsts[position]
            beyond = np.flatnonzero(ways[way] <= wanted)
            while len(beyond):
                way[beyond] += 1
                beyond = beyond[ways[way[beyond]] <= wanted[beyond]]
            steps.append((walking, piece[way]))
            length[walking] += 1
            position = before[way]
            walking, position = walking[position >= 0], position[position >= 0]
        ends = np.cumsum(length)
        out = np.empty(int(length.sum()), dtype=np.int32)
        for step, (walked, pieces) in enumerate(steps):
            out[ends[walked] - 1 - step] = pieces
        return np.split(out, np.concatenate([[0], ends])[np.cumsum(counts)][:-1])


def encode_sampled(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    pieces_col: str = "pieces",
    seed: int = 0,
) -> DataFrame:
    """``docs`` with the piece ids of one sampled segmentation per text.

    The sample depends on the id, the text and ``seed``. Rows with equal ids and
    texts get equal pieces, and a null id is a key like any other. A null text has
    null pieces and an empty one none. A column named ``pieces_col`` is replaced.
    """
    kept = [c for c in docs.columns if c != pieces_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        for batch in batches:
            keys = batch.column(len(kept)).to_numpy().view(np.uint64)
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(kept.index(text_col))), 0).to_numpy())
            at = 0
            while at < len(batch):
                # Batches are cut by the length of their texts, to bound the memory.
                upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_CHARS, side="right")))
                part = batch.slice(at, upto - at)
                texts = part.column(kept.index(text_col)).to_pylist()
                found = lattice.sample([t or "" for t in texts], keys[at:upto])
                pieces = pa.array([None if t is None else p for t, p in zip(texts, found)], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pieces], [*kept, pieces_col])
                at = upto

    schema = StructType([*(docs.schema[c] for c in kept), StructField(pieces_col, ArrayType(IntegerType()))])
    return docs.select(*kept, F.xxhash64(F.lit(seed), F.col(id_col)).alias("_key")).mapInArrow(encode, schema)


def decode_pieces(
    encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces", text_col: str = "decoded"
) -> DataFrame:
    """``encoded`` with the text that its pieces spell; null for null pieces.

    Control pieces spell nothing. Byte pieces that don't form characters, which an
    encoded text never has, become replacement characters. Elements can't be null.
    """
    kept = [c for c in encoded.columns if c != text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(b"".join(vocabulary.surfaces), dtype=np.uint8)
        sizes = np.array([len(s) for s in vocabulary.surfaces])
        firsts = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                pieces = part.column(kept.index(pieces_col))
                ids = pieces.flatten().to_numpy()
                # Positions of all letters: each piece's first, and on from there.
                size = sizes[ids]
                ends = np.cumsum(size)
                place = np.arange(int(size.sum())) + np.repeat(firsts[ids] - (ends - size), size)
                data = letters[place].tobytes()
                counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()
                bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
                texts = [
                    data[first + 1 : last].decode("utf-8", "replace") if valid else None
                    for first, last, valid in zip(bounds[:-1], bounds[1:], pieces.is_valid().to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, text_col])

    schema = StructType([*(encoded.schema[c] for c in kept), StructField(text_col, StringType())])
    return encoded.select(*kept).mapInArrow(decode, schema)
