"""Byte-level BPE of whole texts with a SentencePiece model made from a rank file.

A rank file lists tokens, which are byte strings, in the order in which they were
merged. The same merges work as a SentencePiece model of kind BPE: each byte becomes
a character of its own, a token's score is its negative rank, and normalisation
leaves everything as it is. So the model is written directly from the vocabulary and
nothing is trained.

A text is cut into pre-tokens by a pattern, and no token crosses their ends. Most texts
can first be cut at spaces; these stretches repeat a lot, so only distinct ones go
through pattern and model. Decoding looks up the bytes of every id and puts them
together, which gives back any text exactly.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: Contractions, then runs of letters, digits and other signs with a space before them, then white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The character that stands for byte 0 in the model; the others follow.
FIRST = 0x100
#: A space that white space follows: it may belong to the same pre-token.
SPACE_BEFORE_WHITE = r" [\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Stretches of text up to this length are kept between texts, and about so many of them.
KEPT_BYTES = 64
KEPT = 1 << 18
#: Bytes of texts whose ids are passed on together.
CHUNK_BYTES = 1 << 22

Tokens = tuple[bytes, ...]


def read_tokens(path: str | None = None) -> Tokens:
    """The tokens of a rank file by id: each line has one in base64, and its rank.

    ``path`` defaults to the file of 50,256 tokens in the folder TOKENIZER_DIR.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return tuple(ranks[i] for i in range(len(ranks)))


def _characters(data: bytes) -> str:
    """``data`` with a character of its own for each byte."""
    wide = bytearray(2 * len(data))
    wide[::2] = data
    wide[1::2] = bytes([FIRST >> 8]) * len(data)
    return wide.decode("utf-16-le")


def _field(number: int, value: bytes | int | float) -> bytes:
    """A field of a protocol buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    size, rest = [], value if isinstance(value, int) else len(value)
    while rest > 127:
        size.append(rest & 127 | 128)
        rest >>= 7
    size.append(rest)
    return bytes([number << 3, *size]) if isinstance(value, int) else bytes([number << 3 | 2, *size]) + value


def model_file(tokens: Tokens) -> bytes:
    """A serialised SentencePiece model that merges like ``tokens``, whose ids it keeps."""
    pieces = [_field(1, _characters(token).encode()) + _field(2, float(-rank)) for rank, token in enumerate(tokens)]
    # Every model needs a piece for unknown characters. All bytes are known, so it never occurs.
    pieces.append(_field(1, b"<unknown>") + _field(3, 2))
    bpe = _field(3, 2)
    unchanged = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, bpe) + _field(3, unchanged)


class _Encoder:
    """Token ids of whole texts; those of short stretches are kept for the next ones."""

    def __init__(self, tokens: Tokens) -> None:
        import regex
        from sentencepiece import SentencePieceProcessor

        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.model = SentencePieceProcessor(model_proto=model_file(tokens))
        self.whole = {token: rank for rank, token in enumerate(tokens)}
        self.known: dict[bytes, bytes] = {}

    def _stretches(self, stretches: list[bytes]) -> list[bytes]:
        """Packed ids of each stretch, whose pre-tokens all go through the model at once."""
        words = [[w.encode() for w in self.pre_tokens(s.decode())] for s in stretches]
        flat = [w for some in words for w in some]
        letters, ends = _characters(b"".join(flat)), accumulate(map(len, flat))
        merged = self.model.encode([letters[end - len(w) : end] for w, end in zip(flat, ends)], num_threads=1)
        # A pre-token that is a token stays whole, even if its merges would end elsewhere.
        ids = ([self.whole[w]] if w in self.whole else found for w, found in zip(flat, merged))
        return [array("I", chain.from_iterable(islice(ids, len(some)))).tobytes() for some in words]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each of the ``texts``, which may be null."""
        texts = pc.fill_null(texts, "")
        # A space before a visible sign always begins a pre-token, so texts can be cut there.
        free = pc.match_substring_regex(texts, SPACE_BEFORE_WHITE)
        cut = pc.if_else(free, texts.cast(pa.binary()), pc.replace_substring(texts.cast(pa.binary()), b" ", b"\xff "))
        parts = pc.split_pattern(cut, b"\xff")
        numbered = parts.flatten().dictionary_encode()
        stretches = numbered.dictionary.to_pylist()
        new = [s for s in stretches if s not in self.known]
        found = dict(zip(new, self._stretches(new)))
        ids = [self.known.get(s) or found.get(s, b"") for s in stretches]
        if len(self.known) > KEPT:
            self.known.clear()
        self.known |= {s: i for s, i in found.items() if len(s) <= KEPT_BYTES}
        packed = pa.array(ids, pa.binary()).take(numbered.indices)
        return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, packed), b"")


@lru_cache(maxsize=2)
def _encoder(tokens: Tokens) -> _Encoder:
    """One encoder for all tasks of a worker."""
    return _Encoder(tokens)


def _replaced(rows: DataFrame, source: str, target: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``rows`` with the binary column ``target`` in place of ``source``, from which it is converted."""
    kept = [c for c in rows.columns if c not in (source, target)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(len(kept))), 0).to_numpy())
            at = 0
            while at < len(batch):
                # Batches are cut by the length of their texts, to bound the memory.
                upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
                part = batch.slice(at, upto - at)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.column(len(kept)))], [*kept, target])
                at = upto

    schema = StructType([*(rows.schema[c] for c in kept), StructField(target, BinaryType())])
    return rows.select(*[F.col(f"`{c}`") for c in (*kept, source)]).mapInArrow(run, schema)


def encode_bytes(docs: DataFrame, tokens: Tokens, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every text in place of the text.

    ``ids_col`` holds them as little-endian unsigned 32-bit integers in a row. Texts that
    look like special tokens are ordinary text. A null or empty text has no ids. Repeated
    rows stay, other columns pass through, and a column named ``ids_col`` is replaced.
    Which characters are letters or digits follows the installed ``regex`` library.
    """
    return _replaced(docs, text_col, ids_col, lambda texts: _encoder(tokens).encode(texts))


def decode_bytes(encoded: DataFrame, tokens: Tokens, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids spell in place of the ids.

    They are the UTF-8 bytes of the text. Null ids spell nothing, and an id outside the
    vocabulary is an error.
    """

    def spell(packed: pa.Array) -> pa.Array:
        packed = pc.fill_null(packed, b"")
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy() // 4)])
        pieces = pa.array(tokens, pa.binary()).take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), b"")

    return _replaced(encoded, ids_col, bytes_col, spell)
