"""Byte-level token ids against the library that the rank file is made for, and exact decoding."""

import random
from array import array

import pytest
import tiktoken

from thoraxkit.llm.byte_pairs import PRE_TOKEN, decode_bytes, encode_bytes, read_tokens

#: Made-up texts: every kind of white space beside letters, digits and signs.
SIGNS = " \n\t　 \x0b\x1c\x85\xa0ab1é.'s¿漢😀"
ODD = ["", None, " ", "a", "<|endoftext|> <unknown>", "they'll say  \n\n it's 12,5 %", "x" * 50_000, " " * 3000, "\x00�"]


@pytest.fixture(scope="module")
def tokens():
    return read_tokens()


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, tokens):
    chance = random.Random(5)
    texts = ODD + ["".join(chance.choices(SIGNS, k=chance.randint(1, 40))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] + [(3, "a", "old")], "doc_id long, text string, ids string")
    reference = tiktoken.Encoding("reference", pat_str=PRE_TOKEN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = encode_bytes(docs, tokens)
    assert encoded.columns == ["doc_id", "ids"]
    got = [(r.doc_id, array("I", r.ids).tolist()) for r in encoded.collect()]
    assert sorted(got) == sorted([(i, reference.encode_ordinary(t or "")) for i, t in enumerate(texts)] + [(3, reference.encode_ordinary("a"))])
    decoded = {r.doc_id: bytes(r.decoded) for r in decode_bytes(encoded, tokens).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_every_token_keeps_its_id(spark, tokens):
    words = [(i, t.decode()) for i, t in enumerate(tokens) if t.isascii() and t.isalpha()]
    ids = encode_bytes(spark.createDataFrame(words, "doc_id int, text string"), tokens).collect()
    assert len(ids) > 10_000 and all(array("I", r.ids).tolist() == [r.doc_id] for r in ids)


def test_empty_table(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_bytes(encode_bytes(docs, tokens), tokens).count() == 0


def test_rank_file_with_gaps_is_refused(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_tokens(str(tmp_path / "ranks"))
