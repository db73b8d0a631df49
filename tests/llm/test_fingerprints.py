"""Fingerprints depend on the passages of a text and not on where they stand."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from thoraxkit.llm.fingerprints import fingerprints, likeness, phrase_names, with_fingerprints
from thoraxkit.llm.neighbours import in_ranges


def _text(seed, size=3000):
    chance = random.Random(seed)
    return "".join(chance.choice("abcdefgh éß漢\n") for _ in range(size))


def test_equal_passages_share_names_at_any_offset():
    passage = _text(1)
    one, other, unlike = (set(n.tolist()) for n in phrase_names(["..." + passage, _text(2, 501) + passage, _text(3)]))
    assert len(one & other) > 0.9 * len(one)
    assert len(one & unlike) < 0.02 * len(one)


def test_a_text_is_parsed_alike_in_any_company():
    texts = ["", "a", "aa", "ab" * 700, "x" * 5000, _text(4), None, _text(5, 17), "😀"]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]
    assert len(set(fingerprints(texts))) == 8


def test_likeness_of_columns(spark):
    half = _text(6)[:1500]
    rows = [(1, half + _text(7)[:1500], half + _text(8)[:1500]), (2, "same", "same"), (3, "", None), (4, "", "text")]
    docs = with_fingerprints(spark.createDataFrame(rows, "id long, a string, b string"), {"a": "fa", "b": "fb"})
    got = {r.id: r.likeness for r in docs.select("id", likeness(F.col("fa"), F.col("fb")).alias("likeness")).collect()}
    assert 0.15 < got[1] < 0.55 and (got[2], got[3], got[4]) == (1.0, 1.0, 0.0)


def test_every_row_sees_the_next_one(spark):
    chance = random.Random(9)
    ids = chance.sample(range(-(10**6), 10**12), 500)
    order = Window.partitionBy("range").orderBy("guest", "id")

    def following(values):
        rows = in_ranges(spark.createDataFrame([(i, str(i)) for i in values], "id long, name string"))
        return {r.name: r.next for r in rows.withColumn("next", F.lead("name").over(order)).where(~F.col("guest")).collect()}

    expected = sorted(ids)
    assert following(ids) == {str(a): str(b) for a, b in zip(expected, expected[1:] + expected[:1])}
    assert following([3]) == {"3": "3"}
    assert following([]) == {}
