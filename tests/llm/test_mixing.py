"""Source targets, apportionment by highest quotients, and the words that are taken."""

import random
from collections import Counter

from pyspark.sql import functions as F

from thoraxkit.llm.mixing import apportion, mix_sources, source_targets, take_mix
from thoraxkit.llm.text import word_count


def test_apportion_gives_seats_to_the_highest_quotients(spark):
    chance = random.Random(5)
    parts = []
    for group in range(12):
        votes = [chance.choice([0, 1, 5, 5, 80, 1000, 90000]) for _ in range(chance.randint(1, 9))]
        parts += [(group, name, vote, 41 * group) for name, vote in enumerate(votes)]
    table = spark.createDataFrame(parts, "g int, name int, votes long, seats long")
    got = {(r.g, r.name): r.quota for r in apportion(table, ["g"], "name", "votes", "seats", "quota").collect()}
    for group in range(12):
        mine = [(name, votes, seats) for g, name, votes, seats in parts if g == group]
        won = Counter()
        if any(votes for _, votes, _ in mine):
            for _ in range(mine[0][2]):
                won[min(mine, key=lambda p: (-p[1] / (2 * won[p[0]] + 1), p[0]))[0]] += 1
        assert {name: won[name] for name, _, _ in mine} == {name: got[group, name] for name, _, _ in mine}


def test_targets_stop_at_the_limit_and_the_rest_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    # 300 words by weights 3, 1, 2, 3. The null source has none, "a" stops at 20 and
    # "c" at 180 of the 280 that are left for weights 1 and 2.
    assert got == {"a": 20.0, "c": 180.0, "b": 100.0, None: 0.0}


def _documents(spark, count=400):
    chance = random.Random(1)
    rows = [
        (i, " ".join(f"w{i}x{k}" for k in range(chance.choice([0, 3, 40, 300]))), chance.choice(["a", "a", "a", "b", "", None]), "s")
        for i in range(count)
    ]
    return spark.createDataFrame([*rows, (count, None, "b", "s"), (count + 1, " \n\t", "b", "s")], "doc_id long, text string, source string, target string")


def test_each_source_comes_near_its_target(spark):
    docs = _documents(spark)
    rows = mix_sources(docs, block=8).collect()
    assert len(rows) == docs.count()
    taken, targets = Counter(), {}
    for row in rows:
        assert row["size"] == len((row.text or "").split()) and 0 <= row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[source] - target) <= 64 for source, target in targets.items())
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(7), block=8).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "word " * 50, "small") for i in range(8)] + [(8, "a few words", "tiny")] + [(i, "word " * 90, "large") for i in range(9, 60)]
    taken, targets = Counter(), {}
    for row in mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        assert row.taken <= 2 * row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert targets["small"] == 800 and targets["tiny"] == 6
    assert taken == {source: round(target) for source, target in targets.items()}


def test_the_mix_holds_the_words_taken(spark):
    mixed = mix_sources(_documents(spark), block=8).cache()
    words = take_mix(mixed).groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("words"))
    joined = mixed.join(words, "doc_id", "left").select("taken", F.coalesce("words", F.lit(0)).alias("words")).collect()
    assert all(r.taken == r.words for r in joined)


def test_empty_table(spark):
    assert mix_sources(_documents(spark).limit(0)).count() == 0
