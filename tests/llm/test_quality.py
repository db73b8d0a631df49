"""The judge on made-up documents: held-out accuracy and the pull of a site's record."""

import random

from pyspark.sql import functions as F

from thoraxkit.llm.quality import fit_evidence, judge


def _documents(spark, count=900):
    """Texts made up for the test: good ones are plain words, bad ones repeat or carry signs."""
    chance = random.Random(8)
    rows = []
    for i in range(count):
        words = [f"word{chance.randint(0, 200)}" for _ in range(chance.randint(20, 90))]
        good = chance.random() < 0.7
        if not good:
            words = [w + "###" for w in words] if i % 2 else [w for w in words[:9] for _ in range(8)]
        rows.append((i, " ".join(words), f"site{i % 5}", "en", good, "old"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean, quality string")


def test_held_out_accuracy(spark):
    docs = _documents(spark)
    evidence = fit_evidence(docs, docs.where("doc_id < 400").select("doc_id", "good"))
    rows = judge(docs, evidence).where("doc_id >= 400").collect()
    assert len(rows) == 500
    assert sum(r.accepted == r.good for r in rows) > 485
    assert sum(r.good and not r.accepted for r in rows) <= 3


def test_sparse_sites_stay_near_the_corpus(spark):
    """A site with much junk has a low rate; one with a single bad page keeps a middling one."""
    docs = _documents(spark).drop("quality")
    evidence = fit_evidence(docs, docs.select("doc_id", "good"))
    junk = docs.where(~F.col("good")).withColumn("source", F.when(F.col("doc_id") % 50 == 0, "tiny").otherwise("junk")).limit(120)
    rates = {r.source: r.site_rate for r in judge(docs.where("good").unionByName(junk), evidence).select("source", "site_rate").distinct().collect()}
    assert rates["junk"] < 0.1 < rates["tiny"] < min(rate for site, rate in rates.items() if site.startswith("site"))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", None), (None, "x", "a", "en")], "doc_id long, text string, source string, lang string")
    nothing = spark.createDataFrame([], "doc_id long, good boolean")
    evidence = fit_evidence(docs, nothing)
    rows = judge(docs, evidence).collect()
    # Without labels there is nothing to reject by.
    assert len(rows) == 3 and all(r.accepted and r.evidence == 0 for r in rows)
    assert judge(docs.limit(0), evidence).count() == 0
