"""The stages one after another on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tiny, tmp_path):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    # Odd rows made up for the test.
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "xx", "src1", 0)], docs.schema)
    docs = docs.unionByName(odd)
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tiny).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == (columns if number < 4 else [*columns, "pieces"])
        assert docs.where(F.col("n_chars") != F.char_length("text")).isEmpty()
        counts.append(docs.count())
    assert counts[1] < counts[0] and counts[3] <= counts[2] == counts[1] and counts[5] == counts[4]


def test_near_copies_go_by_row(spark, tiny):
    # Documents made up for the test: a repeated row, and an id with a copy and a text of its own.
    rows = [(1, "one text that stands here twice"), (1, "one text that stands here twice"), (2, "some words that two ids share")]
    rows += [(3, "some words that two ids share"), (3, "and a text that only this id has"), (4, None), (4, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), tiny)
    assert sorted(map(tuple, kept.collect()), key=str) == [rows[0], rows[2], rows[4], rows[5]]
