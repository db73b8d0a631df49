"""From raw documents to encoded training text, in five stages.

Each stage takes the session, the documents that the one before it kept and the
folder of the tables, and returns documents with the same columns; the last one
adds the pieces of each text. ``run`` applies all of them to the table of
documents and writes every result under ``spark.checkpoint.dir``, so a lost
executor costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.llm import line_dedup, mixing, near_duplicates, piece_sampling, quality
from thoraxkit.llm.corpus_jobs import good_labels
from thoraxkit.session import job_dir
from thoraxkit.sources.tables import table


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and ``n_chars`` counted anew."""
    if "n_chars" in docs.columns:
        count = F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", count)
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    evidence = quality.fit_evidence(docs, good_labels(spark, sf_dir))
    return quality.judge(docs, evidence).where("accepted").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share in one of them only."""
    return _like(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of each group of near copies, the one with the smallest id.

    An id may stand for several texts, so each pair of id and text is judged by itself,
    under a 64-bit hash of both. Repeated pairs stay once.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(rows, "_row", percent=80).select("_row", "component_id").distinct()
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(first.alias("_row"))
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut documents so that each source has its share of the words."""
    return _like(docs, mixing.take_mix(mixing.mix_sources(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of a sampled segmentation of every text."""
    return piece_sampling.encode_sampled(docs, piece_sampling.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_targets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that all stages leave of the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, "corpus/" + name.replace(" ", "_")) + "/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
