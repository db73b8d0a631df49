"""Judge documents by their text and by the record of the site they come from.

The text gives log-odds that a document is good (see ``evidence``). Sites differ in
how much of what they publish is good, and so do the paths of a site. Their rates
are estimated by hierarchical empirical Bayes: a path's rate is drawn towards its
site's, and a site's towards that of the corpus, the more so the fewer documents
speak for it. How strongly is itself estimated, from how much the rates of sites and
paths vary beyond chance. A document's odds are those of its text, times those of its
path against those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StructField, StructType

from thoraxkit.llm.evidence import Evidence, features, fit
from thoraxkit.session import checkpoint_root

RESULTS = ("evidence", "site_rate", "path_rate", "quality", "accepted")


def fit_evidence(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 6000
) -> Evidence:
    """Fit the evidence of texts on at most ``max_rows`` labelled documents.

    ``labels`` has ``id_col`` and the boolean ``good``; rows with a null are left
    out, and of an id labelled both ways "not good" holds. The sample is the ids with
    the least hashes, so it is the same in every run. Only features' hashes are
    collected.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col("good"))
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f.tobytes() for f in features(batch.column(1).to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["good", "found"])

    schema = StructType([StructField("good", BooleanType()), StructField("found", BinaryType())])
    # Ids repeated in the documents may give more rows than labels; the limit holds for both.
    rows = labelled.dropDuplicates(["id"]).orderBy("id").select("good", "text").mapInArrow(extract, schema).collect()
    return fit([np.frombuffer(r.found, dtype=np.uint64) for r in rows], np.array([r.good for r in rows], dtype=bool))


def _with_evidence(docs: DataFrame, evidence: Evidence, text_col: str) -> DataFrame:
    kept = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [evidence.of(f) for f in features(batch.column(kept.index(text_col)).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds, pa.float64())], [*kept, "evidence"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("evidence", DoubleType())]))


def _strength(groups: DataFrame, parent: Column) -> float:
    """How many documents the parent's rate counts for, by the method of moments.

    ``groups`` has the number of documents ``n`` and the sum of their chances
    ``good``. If rates vary no more than chance allows, the parent decides alone.
    """
    n, rate = F.col("n"), F.col("good") / F.col("n")
    row: Row = groups.select(n.alias("n"), ((rate - parent) ** 2 * n).alias("spread"), (parent * (1 - parent)).alias("noise")).agg(
        F.sum("spread").alias("spread"), F.sum("noise").alias("noise"), F.sum(F.col("noise") * F.col("n")).alias("all")
    ).first()
    if not row["all"]:
        return 1.0
    # spread = noise * sum over groups of (1 + (n - 1) * share), share = 1 / (1 + strength)
    share = (row["spread"] - row["noise"]) / max(row["all"] - row["noise"], 1e-9)
    return 1.0 / min(max(share, 1e-6), 0.5) - 1.0


def _logit(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def judge(
    docs: DataFrame,
    evidence: Evidence,
    text_col: str = "text",
    site_col: str = "source",
    path_col: str = "lang",
    least: float = 0.5,
) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate``, ``path_rate``, ``quality`` and ``accepted``.

    ``quality`` is the chance that a document is good, and those with ``least`` or
    more are accepted. Null sites are one site, and null paths one path of each site.
    A null or empty text has no features and is judged by the rest. Columns named
    like the results are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*[c for c in docs.columns if c not in RESULTS])
    # Plain keys that are never null, so that the join back is one of equality.
    keys = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in (site_col, path_col)]
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    paths = (
        _with_evidence(docs.select(keys[0].alias("_site"), keys[1].alias("_path"), F.col(text_col).alias("text")), evidence, "text")
        .groupBy("_site", "_path")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good"))
        .checkpoint()
    )
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    rate = min(max(total["good"] / total["n"], 1e-6), 1 - 1e-6) if total["n"] else 0.5
    sites = paths.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    strength = _strength(sites, F.lit(rate))
    sites = sites.select("_site", ((F.col("good") + strength * rate) / (F.col("n") + strength)).alias("site_rate"))
    paths = paths.join(sites, "_site")
    strength = _strength(paths, F.col("site_rate"))
    rates = paths.select(
        "_site", "_path", "site_rate", ((F.col("good") + strength * F.col("site_rate")) / (F.col("n") + strength)).alias("path_rate")
    )
    odds = F.col("evidence") + _logit(F.col("path_rate")) - _logit(F.lit(rate))
    return (
        _with_evidence(docs, evidence, text_col)
        .withColumns({"_site": keys[0], "_path": keys[1]})
        .join(rates, ["_site", "_path"])
        .drop("_site", "_path")
        .withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("accepted", F.col("quality") >= least)
    )
