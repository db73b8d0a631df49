"""Score-ordering metrics per label: exact ROC AUC and a cut-off sweep.

Both start from the label cells of scored rows (one ``posexplode`` of the
zipped label and logit vectors) and never gather a label's cells in one
task:

- ``label_auc`` first counts positives and negatives per distinct
  (label, logit), then sorts those counts with a range partitioning (Spark
  samples the bounds, so partitions stay balanced even when one label or
  one score range holds most cells). Each task sums its own ordered slice
  and reports a handful of numbers per label; the negatives in earlier
  slices are added from a prefix sum over that small summary table.
- ``threshold_sweep`` bins every cell by how many cut-offs its probability
  reaches, so one grouped count of at most labels x (cut-offs + 1) rows
  gives the confusion counts of every cut-off.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import LABELS

# Probability cut-offs of the sweep: 0.05 to 0.95 in steps of 0.05.
SWEEP_CUTOFFS: tuple[float, ...] = tuple(round(0.05 * k, 2) for k in range(1, 20))


def _cells(rows: DataFrame, y: str, logits: str) -> DataFrame:
    zipped = F.arrays_zip(F.col(y).alias("y"), F.col(logits).alias("z"))
    return rows.select(F.posexplode(zipped).alias("label_id", "c")).select(
        "label_id", F.col("c.y").cast("long").alias("y"), F.col("c.z").alias("z")
    )


def _slice_sums(batches):
    """Per label within one sorted slice: positives, negatives and the pair credit.

    The credit counts, for each positive, the negatives of the same label
    with a lower score in this slice plus half of those with an equal score.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    acc: dict[int, list[float]] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for label, g in pdf.groupby("label_id", sort=False):
            pos = g["pos"].to_numpy(dtype=np.float64)
            neg = g["neg"].to_numpy(dtype=np.float64)
            s = acc.setdefault(int(label), [0.0, 0.0, 0.0])
            below = s[1] + np.cumsum(neg) - neg
            s[2] += float((pos * (below + 0.5 * neg)).sum())
            s[0] += float(pos.sum())
            s[1] += float(neg.sum())
    yield pd.DataFrame(
        {
            "part": np.full(len(acc), part, dtype=np.int64),
            "label_id": np.array(list(acc), dtype=np.int64),
            "pos": np.array([v[0] for v in acc.values()]),
            "neg": np.array([v[1] for v in acc.values()]),
            "credit": np.array([v[2] for v in acc.values()]),
        }
    )


def label_auc(
    rows: DataFrame, y: str = "label_vec", logits: str = "logits", vocab: Sequence[str] = LABELS
) -> DataFrame:
    """Exact ROC AUC per label of ``logits`` against the 0/1 ``y`` vector.

    Ties between a positive and a negative count one half; a label with no
    positive or no negative cell has a null AUC. Ordering by logit is the
    ordering by probability, without the ties that rounding the logistic
    function near 0 and 1 would add.
    """
    counts = _cells(rows, y, logits).groupBy("label_id", "z").agg(
        F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg")
    )
    ordered = counts.repartitionByRange("label_id", "z").sortWithinPartitions("label_id", "z")
    slices = ordered.mapInPandas(_slice_sums, "part long, label_id long, pos double, neg double, credit double")
    earlier = Window.partitionBy("label_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most partitions x labels rows: one per label per sorted slice.
    offset = F.coalesce(F.sum("neg").over(earlier), F.lit(0.0))
    credited = slices.select("label_id", "pos", "neg", (F.col("credit") + offset * F.col("pos")).alias("credit"))
    per_label = credited.groupBy("label_id").agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum("credit").alias("credit"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    names = F.element_at(C.vocab_array(vocab), F.col("label_id").cast("int") + 1)
    return per_label.select(
        names.alias("label"),
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("credit") / pairs).alias("auc"),
    )


def threshold_sweep(
    rows: DataFrame,
    cutoffs: Sequence[float] = SWEEP_CUTOFFS,
    y: str = "label_vec",
    logits: str = "logits",
    vocab: Sequence[str] = LABELS,
) -> DataFrame:
    """Confusion counts, precision, recall and F1 per label at every cut-off (p >= t).

    Each cell is binned by how many of the ascending cut-offs its
    probability reaches; the cells predicted positive at the i-th cut-off
    are those in bins above i, summed from a per-label histogram of at most
    len(cutoffs) + 1 bins.
    """
    cuts = sorted(float(c) for c in cutoffs)
    cut_arr = F.array(*[F.lit(c) for c in cuts])
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    cells = _cells(rows, y, logits).select(
        "label_id", "y", F.size(F.filter(cut_arr, lambda t: prob >= t)).alias("bin")
    )
    bins = cells.groupBy("label_id", "bin").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    # One row per label holding its histogram: at most len(cuts) + 1 bins.
    hist = bins.groupBy("label_id").agg(
        F.collect_list(F.struct("bin", "pos", "neg")).alias("hist"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    per_cut = hist.select("label_id", "hist", "P", "N", F.posexplode(cut_arr).alias("i", "threshold"))
    reached = F.filter("hist", lambda h: h["bin"] > F.col("i"))
    tp = F.aggregate(reached, F.lit(0).cast("long"), lambda acc, h: acc + h["pos"])
    fp = F.aggregate(reached, F.lit(0).cast("long"), lambda acc, h: acc + h["neg"])
    full = per_cut.select("label_id", "threshold", "P", "N", tp.alias("tp"), fp.alias("fp"))
    tp, fp = F.col("tp"), F.col("fp")
    fn = F.col("P") - tp
    tn = F.col("N") - fp
    names = F.element_at(C.vocab_array(vocab), F.col("label_id").cast("int") + 1)
    return full.select(
        names.alias("label"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.cast("long").alias("fn"),
        tn.cast("long").alias("tn"),
        C.safe_ratio(tp, tp + fp).alias("precision"),
        C.safe_ratio(tp, tp + fn).alias("recall"),
        C.safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def calibration(
    rows: DataFrame,
    bins: int = 10,
    y: str = "label_vec",
    logits: str = "logits",
    vocab: Sequence[str] = LABELS,
) -> DataFrame:
    """Reliability table per label: predicted probability against observed rate.

    Probabilities fall into ``bins`` equal-width bins on [0, 1] (a
    probability of exactly 1 joins the top bin). Per observed (label, bin):
    cells, mean probability, positive rate and their absolute gap; ``ece``
    is the label's expected calibration error, the cell-weighted mean gap
    over its bins. One grouped pass gives at most labels x bins rows, and
    the per-label sums run over those few rows.
    """
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    cells = _cells(rows, y, logits).select(
        "label_id", "y", prob.alias("p")
    ).withColumn("bin", F.least(F.floor(F.col("p") * F.lit(bins)), F.lit(bins - 1)).cast("int"))
    per_bin = cells.groupBy("label_id", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_prob"), F.avg("y").alias("positive_rate")
    )
    gap = F.abs(F.col("mean_prob") - F.col("positive_rate"))
    label_total = Window.partitionBy("label_id")
    ece = F.sum(F.col("n") * gap).over(label_total) / F.sum("n").over(label_total)
    names = F.element_at(C.vocab_array(vocab), F.col("label_id").cast("int") + 1)
    return per_bin.select(
        names.alias("label"),
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        "n",
        "mean_prob",
        "positive_rate",
        gap.alias("gap"),
        ece.alias("ece"),
    )
