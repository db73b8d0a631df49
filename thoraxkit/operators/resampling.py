"""Intervals for a difference between two models, from resampling patients.

Images of one patient resemble each other, so patients are drawn and not images. Instead
of drawing from a list, every patient gets a weight in each sample: how often it was drawn,
which follows a Poisson distribution with mean 1. A weight is a hash of patient, sample and
seed. So all samples come from a single pass over the images in any order, nothing is
gathered by patient, and a patient with very many images is no special case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions.vocab import LABELS
from thoraxkit.operators.evaluation import label_stats, macro_from_stats

METRICS = ("accuracy", "precision", "recall", "f1")
#: Patients whose weights in all samples are drawn together.
TOGETHER = 1 << 11
#: Chance to be drawn at most 0, 1, 2, ... times.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def _weights(patients: np.ndarray, samples: int) -> np.ndarray:
    """How often each patient is drawn in each sample; sample 0 has everyone once."""
    x = patients[None, :] + np.arange(samples + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53)
    drawn = np.searchsorted(DRAWN, chance, side="right").astype(np.float64)
    drawn[0] = 1.0
    return drawn


def resampled_counts(rows: DataFrame, samples: int, seed: int = 17) -> DataFrame:
    """``n``, ``pos``, ``pp`` and ``tp`` per ``sample``, ``version`` and ``label_id``.

    ``rows`` has ``patient_id`` and the 0/1 vectors ``label_vec``, ``pred_old`` and
    ``pred_new``. Version 0 is the old one. Sample 0 is the table itself.
    """
    k = len(LABELS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((samples + 1, 1 + 5 * k))
        seen = False
        for batch in batches:
            if batch.empty:
                continue
            seen = True
            y, old, new = (np.stack(batch[c].to_numpy()).astype(np.float64) for c in ("label_vec", "pred_old", "pred_new"))
            cells = np.column_stack([np.ones(len(batch)), y, old, y * old, new, y * new])
            patients, place = np.unique(batch["patient"].to_numpy().view(np.uint64), return_inverse=True)
            of_patient = np.zeros((len(patients), cells.shape[1]))
            np.add.at(of_patient, place, cells)
            for at in range(0, len(patients), TOGETHER):
                sums += _weights(patients[at : at + TOGETHER], samples) @ of_patient[at : at + TOGETHER]
        if seen:
            n, y, old, true_old, new, true_new = np.split(sums.astype(np.int64), [1 + i * k for i in range(5)], axis=1)
            sample, label = (x.ravel() for x in np.indices((samples + 1, k)))
            for version, pp, tp in ((0, old, true_old), (1, new, true_new)):
                yield pd.DataFrame({"sample": sample, "version": version, "label_id": label, "n": np.repeat(n[:, 0], k), "pos": y.ravel(), "pp": pp.ravel(), "tp": tp.ravel()})

    schema = "sample int, version int, label_id int, n long, pos long, pp long, tp long"
    keyed = rows.select(F.xxhash64(F.lit(seed), "patient_id").alias("patient"), "label_vec", "pred_old", "pred_new")
    counted = keyed.mapInPandas(count, schema)
    return counted.groupBy("sample", "version", "label_id").agg(*[F.sum(c).alias(c) for c in ("n", "pos", "pp", "tp")])


def version_gain_interval(rows: DataFrame, samples: int = 1000, seed: int = 17) -> DataFrame:
    """Per overall metric, both versions' values, the gain, its 95 % interval and whether that is above 0.

    ``rows`` is as for ``resampled_counts``. Accuracy is the percentage of matching label
    cells; precision, recall and F1 are means over all labels. A table without rows gives
    none. The ends of the interval are quantiles of ``samples`` gains: with 1000 of them
    they are off by less than a tenth of its width.
    """
    keys = ["sample", "version"]
    counts = resampled_counts(rows, samples, seed).where(F.col("n") > 0)
    values = macro_from_stats(label_stats(counts, keys), keys).withColumn("accuracy", 100.0 * F.col("accuracy"))
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS]))
    long = values.select(*keys, each.alias("m")).select(*keys, "m.*")
    gains = long.groupBy("metric", "sample").agg(
        F.max(F.when(F.col("version") == 0, F.col("value"))).alias("old"), F.max(F.when(F.col("version") == 1, F.col("value"))).alias("new")
    )
    gain, whole = F.col("new") - F.col("old"), F.col("sample") == 0
    low, high = (F.percentile(F.when(~whole, gain), q) for q in (0.025, 0.975))
    out = gains.groupBy("metric").agg(
        F.max(F.when(whole, F.col("old"))).alias("value_old"),
        F.max(F.when(whole, F.col("new"))).alias("value_new"),
        F.max(F.when(whole, gain)).alias("gain"),
        low.alias("low"),
        high.alias("high"),
    )
    return out.withColumn("better", F.col("low") > 0)
