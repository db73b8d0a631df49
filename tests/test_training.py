"""Distributed gradient, quality floor and model storage of the linear classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from thoraxkit.plans import model_jobs


def _auc(y: np.ndarray, p: np.ndarray) -> float:
    s = pd.Series(p)
    ranks = s.rank(method="average").to_numpy()
    n1 = y.sum()
    n0 = len(y) - n1
    return float((ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def _rows(spark, n=300, d=4):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, d))
    y = (x @ rng.normal(size=(d, 15)) > 0).astype(int)
    rows = [(f"r{i}", x[i].tolist(), y[i].tolist(), "val" if i % 5 == 0 else "train") for i in range(n)]
    return spark.createDataFrame(rows, "image_index string, features array<double>, label_vec array<int>, split string")


def test_the_newest_file_corrects_labels(spark):
    lines = [
        (1, "2026_a.csv", "x.png ", "Mass", "M", "40", 7),
        (2, "2026_b.csv", "x.png", "Hernia|Mass", "M", "41", 7),
        (3, "2026_a.csv", "y.png", "Edema", "F", "50", 8),
    ]
    table = spark.createDataFrame(lines, "line_id long, source_file string, image_index string, finding_labels string, patient_gender string, patient_age string, patient_id long")
    got = {r.image_index: (r.labels, r.age) for r in model_jobs.newest_entries(table).collect()}
    assert got == {"x.png": (["Hernia", "Mass"], 41), "y.png": (["Edema"], 50)}


def test_train_multilabel_quality_floor(spark, small):
    out = model_jobs.train_multilabel(spark, small)
    from thoraxkit.plans.store_jobs import entries_table

    truth = entries_table(spark, small).select("image_index", "label_vec")
    rows = out.join(truth, "image_index").collect()
    assert rows
    p = np.array([r["probs"] for r in rows])
    y = np.array([r["label_vec"] for r in rows])
    assert np.all((p >= 0) & (p <= 1))
    checked = 0
    for j in range(15):
        pos = y[:, j].sum()
        if pos >= 20 and len(y) - pos >= 20:
            checked += 1
            assert _auc(y[:, j], p[:, j]) >= 0.75
    assert checked >= 1
