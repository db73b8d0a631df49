"""Whole training jobs on small tables: model-ready images and monthly retraining."""

from __future__ import annotations

import datetime
import hashlib
import json

import numpy as np
import pytest
from thoraxkit.plans import model_jobs

LINES = "line_id long, image_index string, finding_labels string, patient_id long, patient_age string, patient_gender string"


def test_a_fold_is_scored_without_its_own_labels(spark, tmp_path):
    """Twenty-three patients with three images each; then the labels of one fold are turned around."""
    chance = np.random.default_rng(7)
    x = chance.normal(0, 1, (69, 4))
    vectors = [(f"{i}.png", [float(v) for v in row], datetime.datetime(2026, 1, 1)) for i, row in enumerate(x)]

    def scores(name, turned):
        base = str(tmp_path / name)
        studies = [(i, f"{i}.png", "Mass" if (row[0] > 0) != (i // 3 in turned) else "Edema", i // 3, "40" if i % 5 else None, "F") for i, row in enumerate(x)]
        spark.createDataFrame(studies, LINES).write.parquet(f"{base}/study_entries.parquet")
        spark.createDataFrame(vectors, "image_index string, embedding array<float>, extracted_at timestamp").write.parquet(f"{base}/image_embeddings.parquet")
        return {r.image_index: r for r in model_jobs.out_of_fold_scores(spark, base, epochs=3).collect()}

    rows = scores("first", set())
    folds = {r.patient_id: r.fold for r in rows.values()}
    assert len(rows) == 69 and len(folds) == 23 and all(r.fold == folds[r.patient_id] for r in rows.values())
    assert sorted(np.bincount(list(folds.values()))) == [4, 4, 5, 5, 5]
    again = scores("second", {patient for patient, fold in folds.items() if fold == 2})
    for key, row in rows.items():
        assert (row.probs == again[key].probs) == (row.fold == 2)
