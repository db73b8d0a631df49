"""Each job that has reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from tests.compare import TABLES, duck_rows, rows_of
from thoraxkit.plans import evaluation_jobs, feature_jobs, metadata_jobs, model_jobs, store_jobs
from thoraxkit.plans import sql as reference

JOBS = {
    "dedupe_by_key": metadata_jobs.dedupe_by_key,
    "read_metadata": metadata_jobs.read_metadata,
    "cast_demographics": metadata_jobs.cast_demographics,
    "check_demographics": metadata_jobs.check_demographics,
    "patient_history": metadata_jobs.patient_history,
    "patient_label_persistence": metadata_jobs.patient_label_persistence,
    "merge_datasets": metadata_jobs.merge_datasets,
    "ordered_split": metadata_jobs.ordered_split,
    "split_summary": metadata_jobs.split_summary,
    "storage_usage": store_jobs.storage_usage,
    "list_objects": store_jobs.list_objects,
    "embedding_drift": feature_jobs.embedding_drift,
    "latest_scores": evaluation_jobs.latest_scores,
    "best_trial": model_jobs.best_trial,
}
JOBS.update({name: getattr(evaluation_jobs, name) for name in (
    "cell_accuracy", "per_label_metrics", "macro_metrics", "bce_loss", "evaluate_model", "slice_metrics",
    "threshold_scores", "decode_predictions", "label_auc", "threshold_sweep", "calibration_by_label",
) if name in reference.available()})


@pytest.mark.parametrize("name", reference.available())
def test_job_matches_reference_sql(spark, small, tiny, name):
    for base in (tiny, small):
        got = rows_of(JOBS[name](spark, base))
        want = duck_rows(base, reference.load(name), TABLES)
        assert got == want, f"{name} differs on {base}"
