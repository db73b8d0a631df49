"""Reviews of models, cut-offs and labels against direct computations on drawn rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from thoraxkit.functions.vocab import AGE_GROUPS, LABELS
from thoraxkit.operators import labels, resampling, review

K = len(LABELS)


def _scored(n: int, seed: int) -> pd.DataFrame:
    """Scored studies made up for the tests. Nobody carries label 13 and everybody label 14."""
    rng = np.random.default_rng(seed)
    y = (rng.random((n, K)) < 0.15).astype(int)
    y[:, 13], y[:, 14] = 0, 1
    p = np.round(1 / (1 + np.exp(-(3.5 * y - 2 + rng.normal(0, 1.2, (n, K))))), 2)
    return pd.DataFrame(
        {
            "image_index": [f"{i}.png" for i in range(n)],
            "gender": rng.choice(["M", "F"], n),
            "age": rng.integers(0, 101, n),
            "label_vec": y.tolist(),
            "probs": p.tolist(),
        }
    )


def test_suspect_labels_equal_a_direct_computation(spark):
    rows = _scored(400, 1)
    y, p = np.stack(rows["label_vec"]), np.stack(rows["probs"])
    expected = set()
    for k in range(13):
        sure, sure_not = p[y[:, k] == 1, k].mean(), (1 - p[y[:, k] == 0, k]).mean()
        assert np.abs(p[:, k] - sure).min() > 1e-9 and np.abs(1 - p[:, k] - sure_not).min() > 1e-9
        for i in range(len(rows)):
            has, lacks = p[i, k] >= sure, 1 - p[i, k] >= sure_not
            says = (p[i, k] > 0.5) - (p[i, k] < 0.5) if has and lacks else int(has) - int(lacks)
            if says and (says > 0) != y[i, k]:
                expected.add((rows["image_index"][i], LABELS[k], "missing" if says > 0 else "doubtful", p[i, k]))
    assert {problem for _, _, problem, _ in expected} == {"missing", "doubtful"}
    assert {tuple(r) for r in review.suspect_labels(spark.createDataFrame(rows)).collect()} == expected


def test_every_group_reaches_the_overall_sensitivity_at_its_highest_cutoff(spark):
    rows = _scored(600, 2)
    found = review.mitigate_bias(spark.createDataFrame(rows)).toPandas().set_index(["gender", "age_group", "label"])
    z = (rows["age"] - rows["age"].mean()) / rows["age"].std(ddof=0)
    group = np.array(AGE_GROUPS)[np.searchsorted([-1, 0, 1], z, side="left")]
    y, p = np.stack(rows["label_vec"]), np.stack(rows["probs"])
    assert len(found) == 2 * 4 * K
    for (gender, age_group, label), got in found.iterrows():
        k = LABELS.index(label)
        mine = ((rows["gender"] == gender) & (group == age_group)).to_numpy()
        carriers, others = p[mine & (y[:, k] == 1), k], p[mine & (y[:, k] == 0), k]
        assert got["positives"] == len(carriers)
        if len(carriers):
            hits, everyone = (p[y[:, k] == 1, k] > 0.5).sum(), (y[:, k] == 1).sum()
            cutoff = max(c for c in carriers if (carriers >= c).sum() * everyone >= hits * len(carriers))
            assert got["cutoff"] == cutoff
            assert got["recall_before"] == pytest.approx((carriers > 0.5).mean())
            assert got["recall_after"] == pytest.approx((carriers >= cutoff).mean())
        else:
            assert pd.isna(got[["cutoff", "recall_before", "recall_after", "false_alarms_after"]]).all()
        if len(others):
            assert got["false_alarms_before"] == pytest.approx((others > 0.5).mean())
            if len(carriers):
                assert got["false_alarms_after"] == pytest.approx((others >= cutoff).mean())
        else:
            assert pd.isna(got["false_alarms_before"]) and pd.isna(got["false_alarms_after"])


def _metrics(y: np.ndarray, p: np.ndarray) -> np.ndarray:
    tp, pp, pos = (y * p).sum(0), p.sum(0), y.sum(0)
    ratios = [np.divide(a, b, out=np.zeros(K), where=b > 0) for a, b in ((tp, pp), (tp, pos), (2 * tp, pp + pos))]
    return np.array([100 * (y == p).mean(), *(r.mean() for r in ratios)])


def test_gain_interval_is_that_of_drawing_patients(spark):
    """Patient 0 has a tenth of all images; others have one to six."""
    rng = np.random.default_rng(3)
    patients = np.concatenate([np.repeat(np.arange(1, 251), rng.integers(1, 7, 250)), np.zeros(90, int)])
    y = (rng.random((len(patients), K)) < 0.2).astype(float)
    old, new = (np.where(rng.random(y.shape) < miss, 1 - y, y) for miss in (0.2, 0.17))
    rows = pd.DataFrame({"patient_id": patients, "label_vec": y.astype(int).tolist(), "pred_old": old.astype(int).tolist(), "pred_new": new.astype(int).tolist()})
    table = spark.createDataFrame(rows)
    got = resampling.version_gain_interval(table).toPandas().set_index("metric").loc[list(resampling.METRICS)]
    assert np.allclose(got["value_old"], _metrics(y, old)) and np.allclose(got["value_new"], _metrics(y, new))
    of = [np.flatnonzero(patients == i) for i in range(251)]
    gains = []
    for _ in range(4000):
        drawn = np.concatenate([of[i] for i in rng.integers(0, 251, 251)])
        gains.append(_metrics(y[drawn], new[drawn]) - _metrics(y[drawn], old[drawn]))
    low, high = np.quantile(gains, [0.025, 0.975], axis=0)
    assert (np.abs(got["low"] - low) < 0.1 * (high - low)).all() and (np.abs(got["high"] - high) < 0.1 * (high - low)).all()
    assert (got["better"] == (got["low"] > 0)).all()
    again = resampling.version_gain_interval(table.repartition(7, "label_vec")).toPandas().set_index("metric").loc[got.index]
    assert np.allclose(again.to_numpy(float), got.to_numpy(float), rtol=1e-12)
    assert resampling.version_gain_interval(table.where("patient_id < 0")).count() == 0


def test_transitions_count_steps_to_the_next_visit(spark):
    """Patient 1 has a gap over several ranges of follow-ups, two images at one visit and one without known labels."""
    rows = [(1, 0, "Mass"), (1, 0, "Edema|Mass"), (1, 5000, "Edema"), (1, 5001, "unheard of"), (1, 5002, "Mass"), (2, 3, "Mass"), (2, 4, None), (2, 9, " Edema | Hernia")]
    studies = spark.createDataFrame(rows, "patient_id long, follow_up long, finding_labels string")
    got = {(r.from_label, r.to_label): tuple(r)[2:] for r in labels.label_transitions(studies).collect()}
    # Steps: {Edema, Mass} to {Edema}, {Edema} to none, none to {Mass}, {Mass} to {Edema, Hernia}.
    assert got == {
        ("Mass", "Edema"): (2, 2, 1, 1.0, 2.0),
        ("Mass", "Hernia"): (2, 1, 1, 0.5, 2.0),
    }
