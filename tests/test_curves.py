"""ROC AUC and the cut-off sweep against brute-force computations on built rows."""

from __future__ import annotations

import math
import random

import pytest

from thoraxkit.operators import curves

VOCAB = ("a", "b", "c", "d")


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # Coarse logits so that equal scores (ties) are frequent.
        z = [round(rng.gauss(0, 2), 1) for _ in VOCAB]
        y = [rng.random() < 0.4, 0, 1, rng.random() < 0.5]
        out.append((f"k{i}", [int(v) for v in y], z))
    # Odd rows: an extreme logit (probability rounds to 1.0) and an exact zero.
    out.append(("big", [1, 0, 1, 0], [40.0, -40.0, 0.0, 0.0]))
    return out


def _brute_auc(pairs):
    pos = [z for y, z in pairs if y == 1]
    neg = [z for y, z in pairs if y == 0]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return credit / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rows = _rows(3000, 11)
    df = spark.createDataFrame(rows, "image_index string, label_vec array<int>, logits array<double>")
    return rows, df


def test_label_auc_matches_pairwise_count(scored):
    rows, df = scored
    got = {r["label"]: r for r in curves.label_auc(df, vocab=VOCAB).collect()}
    for j, name in enumerate(VOCAB):
        cells = [(y[j], z[j]) for _, y, z in rows]
        want = _brute_auc(cells)
        assert got[name]["positives"] == sum(y for y, _ in cells)
        assert got[name]["negatives"] == sum(1 - y for y, _ in cells)
        if want is None:
            assert got[name]["auc"] is None
        else:
            assert math.isclose(got[name]["auc"], want, rel_tol=1e-12)


def test_label_auc_spans_several_sorted_slices(spark, scored):
    _, df = scored
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        one = {r["label"]: r["auc"] for r in curves.label_auc(df.coalesce(1), vocab=VOCAB).collect()}
        many = {r["label"]: r["auc"] for r in curves.label_auc(df.repartition(7), vocab=VOCAB).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert one.keys() == many.keys()
    for k in one:
        assert (one[k] is None and many[k] is None) or math.isclose(one[k], many[k], rel_tol=1e-12)


def test_threshold_sweep_matches_direct_counts(scored):
    rows, df = scored
    got = {(r["label"], r["threshold"]): r for r in curves.threshold_sweep(df, vocab=VOCAB).collect()}
    assert len(got) == len(VOCAB) * len(curves.SWEEP_CUTOFFS)
    for j, name in enumerate(VOCAB):
        for t in curves.SWEEP_CUTOFFS:
            tp = fp = fn = tn = 0
            for _, y, z in rows:
                p = 1.0 / (1.0 + math.exp(-z[j]))
                hit = p >= t
                tp += hit and y[j] == 1
                fp += hit and y[j] == 0
                fn += (not hit) and y[j] == 1
                tn += (not hit) and y[j] == 0
            r = got[(name, t)]
            assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
            assert r["precision"] == (tp / (tp + fp) if tp + fp else 0.0)


def test_calibration_matches_direct_bins(scored):
    rows, df = scored
    got = {(r["label"], r["bin"]): r for r in curves.calibration(df, vocab=VOCAB).collect()}
    for j, name in enumerate(VOCAB):
        groups: dict[int, list[tuple[float, int]]] = {}
        for _, y, z in rows:
            p = 1.0 / (1.0 + math.exp(-z[j]))
            groups.setdefault(min(math.floor(p * 10), 9), []).append((p, y[j]))
        total = sum(len(v) for v in groups.values())
        ece = sum(len(v) * abs(sum(p for p, _ in v) / len(v) - sum(t for _, t in v) / len(v)) for v in groups.values()) / total
        assert {b for (lab, b) in got if lab == name} == set(groups)
        for b, v in groups.items():
            r = got[(name, b)]
            assert r["n"] == len(v)
            assert math.isclose(r["mean_prob"], sum(p for p, _ in v) / len(v), rel_tol=1e-9)
            assert math.isclose(r["positive_rate"], sum(t for _, t in v) / len(v), rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(r["ece"], ece, rel_tol=1e-9)
