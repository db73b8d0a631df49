"""Embedding drift on built vectors, checked against direct computation."""

from __future__ import annotations

import math
from datetime import datetime

from thoraxkit.operators import drift


def test_embedding_drift_against_direct_stats(spark):
    rows = [
        ("a", [1.0, 5.0], datetime(2026, 1, 3)),
        ("b", [3.0, 5.0], datetime(2026, 1, 20)),
        ("a", [2.0, 5.0], datetime(2026, 2, 1)),  # a repeated extraction counts in its month
        ("c", [6.0, 7.0], datetime(2026, 2, 28, 23, 59)),
        ("d", None, datetime(2026, 2, 5)),  # no vector: ignored
    ]
    df = spark.createDataFrame(rows, "image_index string, embedding array<float>, extracted_at timestamp")
    got = {(r["period"], r["dim"]): r for r in drift.embedding_drift(df).collect()}
    assert set(got) == {("2026-01", 0), ("2026-01", 1), ("2026-02", 0), ("2026-02", 1)}
    jan, feb = got[("2026-01", 0)], got[("2026-02", 0)]
    assert (jan["n"], jan["mean"], jan["std"]) == (2, 2.0, 1.0)
    assert (feb["n"], feb["mean"], feb["std"]) == (2, 4.0, 2.0)
    assert jan["mean_shift"] == 0.0 and jan["std_ratio"] == 1.0
    assert math.isclose(feb["mean_shift"], 2.0) and math.isclose(feb["std_ratio"], 2.0)
    # Dimension 1 is constant in the first month, so no shift is defined.
    assert got[("2026-02", 1)]["mean_shift"] is None and got[("2026-01", 1)]["std"] == 0.0
