"""Profiles of files combine to the profile of everything loaded so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from thoraxkit.operators import profile_history as PH


def test_stored_profiles_combine(spark, tmp_path):
    chance = np.random.default_rng(8)
    n = 6000
    rows = pd.DataFrame(
        {
            "source_file": chance.choice(["c.csv", "a.csv", "b.csv"], n, p=[0.6, 0.3, 0.1]),
            "note": chance.choice(["", "x", "word", "Größe", None], n),
            "key": chance.integers(0, 3000, n).astype(str),
            "size": np.where(chance.random(n) < 0.1, np.nan, chance.exponential(5, n)),
        }
    )
    rows.loc[rows["source_file"] == "a.csv", "size"] = np.nan
    table, path = spark.createDataFrame(rows, "source_file string, note string, key string, size double"), str(tmp_path / "profiles")
    # Files arrive out of order, and one of them twice.
    PH.add_files(table.where("source_file = 'c.csv'"), ["note", "key", "size"], path)
    got = PH.running_profile(PH.add_files(table, ["note", "key", "size"], path)).toPandas().set_index(["source_file", "column"])
    assert len(got) == 9
    for (file, column), r in got.iterrows():
        seen = rows.loc[rows["source_file"] <= file, column]
        present = seen.dropna()
        assert (r["rows"], r["missing"]) == (len(seen), len(seen) - len(present))
        assert r["distinct"] == pytest.approx(present.nunique(), rel=0.05)
        if column != "size":
            assert r["mean_length"] == pytest.approx(present.str.len().mean())
        if column != "size" or present.empty:
            assert r[["mean", "minimum", "median", "maximum"]].isna().all()
        else:
            assert r["mean"] == pytest.approx(present.mean())
            assert (r["minimum"], r["maximum"]) == (present.min(), present.max())
            assert (present == r["median"]).any() and abs((present < r["median"]).mean() - 0.5) < 0.01
