"""Helpers to compare Spark results with reference rows."""

from __future__ import annotations

import math

import duckdb


def normalize(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(base: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalize(x) for x in r) for r in out), key=repr)


TABLES = [
    "study_entries", "image_objects", "manifest_objects", "pointer_files", "image_embeddings",
    "model_scores", "score_requests", "tuning_trials", "disease_catalog",
]
