"""Pointer files, manifests and fetching by hash."""

from __future__ import annotations

from thoraxkit.sources import store


def test_read_pointers_variants(spark):
    rows = [
        ("a.dvc", "outs:\n  - md5: abc123\n"),
        ("b.dvc", "outs:\n- md5: d41d8cd98f00b204e9800998ecf8427e.dir\n  size: 10\n  nfiles: 2\n  path: data\n"),
        ("c.dvc", "outs:\n- md5 broken\n  size: [unclosed\n"),
        ("d.dvc", "deps: []\n"),
        ("e.dvc", None),
    ]
    df = spark.createDataFrame(rows, "path string, body string")
    got = {r["path"]: r for r in store.read_pointers(df).collect()}
    assert set(got) == {"a.dvc", "b.dvc"}
    assert got["a.dvc"]["md5"] == "abc123" and got["a.dvc"]["size"] is None
    assert (got["b.dvc"]["size"], got["b.dvc"]["nfiles"], got["b.dvc"]["target"]) == (10, 2, "data")


def test_manifests_and_fetch(spark):
    mans = spark.createDataFrame(
        [
            ("m1.dir", '[{"md5": "aa11", "relpath": "x.png"}, {"md5": "bb22", "relpath": "y.png"}, {"md5": "cc33", "relpath": "z.png"}]'),
            ("m2.dir", '[{"md5": "aa11", "relpath": "x.png"'),
        ],
        "object_md5 string, body string",
    )
    entries = store.read_manifests(mans)
    assert entries.count() == 3
    assert [r["key"] for r in store.malformed_manifests(mans).collect()] == ["m2.dir"]
    objs = spark.createDataFrame(
        [("aa11", 3, bytearray(b"abc")), ("cc33", 0, bytearray(b"")), ("1a11", 1, bytearray(b"z"))],
        "object_md5 string, length long, content binary",
    )
    got = {r["relpath"]: r["status"] for r in store.fetch_by_hash(store.manifest_entries(mans), objs).collect()}
    assert got == {"x.png": "ok", "y.png": "missing", "z.png": "empty"}
