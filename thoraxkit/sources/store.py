"""The content-addressed image store: pointer files, directory manifests, objects.

Layout: objects live at ``.../md5/<first 2 hex>/<other 30 hex>``; a directory
manifest is an object whose hash ends in ``.dir`` and whose body is a JSON
array of ``{"md5", "relpath"}``; pointer files are small YAML documents whose
first ``outs`` entry names the manifest (or another tracked file) by hash.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "array<struct<md5:string,relpath:string>>"

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("md5", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("nfiles", T.LongType()),
        T.StructField("target", T.StringType()),
    ]
)


def _as_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.strip().lstrip("-").isdigit():
        return int(v.strip())
    return None


def _parse_pointer(text):
    """First ``outs`` entry of one pointer document, or None if unreadable."""
    import yaml

    if text is None:
        return None
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError:
        return None
    if not isinstance(doc, dict):
        return None
    outs = doc.get("outs")
    if not isinstance(outs, list) or not outs or not isinstance(outs[0], dict):
        return None
    first = outs[0]
    md5 = first.get("md5")
    if md5 is None or isinstance(md5, (dict, list)):
        return None
    target = first.get("path")
    return {
        "md5": str(md5),
        "size": _as_long(first.get("size")),
        "nfiles": _as_long(first.get("nfiles")),
        "target": None if target is None else str(target),
    }


@F.pandas_udf(POINTER_SCHEMA)
def _pointer_udf(bodies: pd.Series) -> pd.DataFrame:
    rows = [_parse_pointer(b) or {"md5": None, "size": None, "nfiles": None, "target": None} for b in bodies]
    return pd.DataFrame(rows, columns=["md5", "size", "nfiles", "target"]).astype(
        {"size": "Int64", "nfiles": "Int64"}
    )


def read_pointers(pointer_files: DataFrame) -> DataFrame:
    """``path, md5, size, nfiles, target`` per readable pointer file.

    A YAML parse per file is a small per-row helper in an Arrow-batched
    pandas UDF; pointer files are few and tiny. Unreadable files give no row.
    """
    parsed = pointer_files.select("path", _pointer_udf(F.col("body")).alias("p"))
    return parsed.where(F.col("p.md5").isNotNull()).select(
        "path", "p.md5", "p.size", "p.nfiles", "p.target"
    )


def parse_manifest_bodies(manifest_objects: DataFrame) -> DataFrame:
    """Each manifest with its parsed entries (null entries when malformed)."""
    return manifest_objects.select(
        F.col("object_md5").alias("manifest_md5"),
        F.from_json(F.col("body"), MANIFEST_SCHEMA).alias("entries"),
    )


def read_manifests(manifest_objects: DataFrame) -> DataFrame:
    """One row per element of every well-formed manifest: manifest_md5, md5, relpath."""
    parsed = parse_manifest_bodies(manifest_objects).where(F.col("entries").isNotNull())
    return parsed.select("manifest_md5", F.inline("entries")).select("manifest_md5", "md5", "relpath")


def malformed_manifests(manifest_objects: DataFrame) -> DataFrame:
    """Findings for manifest bodies that are not JSON arrays of objects."""
    parsed = parse_manifest_bodies(manifest_objects)
    return parsed.where(F.col("entries").isNull()).select(
        F.lit("malformed_manifest").alias("check"),
        F.lit("warning").alias("severity"),
        F.col("manifest_md5").alias("key"),
    )


def manifest_entries(manifest_objects: DataFrame) -> DataFrame:
    """Distinct (md5, relpath) entries of all well-formed manifests."""
    return read_manifests(manifest_objects).select("md5", "relpath").distinct()


def resolve_pointers(pointers: DataFrame, manifest_objects: DataFrame) -> DataFrame:
    """Match pointer hashes to stored manifests on the full, case-sensitive hash.

    Manifests are joined by key only; AQE turns this into a broadcast when the
    manifest listing is small, and a shuffle join otherwise.
    """
    mans = manifest_objects.select(F.col("object_md5").alias("manifest_md5"))
    return pointers.join(mans, pointers["md5"] == mans["manifest_md5"], "left").select(
        "path",
        "md5",
        "manifest_md5",
        F.when(F.col("md5").endswith(".dir"), "manifest").otherwise("table").alias("kind"),
    )


def fetch_by_hash(entries: DataFrame, image_objects: DataFrame) -> DataFrame:
    """Attach each entry's bytes from the store by full hash, with a status.

    ``entries`` has ``md5, relpath``. Status is 'ok', 'missing' (no object)
    or 'empty' (zero-length object). Only the three needed object columns are
    read.
    """
    objs = image_objects.select(F.col("object_md5"), F.col("length"), F.col("content"))
    j = entries.join(objs, entries["md5"] == objs["object_md5"], "left")
    status = (
        F.when(F.col("object_md5").isNull(), "missing").when(F.col("length") == 0, "empty").otherwise("ok")
    )
    return j.select("relpath", "md5", "length", "content", status.alias("status"))


def object_folder(path_col: str = "path"):
    """The two hex characters after 'md5/' in an object path."""
    return F.regexp_extract(F.col(path_col), r"md5/([^/]{2})/", 1)
