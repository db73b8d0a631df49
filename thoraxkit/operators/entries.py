"""Study tables: de-duplicated metadata, the entries table and the ingest join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import LABELS
from thoraxkit.operators.keys import first_per_key, latest_per_key
from thoraxkit.sources import store


def trimmed_lines(study_entries: DataFrame) -> DataFrame:
    return study_entries.withColumn("image_index", C.strip_ws("image_index"))


def latest_studies(study_entries: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Metadata per trimmed image_index: the line with the largest line_id."""
    df = trimmed_lines(study_entries)
    if cols is not None:
        df = df.select("image_index", "line_id", *[c for c in cols if c not in ("image_index", "line_id")])
    return latest_per_key(df, "image_index", "line_id")


def with_vocab_labels(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Add ``labels``: the vocabulary names of finding_labels, repeats once, in first-seen order."""
    names = C.distinct_names(C.known_names(C.parse_label_names("finding_labels"), vocab))
    return studies.withColumn("labels", names)


def stored_keys(manifest_objects: DataFrame, image_objects: DataFrame) -> DataFrame:
    """Distinct relpaths of manifest entries whose object exists in the store."""
    entries = store.manifest_entries(manifest_objects)
    objs = image_objects.select(F.col("object_md5").alias("md5"))
    return entries.join(objs, "md5", "left_semi").select(F.col("relpath").alias("image_index")).distinct()


def entries_from_lines(lines: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Label names, ids, multi-hot vector, gender and integer age per line."""
    labels = C.distinct_names(C.parse_label_names("finding_labels"))
    out = lines.withColumn("labels", labels)
    ids = C.label_ids("labels", vocab)
    return out.select(
        "image_index",
        "labels",
        ids.alias("label_ids"),
        F.when(ids.isNull(), F.lit(None)).otherwise(C.multi_hot("labels", vocab)).alias("label_vec"),
        C.strip_ws("patient_gender").alias("gender"),
        C.int_or_null("patient_age").alias("age"),
        "patient_id",
        "line_id",
        "patient_gender",
        "patient_age",
    )


def build_entries(
    study_entries: DataFrame, manifest_objects: DataFrame, image_objects: DataFrame, vocab: Sequence[str] = LABELS
) -> DataFrame:
    """Entries table for stored images; the first metadata line per key wins.

    The stored-key filter is a semi join on image_index, and the
    de-duplication groups by the same key, so both reuse one shuffle.
    """
    lines = trimmed_lines(study_entries).select(
        "image_index", "line_id", "finding_labels", "patient_gender", "patient_age", "patient_id"
    )
    keys = stored_keys(manifest_objects, image_objects)
    picked = first_per_key(lines.join(keys, "image_index", "left_semi"), "image_index", "line_id")
    return entries_from_lines(picked, vocab)


ENTRY_COLUMNS = ["image_index", "labels", "label_ids", "label_vec", "gender", "age"]


def attach_labels(entries: DataFrame, studies: DataFrame) -> DataFrame:
    """Inner join of manifest entries to the latest metadata on relpath = key."""
    meta = studies.select(
        F.col("image_index").alias("relpath"), "finding_labels", "patient_gender", "patient_age"
    )
    return entries.join(meta, "relpath", "inner").select(
        "md5", "relpath", "finding_labels", "patient_gender", "patient_age"
    )


def selected_entries(pointer_files: DataFrame, manifest_objects: DataFrame) -> DataFrame:
    """Distinct (md5, relpath) entries of the manifests that a readable pointer names."""
    pointers = store.read_pointers(pointer_files).select(F.col("md5").alias("manifest_md5")).distinct()
    mans = manifest_objects.join(
        pointers, manifest_objects["object_md5"] == pointers["manifest_md5"], "left_semi"
    )
    return store.manifest_entries(mans)


def ingest(
    pointer_files: DataFrame,
    manifest_objects: DataFrame,
    image_objects: DataFrame,
    study_entries: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Resolve pointers, fetch images by hash and join them to the latest metadata.

    Returns ``(ingested, rejects)``. Labels are names split on the pipe,
    trimmed, empty and repeated names dropped; gender and age are trimmed text.
    Entries whose object is missing or empty go to rejects with their status.
    """
    entries = selected_entries(pointer_files, manifest_objects)
    # The bytes join last, so that they aren't exchanged along with the metadata.
    fetched = store.fetch_by_hash(entries, image_objects).drop("content")
    rejects = fetched.where(F.col("status") != "ok").select("relpath", "md5", "status")
    ok = fetched.where(F.col("status") == "ok")
    meta = latest_studies(study_entries, ["finding_labels", "patient_gender", "patient_age"])
    joined = ok.join(meta, ok["relpath"] == meta["image_index"], "inner")
    content = image_objects.select(F.col("object_md5").alias("md5"), "content")
    out = joined.join(content, "md5").select(
        "image_index",
        F.col("md5").alias("object_md5"),
        C.distinct_names(C.parse_label_names("finding_labels")).alias("labels"),
        C.strip_ws("patient_gender").alias("gender"),
        C.strip_ws("patient_age").alias("age"),
        "content",
    )
    return out, rejects
