"""Sampling, selection and split jobs over studies and stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.operators import entries as E
from thoraxkit.operators import features as FE
from thoraxkit.operators import sampling as SA
from thoraxkit.operators import splits as S
from thoraxkit.operators.keys import union_ids as _union
from thoraxkit.session import job_dir, materialize
from thoraxkit.sources import files, store
from thoraxkit.sources.tables import table


def _studies(spark: SparkSession, base: str) -> DataFrame:
    studies = E.latest_studies(table(spark, base, "study_entries"), ["finding_labels", "patient_id"])
    return E.with_vocab_labels(studies)


def curate_balanced_sample(spark: SparkSession, base: str) -> DataFrame:
    """Class-balanced study sample, rarest labels first; the ids are written one per line."""
    picked = SA.curate_balanced_sample(_studies(spark, base).where(F.col("finding_labels").isNotNull()))
    files.write_ids(picked, job_dir(spark, "curated_ids"))
    return picked


def trim_overrepresented(spark: SparkSession, base: str) -> DataFrame:
    """The curated sample with Infiltration and Effusion cut back to the cap."""
    return SA.trim_overrepresented(curate_balanced_sample(spark, base))


def _selection(spark: SparkSession, base: str) -> DataFrame:
    path = job_dir(spark, "selected_ids")
    files.write_ids(trim_overrepresented(spark, base), path)
    return files.read_ids(spark, path)


def select_by_ids(spark: SparkSession, base: str) -> DataFrame:
    """Manifest files whose name was selected, one row per name with its smallest hash."""
    entries = store.read_manifests(table(spark, base, "manifest_objects"))
    sel = _selection(spark, base).withColumnRenamed("image_index", "relpath")
    hit = entries.join(sel, "relpath", "left_semi")
    return hit.groupBy("relpath").agg(F.min("md5").alias("md5"))


def pending_ids(spark: SparkSession, base: str) -> DataFrame:
    """Selected ids with no stored object yet (plain file-name match)."""
    entries = store.manifest_entries(table(spark, base, "manifest_objects"))
    ok = store.fetch_by_hash(entries, table(spark, base, "image_objects")).where(F.col("status") == "ok")
    saved = ok.select(F.col("relpath").alias("image_index"))
    return _selection(spark, base).join(saved, "image_index", "left_anti")


def _train_with_labels(spark: SparkSession, base: str) -> DataFrame:
    from thoraxkit.plans.store_jobs import _holdout_of_ingest

    train = _holdout_of_ingest(spark, base).where(F.col("split") == "train").select("image_index")
    studies = _studies(spark, base).select("image_index", "line_id", "labels")
    return studies.join(train, "image_index", "left_semi")


def select_for_augmentation(spark: SparkSession, base: str) -> DataFrame:
    """Training images chosen for augmentation: rare-class pairs plus a random share."""
    # The selection counts, ranks and draws from the train rows in several passes.
    return SA.select_for_augmentation(materialize(_train_with_labels(spark, base)))


def union_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct union of the curated sample and the augmentation selection."""
    a = curate_balanced_sample(spark, base).select(C.strip_ws("image_index").alias("image_index"))
    b = select_for_augmentation(spark, base).select(C.strip_ws("image_index").alias("image_index"))
    return _union(a, b)


def append_augmented(spark: SparkSession, base: str) -> DataFrame:
    """Train rows plus two augmented copies of each selected image."""
    from thoraxkit.plans.feature_jobs import encoded_splits

    train = encoded_splits(spark, base).where(F.col("split") == "train")
    return FE.append_augmented(train, select_for_augmentation(spark, base)).select(
        "image_index", "split", "age_z", "gender_vec", "label_vec"
    )


def random_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 70/10/20 train/val/test split of the entries."""
    from thoraxkit.plans.store_jobs import entries_table

    return S.random_split(entries_table(spark, base).select("image_index")).select("image_index", "split")


def _entries_with_patient(spark: SparkSession, base: str) -> DataFrame:
    from thoraxkit.plans.store_jobs import entries_table

    patients = E.latest_studies(table(spark, base, "study_entries"), ["patient_id"]).select("image_index", "patient_id")
    return entries_table(spark, base).select("image_index").join(patients, "image_index")


def patient_split(spark: SparkSession, base: str) -> DataFrame:
    """Holdout split by patient: all of a patient's studies on one side."""
    return S.patient_split(_entries_with_patient(spark, base)).select("image_index", "patient_id", "split")


def split_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Patients whose studies fall in more than one split of the image-level holdout."""
    rows = _entries_with_patient(spark, base)
    split = S.holdout_split(rows.select("image_index"))
    return S.split_leakage(rows.join(split, "image_index"))
