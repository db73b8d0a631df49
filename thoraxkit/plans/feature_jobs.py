"""Demographic feature jobs: fit on train, encode every split, assemble model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.operators import entries as E
from thoraxkit.operators import features as FE
from thoraxkit.operators import images as I
from thoraxkit.operators import sampling as SA
from thoraxkit.operators import splits as S
from thoraxkit.operators.keys import latest_per_key
from thoraxkit.plans.store_jobs import _holdout_of_ingest, entries_table
from thoraxkit.session import job_dir, materialize
from thoraxkit.sources import files, store
from thoraxkit.sources.tables import table


def _train_entries(spark: SparkSession, base: str) -> DataFrame:
    """Train rows of the holdout split of ingested studies, with their entries."""
    train = _holdout_of_ingest(spark, base).where(F.col("split") == "train").select("image_index")
    return entries_table(spark, base).join(train, "image_index", "left_semi")


def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Age mean and population deviation of the train split."""
    return FE.fit_scaler(_train_entries(spark, base))


def fit_categories(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct gender values of the train split."""
    return FE.fit_categories(_train_entries(spark, base).where(F.col("gender").isNotNull()))


def standardize_age(spark: SparkSession, base: str) -> DataFrame:
    """Age z-score of every study from the train-fitted scaler."""
    return FE.standardize(entries_table(spark, base), fit_scaler(spark, base)).select("image_index", "age_z")


def one_hot_gender(spark: SparkSession, base: str) -> DataFrame:
    """One-hot gender over the train-fitted categories; unseen values flagged."""
    out = FE.one_hot(entries_table(spark, base), fit_categories(spark, base))
    return out.select("image_index", "gender_vec", "unseen")


def decode_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Gender recovered from the one-hot vector."""
    cats = fit_categories(spark, base)
    enc = FE.one_hot(entries_table(spark, base), cats).select("image_index", "gender_vec")
    return FE.decode_one_hot(enc, cats).select("image_index", "gender")


def latest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Per image the embedding of the latest extraction; null embeddings dropped."""
    emb = table(spark, base, "image_embeddings").where(F.col("embedding").isNotNull())
    return latest_per_key(emb.select("image_index", "embedding", "extracted_at"), "image_index", "extracted_at").select(
        "image_index", "embedding"
    )


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Embedding, age z-score and one-hot gender per image, with its label vector."""
    ent = entries_table(spark, base)
    z = FE.standardize(ent, fit_scaler(spark, base)).select("image_index", "age_z")
    g = FE.one_hot(ent, fit_categories(spark, base)).select("image_index", "gender_vec")
    j = latest_embeddings(spark, base).join(z, "image_index").join(g, "image_index").join(
        ent.select("image_index", "label_vec"), "image_index"
    )
    j = j.where(F.col("age_z").isNotNull() & F.col("gender_vec").isNotNull())
    return FE.assemble(j).select("image_index", "features", "label_vec")


def encode_splits(entries: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit on the train rows of ``entries`` joined to ``split``; encode every row.

    Returns (encoded rows, scaler, categories). Unseen or null gender gives
    an all-zero vector.
    """
    rows = entries.join(split, "image_index")
    train = rows.where(F.col("split") == "train")
    scaler = FE.fit_scaler(train)
    cats = FE.fit_categories(train.where(F.col("gender").isNotNull()))
    enc = FE.standardize(rows, scaler)
    enc = FE.one_hot(enc, cats, null_unseen=False)
    return enc, scaler, cats


def encoded_splits(spark: SparkSession, base: str) -> DataFrame:
    # The split, both fits and the encoding each read the entries.
    ent = materialize(entries_table(spark, base).select("image_index", "label_vec", "age", "gender"))
    split = S.holdout_split(ent.select("image_index"))
    enc, _, _ = encode_splits(ent, split)
    return enc.select("image_index", "split", "age_z", "gender_vec", "label_vec")


def preprocess_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Fit on train and encode every split; the statistics and features are written."""
    ent = entries_table(spark, base)
    split = S.holdout_split(ent.select("image_index"))
    enc, scaler, cats = encode_splits(ent, split)
    folder = job_dir(spark, "preprocess")
    _fitted_statistics(scaler, cats).write.mode("overwrite").parquet(f"{folder}/stats")
    out = enc.select("image_index", "split", "age_z", "gender_vec", "label_vec")
    return files.write_parquet(out, f"{folder}/features", "split")


def embedding_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per extraction month and embedding dimension: mean, deviation and shift against the first month."""
    from thoraxkit.operators import drift

    return drift.embedding_drift(table(spark, base, "image_embeddings"))


def _fitted_statistics(scaler: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per fitted column: age has mean and deviation, gender its categories."""
    return scaler.select("column", "mean", "std").unionByName(categories.select("column", "categories"), allowMissingColumns=True)


def build_training_images(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Model-ready train and test images with labels and demographics, in one run.

    Listed images are decoded once. Those that can be used are split, and variants of rare
    and some other train images are added. All are then resized and equalized in one pass
    over the pixels. Under ``output``, by default a new folder in the shared one, are
    the ``images`` by split, the fitted ``statistics`` and the ``rejects`` with their reasons.
    """
    folder = output or job_dir(spark, "training_images")
    listed = store.manifest_entries(table(spark, base, "manifest_objects")).withColumnRenamed("md5", "object_md5")
    stored = table(spark, base, "image_objects").select("object_md5", "content").join(listed.select("object_md5"), "object_md5", "left_semi")
    decoded = I.read_images(stored).persist()
    gray = materialize(I.to_grayscale(decoded))
    status = F.when(F.col("ok").isNull(), "missing").when(~F.col("ok"), "undecodable").when(F.col("bit_depth") != 8, "not 8 bits deep")
    known = listed.join(decoded.select("object_md5", "ok", "bit_depth"), "object_md5", "left").withColumn("reason", status)
    known.where(F.col("reason").isNotNull()).select("relpath", "object_md5", "reason").write.mode("overwrite").parquet(f"{folder}/rejects")
    decoded.unpersist()

    studies = E.latest_studies(table(spark, base, "study_entries"), ["finding_labels", "patient_gender", "patient_age", "patient_id"])
    labelled = studies.where(F.col("finding_labels").isNotNull())
    entries = E.entries_from_lines(labelled).drop("label_vec", "labels").join(
        E.with_vocab_labels(labelled).select("image_index", "labels", C.multi_hot("labels").alias("label_vec")), "image_index"
    )
    usable = listed.join(gray.select("object_md5"), "object_md5", "left_semi").groupBy(F.col("relpath").alias("image_index")).agg(F.min("object_md5").alias("object_md5"))
    rows = materialize(entries.join(usable, "image_index").select("image_index", "line_id", "labels", "label_vec", "age", "gender", "object_md5"))
    encoded, scaler, categories = encode_splits(rows, S.holdout_split(rows.select("image_index")))
    _fitted_statistics(scaler, categories).write.mode("overwrite").parquet(f"{folder}/statistics")
    encoded = materialize(encoded)
    picked = SA.select_for_augmentation(encoded.where(F.col("split") == "train")).withColumn("augment", F.lit(True))
    chosen = materialize(encoded.join(picked, "image_index", "left").select(
        "image_index", "split", "label_vec", "age_z", "gender_vec", "object_md5", F.coalesce("augment", F.lit(False)).alias("augment")
    ))

    def finished(part: DataFrame) -> DataFrame:
        images = I.model_ready(part.join(gray, "object_md5").drop("object_md5"))
        return images.select("image_index", "split", "pixels", "label_vec", "age_z", "gender_vec")

    return files.write_grown_splits(chosen, finished, f"{folder}/images")
