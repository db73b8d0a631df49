"""Jobs over the image store: pointers, manifests, fetching, ingest, image checks
and image featurization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.operators import entries as E
from thoraxkit.operators import images as I
from thoraxkit.operators import labels as L
from thoraxkit.operators import splits as S
from thoraxkit.operators import validation as VA
from thoraxkit.operators.keys import first_per_key
from thoraxkit.plans.metadata_jobs import log_malformed
from thoraxkit.session import job_dir, materialize
from thoraxkit.sources import files, store
from thoraxkit.sources.tables import table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return table(spark, base, name)


def read_pointers(spark: SparkSession, base: str) -> DataFrame:
    """The first ``outs`` entry of every readable pointer file."""
    return store.read_pointers(_t(spark, base, "pointer_files"))


def read_manifests(spark: SparkSession, base: str) -> DataFrame:
    """Entries of well-formed manifests; malformed ones are logged with their hash."""
    mans = _t(spark, base, "manifest_objects")
    log_malformed(store.malformed_manifests(mans), job_dir(spark, "manifest_findings"))
    return store.read_manifests(mans)


def resolve_pointers(spark: SparkSession, base: str) -> DataFrame:
    """Pointers matched to stored manifests on the full hash."""
    return store.resolve_pointers(read_pointers(spark, base), _t(spark, base, "manifest_objects"))


def fetch_by_hash(spark: SparkSession, base: str) -> DataFrame:
    """Every manifest entry with its bytes and status; non-ok entries go to a rejects table."""
    entries = store.manifest_entries(_t(spark, base, "manifest_objects"))
    fetched = store.fetch_by_hash(entries, _t(spark, base, "image_objects"))
    fetched.where(F.col("status") != "ok").select("relpath", "md5", "status").write.mode("overwrite").parquet(
        job_dir(spark, "fetch_rejects")
    )
    return fetched


def storage_usage(spark: SparkSession, base: str) -> DataFrame:
    """Objects and bytes per top-level hash folder and overall."""
    objs = _t(spark, base, "image_objects").select(store.object_folder("path").alias("folder"), "length")
    agg = objs.rollup("folder").agg(F.count(F.lit(1)).alias("objects"), F.sum("length").alias("bytes"))
    return agg.select("folder", "objects", "bytes", (F.col("bytes") / 1048576.0).alias("mib"))


def list_objects(spark: SparkSession, base: str) -> DataFrame:
    """Every stored object with its kind (image or manifest), hash folder and size.

    Only listing columns are read; the image bytes stay in the scan.
    """
    images = _t(spark, base, "image_objects").select("path", F.lit("image").alias("kind"), "object_md5", "length")
    mans = _t(spark, base, "manifest_objects").select(
        "path", F.lit("manifest").alias("kind"), "object_md5", F.length(F.encode("body", "UTF-8")).cast("long").alias("length")
    )
    listed = images.unionByName(mans)
    return listed.select("path", "kind", "object_md5", store.object_folder("path").alias("folder"), "length")


def list_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Stored objects listed by no manifest, and listed entries with no object."""
    entries = store.manifest_entries(_t(spark, base, "manifest_objects"))
    objs = _t(spark, base, "image_objects").select(F.col("object_md5").alias("md5"))
    unlisted = objs.join(entries.select("md5"), "md5", "left_anti").select(
        F.lit("unlisted").alias("side"), "md5", F.lit(None).cast("string").alias("relpath")
    )
    missing = entries.join(objs, "md5", "left_anti").select(F.lit("missing").alias("side"), "md5", "relpath")
    return unlisted.unionByName(missing)


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    """Manifest entries joined to the latest metadata line of their image."""
    entries = store.manifest_entries(_t(spark, base, "manifest_objects"))
    studies = E.latest_studies(_t(spark, base, "study_entries"), ["finding_labels", "patient_gender", "patient_age"])
    return E.attach_labels(entries, studies)


def verify_store_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Objects whose hash, length or path disagree with their bytes."""
    return VA.verify_store_hashes(_t(spark, base, "image_objects"))


def entries_table(spark: SparkSession, base: str) -> DataFrame:
    return E.build_entries(_t(spark, base, "study_entries"), _t(spark, base, "manifest_objects"), _t(spark, base, "image_objects"))


def build_entries(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Entries of stored images, written as Parquet and from there as a headed CSV.

    They replace those under ``output``, by default a new folder in the shared one.
    """
    folder = output or job_dir(spark, "entries")
    written = files.write_parquet(entries_table(spark, base).select(*E.ENTRY_COLUMNS), f"{folder}/parquet")
    files.write_csv(written, f"{folder}/csv")
    return written


def ingested(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return E.ingest(
        _t(spark, base, "pointer_files"), _t(spark, base, "manifest_objects"),
        _t(spark, base, "image_objects"), _t(spark, base, "study_entries"),
    )


def ingest_images(spark: SparkSession, base: str) -> DataFrame:
    """Resolve, fetch and label stored images; write the table and the rejects."""
    out, rejects = ingested(spark, base)
    folder = job_dir(spark, "ingest")
    files.write_parquet(rejects, f"{folder}/rejects")
    return files.write_parquet(out, f"{folder}/images")


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 train/test split of the ingested studies, written by split."""
    keys = ingested(spark, base)[0].select("image_index").distinct()
    split = S.holdout_split(keys)
    prefix = job_dir(spark, "holdout")
    return files.publish_splits(split, prefix).select("image_index", "split")


def _holdout_of_ingest(spark: SparkSession, base: str) -> DataFrame:
    return S.holdout_split(ingested(spark, base)[0].select("image_index").distinct())


def publish_splits(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Ingested images written under one prefix partitioned by split; what was written.

    They replace all splits under ``output``, by default a new folder in the shared one.
    """
    data, _ = ingested(spark, base)
    joined = data.join(_holdout_of_ingest(spark, base), "image_index")
    written = files.publish_splits(joined, output or job_dir(spark, "published"))
    return written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("long").alias("bytes_in")
    )


def _fetched_ok(spark: SparkSession, base: str) -> DataFrame:
    entries = store.manifest_entries(_t(spark, base, "manifest_objects"))
    return store.fetch_by_hash(entries, _t(spark, base, "image_objects")).where(F.col("status") == "ok")


def with_content(spark: SparkSession, base: str, rows: DataFrame, md5: str = "md5") -> DataFrame:
    """Add the stored bytes to rows that are settled otherwise, so that they move only once."""
    objects = _t(spark, base, "image_objects").select(F.col("object_md5").alias(md5), "content")
    return rows.join(objects, md5)


def stored_images(spark: SparkSession, base: str) -> DataFrame:
    """``relpath`` and ``md5`` of every image that can be fetched; the smaller hash stands for a repeated path."""
    return first_per_key(_fetched_ok(spark, base).select("relpath", "md5"), "relpath", "md5")


def export_files(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """One file per stored image under ``output``/files/<split>; keys that can't be file names are listed beside it.

    ``output`` is by default a new folder in the shared one.
    """
    split = _holdout_of_ingest(spark, base).withColumnRenamed("image_index", "relpath")
    rows = stored_images(spark, base).join(split, "relpath").withColumnRenamed("relpath", "image_index")
    root = output or job_dir(spark, "export")
    files.rejected_keys(rows).write.mode("overwrite").parquet(f"{root}/rejected")
    return files.export_files(with_content(spark, base, rows), f"{root}/files")


def build_requests(spark: SparkSession, base: str) -> DataFrame:
    """Scoring request payloads for stored images with their demographics."""
    ok = stored_images(spark, base)
    meta = E.latest_studies(_t(spark, base, "study_entries"), ["patient_gender", "patient_age"])
    j = with_content(spark, base, ok.join(meta, ok["relpath"] == meta["image_index"]))
    gender = F.when(F.upper(C.strip_ws("patient_gender")) == "M", "M").otherwise("F")
    age = F.coalesce(C.int_or_null("patient_age"), F.lit(0))
    data = F.regexp_replace(F.base64("content"), r"[\r\n]", "")
    payload = F.to_json(F.struct(F.array(F.struct(data.alias("data"), gender.alias("gender"), age.alias("age"))).alias("instances")))
    return j.select("image_index", payload.alias("payload"))


def read_images(spark: SparkSession, base: str) -> DataFrame:
    """Decoded size, channels, depth and samples per stored object."""
    return I.read_images(_t(spark, base, "image_objects").select("object_md5", "content"))


def _gray(spark: SparkSession, base: str) -> DataFrame:
    return I.to_grayscale(read_images(spark, base))


def to_grayscale(spark: SparkSession, base: str) -> DataFrame:
    """8-bit gray pixels of every decodable 8-bit image."""
    return _gray(spark, base)


def resize_images(spark: SparkSession, base: str) -> DataFrame:
    """Gray images resized to 224 x 224."""
    return I.resize_images(_gray(spark, base))


def equalize_contrast(spark: SparkSession, base: str) -> DataFrame:
    """CLAHE of the resized gray images."""
    return I.equalize_contrast(I.resize_images(_gray(spark, base)))


def normalize_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Resized gray images as floats in 0..1."""
    return I.normalize_pixels(I.resize_images(_gray(spark, base)))


def pixel_range(spark: SparkSession, base: str) -> DataFrame:
    """Minimum and maximum gray level per decoded image."""
    return I.pixel_range(_gray(spark, base))


def check_grayscale(spark: SparkSession, base: str, output: str | None = None, strict: bool = False) -> DataFrame:
    """Stored images that are not 8-bit grayscale or do not decode.

    They are written under ``output``, by default a new folder in the shared one. With
    ``strict`` the job then fails if there are any.
    """
    found = I.check_grayscale(_t(spark, base, "image_objects").select("object_md5", "content"))
    written = files.write_parquet(found, output or job_dir(spark, "grayscale_findings"))
    if strict:
        VA.fail_if_any(written, "grayscale check")
    return written


def check_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Commonest image size, distinct sizes and the size-deviation alert."""
    return I.check_dimensions(_t(spark, base, "image_objects").select("object_md5", "content"))


def findings_summary(spark: SparkSession, base: str) -> DataFrame:
    """Findings per check across label, demographic and image checks."""
    se = _t(spark, base, "study_entries")
    f1 = VA.check_label_vocabulary(se).select(F.col("problem").alias("check"))
    f2 = VA.check_demographics(se).select("check")
    f3 = I.check_grayscale(_t(spark, base, "image_objects").select("object_md5", "content")).select(F.col("reason").alias("check"))
    return VA.findings_summary(f1.unionByName(f2).unionByName(f3))


def _augment_selection(spark: SparkSession, base: str) -> DataFrame:
    from thoraxkit.plans.sample_jobs import select_for_augmentation

    return select_for_augmentation(spark, base)


def augment_images(spark: SparkSession, base: str) -> DataFrame:
    """Two seeded random variants of each image selected for augmentation."""
    chosen = _augment_selection(spark, base).withColumnRenamed("image_index", "relpath")
    picked = stored_images(spark, base).join(chosen, "relpath", "left_semi")
    rows = with_content(spark, base, picked).select(F.col("relpath").alias("image_index"), "content")
    gray = I.to_grayscale(I.read_images(rows, "image_index"), "image_index")
    return I.augment_images(gray)


def preprocess_images(spark: SparkSession, base: str) -> DataFrame:
    """Full featurization of ingested images: gray, 224 x 224, CLAHE, 0..1 floats,
    with age z-score and one-hot gender, written as Parquet."""
    from thoraxkit.plans.feature_jobs import encoded_splits

    data, _ = ingested(spark, base)
    columns = ["image_index", "split", "age_z", "gender_vec", "label_vec"]
    keyed = data.select("image_index", "object_md5").join(encoded_splits(spark, base), "image_index")
    rows = materialize(keyed.select("object_md5", "split", F.struct(*columns).alias("row")))

    def featurized(part: DataFrame) -> DataFrame:
        # Pixels come last and are never exchanged: they take many times the room of the stored bytes.
        img = I.read_images(with_content(spark, base, part, "object_md5"), "row")
        gray = I.equalize_contrast(I.resize_images(I.to_grayscale(img, "row"), key="row"))
        return I.normalize_pixels(gray, key="row").select("row.image_index", "row.split", "pixels", "row.age_z", "row.gender_vec", "row.label_vec")

    return files.write_grown_splits(rows, featurized, job_dir(spark, "preprocessed"))


def validate_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Every finding of the validation suite over the ingested table.

    Label, demographic and image checks per row, the class-balance warning,
    the size alert and schema anomalies of the eval and serving splits,
    as one table: check, severity, key, detail.
    """
    from thoraxkit.plans.metadata_jobs import validate_expectations

    data, rejects = ingested(spark, base)
    # Every check reads the ingested rows; only those of images need the bytes.
    data, rejects = materialize(data.drop("content")), materialize(rejects)
    vocab = C.vocab_array()
    labels = data.select("image_index", "labels")
    bad_labels = labels.select(
        F.when(F.col("labels").isNull(), "null").when(F.exists("labels", lambda x: ~F.array_contains(vocab, x)), "unknown_label").alias("check"),
        F.col("image_index").alias("key"),
        F.to_json("labels").alias("detail"),
    ).where(F.col("check").isNotNull())
    demo = data.select(
        "image_index", F.col("gender").alias("patient_gender"), F.col("age").alias("patient_age")
    ).withColumnRenamed("image_index", "line_id")
    demo_f = VA.check_demographics(demo).select("check", F.col("line_id").alias("key"), F.col("value").alias("detail"))
    images = with_content(spark, base, data.select("object_md5").distinct(), "object_md5")
    gray = I.check_grayscale(images).select(
        F.col("reason").alias("check"), F.col("object_md5").alias("key"), F.lit(None).cast("string").alias("detail")
    )
    dims = I.check_dimensions(images).where("alert").select(
        F.lit("size_deviation").alias("check"), F.lit(None).cast("string").alias("key"),
        F.format_string("width_std=%.3f height_std=%.3f", "width_std", "height_std").alias("detail"),
    )
    studies = data.select("image_index", F.array_join("labels", "|").alias("finding_labels"))
    balance = L.check_class_balance(studies).where("warn").select(
        F.lit("class_imbalance").alias("check"), F.col("label").alias("key"), F.format_string("share=%.6f", "share").alias("detail")
    )
    schema = validate_expectations(spark, base).select(
        F.col("kind").alias("check"), F.concat_ws("/", "split", "column").alias("key"), F.col("count").cast("string").alias("detail")
    )
    rej = rejects.select(F.concat(F.lit("object_"), "status").alias("check"), F.col("relpath").alias("key"), F.col("md5").alias("detail"))
    allf = bad_labels.unionByName(demo_f).unionByName(gray).unionByName(dims).unionByName(balance).unionByName(schema).unionByName(rej)
    sev = F.when(F.col("check").isin(*VA.BLOCKING_CHECKS), "error").otherwise("warning")
    return allf.select("check", sev.alias("severity"), "key", "detail")
