"""Jobs over the study metadata: cleaning, labels, demographics, splits, profiles.

Each job takes ``(spark, base)`` where ``base`` is the folder of input tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thoraxkit.functions import columns as C
from thoraxkit.operators import cleaning as CL
from thoraxkit.operators import entries as E
from thoraxkit.operators import labels as L
from thoraxkit.operators import profile_history as PH
from thoraxkit.operators import profiling as PR
from thoraxkit.operators import splits as S
from thoraxkit.operators import validation as VA
from thoraxkit.operators.evaluation import attach_scalars
from thoraxkit.operators.keys import first_per_key, merge_by_priority_column
from thoraxkit.operators.ranking import with_position
from thoraxkit.operators.upsert import LINE_COLUMNS, read_entries, upsert_lines
from thoraxkit.session import job_dir, materialize
from thoraxkit.sources import files, headed_csv, versions
from thoraxkit.sources.tables import read_metadata as _read_metadata
from thoraxkit.sources.tables import table

log = logging.getLogger(__name__)


def _se(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "study_entries")


def _studies(spark: SparkSession, base: str) -> DataFrame:
    return E.latest_studies(_se(spark, base), ["finding_labels", "patient_id", "follow_up", "patient_gender", "patient_age"])


def read_metadata(spark: SparkSession, base: str) -> DataFrame:
    """The four metadata columns the jobs use, key trimmed, every line kept."""
    return _read_metadata(spark, base)


#: What a metadata file must have, in any order.
CSV_COLUMNS = (
    "line_id long, source_file string, image_index string, finding_labels string, follow_up long, patient_id long, "
    "patient_age string, patient_gender string, view_position string, original_width int, original_height int, pixel_spacing double"
)


def load_metadata_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All headed metadata CSV files under ``folder`` as one typed table.

    It is stored under ``output``, by default a new folder in the shared one, and beside it
    the lines that were set aside, with their file and the reason.
    """
    return headed_csv.load_headed(spark, folder, StructType.fromDDL(CSV_COLUMNS), output or job_dir(spark, "metadata_csv"))[0]


def dedupe_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The last metadata line per trimmed image key."""
    cols = ["finding_labels", "patient_id", "patient_age", "patient_gender"]
    return E.latest_studies(_se(spark, base), cols).select(
        "line_id", "image_index", "finding_labels", "patient_id", "patient_age", "patient_gender"
    )


def clean_metadata(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The metadata repaired into one row per image.

    It is stored under ``output``/images, by default in a new folder in the shared one, and
    the log of all repairs beside it.
    """
    folder = output or job_dir(spark, "clean_metadata")
    clean, log_rows = CL.clean_metadata(_se(spark, base))
    log_rows.write.mode("overwrite").parquet(f"{folder}/log")
    return files.write_parquet(clean, f"{folder}/images")


def preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first ``n`` de-duplicated studies in metadata order (a top-n report)."""
    first = dedupe_by_key(spark, base).orderBy("line_id").limit(n)
    # At most n rows remain, so one ordered window is enough.
    return first.select(
        F.row_number().over(Window.orderBy("line_id")).alias("rank"), "image_index", "finding_labels"
    )


def parse_labels(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed label names per metadata line."""
    return L.parse_labels(_se(spark, base))


def encode_label_ids(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary ids per line, with unknown names reported."""
    return L.encode_label_ids(_se(spark, base))


def multi_hot(spark: SparkSession, base: str) -> DataFrame:
    """The 15-wide 0/1 label vector per study."""
    return L.multi_hot(_studies(spark, base))


def cast_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Integer age and M/F gender per line; failures null and flagged."""
    return VA.cast_demographics(_se(spark, base))


def check_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Missing gender or age, unparsable ages and ages outside 0..100."""
    return VA.check_demographics(_se(spark, base))


def check_label_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Lines with null labels or names outside the vocabulary."""
    return VA.check_label_vocabulary(_se(spark, base))


def check_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Label shares of all label occurrences and the rare-class warning."""
    return L.check_class_balance(_studies(spark, base))


def label_frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Studies per label name, overall and with a stored image."""
    stored = E.stored_keys(table(spark, base, "manifest_objects"), table(spark, base, "image_objects"))
    return L.label_frequencies(_studies(spark, base), stored)


def label_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index label -> image ids in metadata order, stored as JSON lines and read back."""
    index = L.label_index(_studies(spark, base))
    path = job_dir(spark, "label_index")
    files.write_label_index(index, path)
    return files.read_label_index(spark, path)


def labels_by_rarity(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary labels ranked from rarest to commonest."""
    return L.labels_by_rarity(_studies(spark, base), L.vocab_table(spark))


def label_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Studies per ordered label pair with lift against independence."""
    return L.label_cooccurrence(_studies(spark, base))


def patient_history(spark: SparkSession, base: str) -> DataFrame:
    """Per patient: studies, follow-up range, abnormal studies and distinct genders."""
    return L.patient_history(_studies(spark, base))


def approx_patients_per_label(spark: SparkSession, base: str) -> DataFrame:
    """Distinct patients per label."""
    return L.approx_patients_per_label(_studies(spark, base))


def approx_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate age deciles per gender over valid ages of all lines."""
    demo = VA.cast_demographics(_se(spark, base)).where(F.col("age").between(0, 100) & F.col("gender").isNotNull())
    qs = [i / 10 for i in range(1, 10)]
    agg = demo.groupBy("gender").agg(F.percentile_approx("age", qs, 10000).alias("v"))
    out = agg.select("gender", F.posexplode("v").alias("i", "age_q"))
    return out.select("gender", F.round((F.col("i") + 1) / 10.0, 1).alias("q"), F.col("age_q").cast("int"))


def bucketize_age(spark: SparkSession, base: str) -> DataFrame:
    """Age z-scores of studies binned into four right-closed age groups."""
    studies = _studies(spark, base).select("image_index", C.int_or_null("patient_age").alias("age"))
    studies = studies.where(F.col("age").isNotNull())
    stats = studies.agg(F.avg("age").alias("_m"), F.stddev_pop("age").alias("_s"))
    out = attach_scalars(studies, stats)
    std = F.when((F.col("_s") == 0) | F.col("_s").isNull(), 1.0).otherwise(F.col("_s"))
    out = out.withColumn("age_z", (F.col("age") - F.col("_m")) / std)
    return out.select("image_index", "age", "age_z", C.age_group("age_z").alias("age_group"))


def merge_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Metadata files merged in file-name order; a later file wins a shared key."""
    se = E.trimmed_lines(_se(spark, base)).select("image_index", "source_file", "line_id", "finding_labels")
    return merge_by_priority_column(se, "image_index", "source_file", "line_id")


def ordered_split(spark: SparkSession, base: str) -> DataFrame:
    """Unshuffled 60/20/20 split of all metadata lines by line_id."""
    return S.ordered_split(_se(spark, base).select("line_id")).select("line_id", "split")


def _ordered_metadata(spark: SparkSession, base: str) -> DataFrame:
    return S.ordered_split(_read_metadata(spark, base))


def serving_view(spark: SparkSession, base: str) -> DataFrame:
    """The serving split without its label column."""
    return _ordered_metadata(spark, base).where(F.col("split") == "serving").select(
        "line_id", "image_index", "patient_gender", "patient_age"
    )


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split of the ordered split, plus the total."""
    return S.split_summary(ordered_split(spark, base))


def _expectations(spark: SparkSession, base: str) -> DataFrame:
    # Inference reads the train rows in several grouped passes.
    split = materialize(_ordered_metadata(spark, base))
    train = split.where(F.col("split") == "train").drop("line_id", "split")
    return PR.infer_expectations(train)


def infer_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Expectations from the train split, written as JSON and read back."""
    path = job_dir(spark, "expectations")
    files.write_expectations(_expectations(spark, base), path)
    return files.read_expectations(spark, path)


def validate_expectations(spark: SparkSession, base: str) -> DataFrame:
    """Eval and serving splits checked against the inferred expectations."""
    exp = infer_expectations(spark, base)
    expected = [r["column"] for r in exp.select("column").collect()]
    split = _ordered_metadata(spark, base)
    eval_df = split.where(F.col("split") == "eval").drop("line_id", "split")
    serving = split.where(F.col("split") == "serving").drop("line_id", "split", "finding_labels")
    return PR.validate_expectations(eval_df, "eval", exp, expected).unionByName(
        PR.validate_expectations(serving, "serving", exp, expected)
    )


def compare_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Train and eval statistics of age, gender and labels side by side."""
    meta = _read_metadata(spark, base)
    demo = VA.cast_demographics(_se(spark, base)).select("line_id", "age", "gender")
    joined = meta.select("line_id", "finding_labels").join(demo, "line_id")
    split = S.ordered_split(joined)
    return PR.compare_profiles(split, ["age", "gender", "finding_labels"], ["age"])


def profile(spark: SparkSession, base: str) -> DataFrame:
    """Column profile of the metadata per ordered split; ages that aren't whole numbers count as missing.

    The split is computed once and checkpointed: the profile's statistics,
    histograms and top values each read it.
    """
    rows = _ordered_metadata(spark, base).drop("line_id").withColumn("patient_age", C.int_or_null("patient_age"))
    split = materialize(rows)
    return PR.profile(split)


def profile_history(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """How the profile of the metadata developed with each file.

    Profiles of files are stored under ``output``, by default a new folder in the shared
    one, and only files that it lacks are read.
    """
    lines = _se(spark, base).withColumn("patient_age", C.int_or_null("patient_age"))
    columns = [c for c in lines.columns if c not in ("line_id", "source_file", "loaded_at")]
    return PH.running_profile(PH.add_files(lines, columns, (output or job_dir(spark, "profile_history")) + "/files"))


def upsert_metadata(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Load all metadata files into the keyed entries table under ``output``.

    Lines that it has are left alone. Of a line that several files have, the first file's is
    taken. Without ``output``, the table starts in a new folder in the shared one.
    """
    root = output or job_dir(spark, "entries_table")
    # One load for all files: each costs a pass over the lines stored so far.
    lines = _se(spark, base).select("source_file", *LINE_COLUMNS)
    upsert_lines(spark, first_per_key(lines, "line_id", F.coalesce("source_file", F.lit(""))), root)
    return read_entries(spark, root)


def log_malformed(findings: DataFrame, path: str) -> int:
    """Write findings to ``path`` and log how many there are."""
    findings.write.mode("overwrite").json(path)
    n = findings.sparkSession.read.schema("check string, severity string, key string").json(path).count()
    if n:
        log.warning("%d malformed manifest(s); details in %s", n, path)
    return n


def patient_label_persistence(spark: SparkSession, base: str) -> DataFrame:
    """Per label: consecutive follow-up pairs where a finding persists or newly appears."""
    return L.label_persistence(_studies(spark, base))


SPLIT_COLUMNS = "image_index string, finding_labels string, patient_id long, patient_age string, patient_gender string, line_id long, change string, split string"


def _next_version(spark: SparkSession, before: DataFrame, lines: DataFrame, seed: int) -> DataFrame:
    """The images of a version: those of the one ``before``, with the new ``lines`` worked in.

    ``change`` says which were 'added' or 'changed'. Images stay on their side of the split.
    """
    compared = ["finding_labels", "patient_age", "patient_gender"]
    fields = [*compared, "patient_id", "line_id"]
    fresh = E.latest_studies(lines, fields).select("image_index", F.struct(*fields).alias("new"))
    known = before.select("image_index", "split", F.struct(*fields).alias("old"))
    merged = materialize(known.join(fresh, "image_index", "full"))
    older = F.col("new").isNull() | (F.col("old.line_id") > F.col("new.line_id"))
    same = older | F.struct(*[f"old.{c}" for c in compared]).eqNullSafe(F.struct(*[f"new.{c}" for c in compared]))
    kept = merged.where(F.col("old").isNotNull()).select(
        "image_index", F.when(older, F.col("old")).otherwise(F.col("new")).alias("row"), F.when(~same, "changed").alias("change"), "split"
    )
    ranked = with_position(S.hashed_order(merged.where(F.col("old").isNull()).select("image_index", F.col("new").alias("row")), "image_index", seed), ["_h", "image_index"])
    side = F.when(F.col("_pos") * 5 < F.col("_n") + 5, "test").otherwise("train")
    added = ranked.select("image_index", "row", F.lit("added").alias("change"), side.alias("split"))
    return kept.unionByName(added).select("image_index", *[f"row.{c}" for c in fields], "change", "split")


def versioned_splits(spark: SparkSession, base: str, output: str | None = None, seed: int = 42) -> DataFrame:
    """Publish train and test sets anew after each day of metadata loads; one row per version.

    A version has the latest line per image among all loaded by the end of its day. A fifth
    of the images that are new in it, rounded up, join the test set for good. Versions are
    added to those under ``output``, by default a new folder in the shared one. Days that
    were published before are left alone.
    """
    prefix, schema = output or job_dir(spark, "versioned_splits"), StructType.fromDDL(SPLIT_COLUMNS)
    lines = _se(spark, base)
    day = F.to_date("loaded_at")
    last = versions.published(spark, prefix).agg(F.max("version")).first()[0]
    loaded = lines.where(day > F.lit(last).cast("date")) if last else lines
    for row in loaded.select(day.alias("day")).distinct().orderBy("day").collect():
        before = versions.read_versions(spark, prefix, schema) if last else spark.createDataFrame([], schema)
        last = versions.publish(_next_version(spark, before, lines.where(day == F.lit(row.day)), seed), prefix, str(row.day))
    sizes = [F.count_if(F.col(c) == value).alias(value) for c, value in (("change", "added"), ("change", "changed"), ("split", "train"), ("split", "test"))]
    everything = versions.read_all_versions(spark, prefix, schema)
    return everything.groupBy(F.col("version").cast("date").alias("version")).agg(F.count(F.lit(1)).alias("images"), *sizes)
