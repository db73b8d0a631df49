"""Repair dirty metadata lines into one trustworthy row per image, with a log of all repairs.

A value is taken from the latest line that has a usable one, so a correction with a broken
field doesn't lose what an earlier line knew. Everything is a grouped aggregate over parsed
lines: neither their order nor an image or patient with very many of them matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import LABELS
from thoraxkit.session import materialize

NORMAL = "No Finding"
LOG = ("line_id", "image_index", "column", "value", "used", "reason")


def clean_labels(text: str | Column, vocab: Sequence[str] = LABELS) -> Column:
    """The vocabulary names in pipe-separated ``text`` in vocabulary order; null if there are none.

    Case, white space around names, and underscores or spaces between their words may
    differ. 'No Finding' goes if there is a finding.
    """
    names = F.transform(F.split(C.col(text), r"\|", -1), lambda x: F.translate(F.lower(C.strip_ws(x)), "_", " "))
    known = F.array(*[F.when(F.array_contains(names, v.lower().replace("_", " ")), v) for v in vocab])
    found = F.array_compact(known)
    findings = F.array_remove(found, NORMAL)
    return F.when(F.size(findings) > 0, findings).when(F.size(found) > 0, found)


def clean_age(text: str | Column) -> Column:
    """A whole number of years from 0 to 100, which a Y may follow; else null."""
    digits = F.regexp_extract(C.strip_ws(text), "^([0-9]+)[Yy]?$", 1)
    age = F.when(digits != "", digits).try_cast("int")
    return F.when(age.between(0, 100), age)


def _parsed(lines: DataFrame) -> DataFrame:
    """The lines with the clean values of each, null where nothing is usable."""
    return lines.select(
        "line_id",
        C.strip_ws("image_index").alias("image_index"),
        "patient_id",
        "follow_up",
        *("finding_labels", "patient_age", "patient_gender"),
        clean_labels("finding_labels").alias("labels"),
        clean_age("patient_age").alias("age"),
        C.norm_gender("patient_gender").alias("gender"),
    )


def clean_metadata(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One clean row per image, and the log of repaired, dropped and filled values.

    Images have ``patient_id`` and ``follow_up`` of their latest line, and ``labels``,
    ``age`` and ``gender`` of the latest one with a usable value. An image without a gender
    gets that of its patient's other images if all known ones agree. What can't be found is
    null, and no image is dropped. The log has the line, the ``value`` as it was, the one
    ``used`` instead (null if it was dropped) and the reason.
    """
    parsed = _parsed(lines)
    own = parsed.groupBy("image_index").agg(
        F.max_by(F.struct("patient_id", "follow_up", "line_id"), "line_id").alias("last"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("line_id"))).alias(c) for c in ("labels", "age", "gender")],
    )
    # The clean table, the log and the search for genders all start from the images.
    images = materialize(own.select("image_index", "last.*", "labels", "age", "gender"))
    patients = images.where(F.col("gender").isNotNull()).groupBy("patient_id").agg(F.min("gender").alias("least"), F.max("gender").alias("most"))
    agreed = patients.where(F.col("least") == F.col("most")).select("patient_id", F.col("least").alias("agreed"))
    # Only images without a gender have to meet their patients.
    unknown = images.where(F.col("gender").isNull()).join(agreed, "patient_id", "left")
    filled = images.where(F.col("gender").isNotNull()).withColumn("agreed", F.lit(None).cast("string")).unionByName(unknown)

    def repair(column: str, raw: str, clean: Column) -> Column:
        value = F.col(raw)
        reason = F.when(value.isNotNull() & clean.isNull(), "unusable").when(value != clean, "written differently")
        return F.struct(F.lit(column).alias("column"), value.alias("value"), clean.alias("used"), reason.alias("reason"))

    repairs = F.array(
        repair("labels", "finding_labels", F.array_join("labels", "|")),
        repair("age", "patient_age", F.col("age").cast("string")),
        repair("gender", "patient_gender", F.col("gender")),
    )
    log = parsed.select("line_id", "image_index", F.inline(repairs)).where(F.col("reason").isNotNull())
    from_patient = unknown.where(F.col("agreed").isNotNull()).select(
        "line_id", "image_index", F.lit("gender").alias("column"), F.lit(None).cast("string").alias("value"), F.col("agreed").alias("used"), F.lit("as in the patient's other images").alias("reason")
    )
    clean = filled.select("image_index", "patient_id", "follow_up", "labels", "age", F.coalesce("gender", "agreed").alias("gender"))
    return clean, log.unionByName(from_patient).select(*LOG)
