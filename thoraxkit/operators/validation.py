"""Row-level data checks. Every check returns a findings table, never raises,
except ``fail_if_any`` which a pipeline calls after writing findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import LABELS


class ValidationFailed(RuntimeError):
    """Raised when a blocking check found problems."""


def cast_demographics(lines: DataFrame) -> DataFrame:
    """Integer age and normalized gender per line; failures are null and flagged."""
    age = C.int_or_null("patient_age")
    gender = C.norm_gender("patient_gender")
    return lines.select(
        "line_id",
        age.alias("age"),
        gender.alias("gender"),
        age.isNotNull().alias("age_ok"),
        gender.isNotNull().alias("gender_ok"),
    )


def check_demographics(lines: DataFrame, low: int = 0, high: int = 100) -> DataFrame:
    """Findings per line: missing gender or age, unparsable age, age outside low..high."""
    raw_age = F.col("patient_age")
    age = C.int_or_null("patient_age")
    findings = F.array(
        F.when(F.col("patient_gender").isNull(), F.struct(F.lit("missing_gender").alias("check"), F.lit(None).cast("string").alias("value"))),
        F.when(raw_age.isNull(), F.struct(F.lit("missing_age").alias("check"), F.lit(None).cast("string").alias("value"))),
        F.when(raw_age.isNotNull() & age.isNull(), F.struct(F.lit("unparsable_age").alias("check"), raw_age.alias("value"))),
        F.when((age < low) | (age > high), F.struct(F.lit("age_out_of_range").alias("check"), raw_age.alias("value"))),
    )
    found = lines.select("line_id", F.explode(F.filter(findings, lambda s: s.isNotNull())).alias("f"))
    return found.select("line_id", "f.check", "f.value")


def check_label_vocabulary(lines: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Lines whose labels are null or contain names outside the vocabulary; [] is valid."""
    names = C.parse_label_names("finding_labels")
    bad = C.unknown_names(names, vocab)
    problem = F.when(F.col("finding_labels").isNull(), F.lit("null")).when(F.size(bad) > 0, F.lit("unknown_label"))
    out = lines.select(
        "line_id", problem.alias("problem"), F.coalesce(bad, F.array().cast("array<string>")).alias("bad")
    )
    return out.where(F.col("problem").isNotNull())


def label_format_ok(value: str = "value"):
    """True when text is a whole integer literal or a JSON list of integers."""
    number = r"-?(0|[1-9][0-9]*)"
    return C.strip_ws(value).rlike(rf"^-?[0-9]+$|^\[\s*({number}(\s*,\s*{number})*)?\s*\]$")


def check_label_format(values: DataFrame, key: str = "image_index", value: str = "value") -> DataFrame:
    """Rows whose label text is neither an integer nor a list of integers (nulls listed)."""
    ok = F.coalesce(label_format_ok(value), F.lit(False))
    return values.where(~ok).select(key, value)


def verify_store_hashes(objects: DataFrame) -> DataFrame:
    """Objects whose content hash, length or path disagree with their recorded hash."""
    md5 = F.col("object_md5")
    expected_path = F.concat(F.substring(md5, 1, 2), F.lit("/"), F.substring(md5, 3, 1 << 20))
    bad_hash = F.coalesce(F.md5("content") != F.lower(md5), F.lit(True))
    bad_length = F.coalesce(F.col("length") != F.length("content"), F.lit(True))
    bad_path = ~F.coalesce(F.col("path").endswith(expected_path), F.lit(False))
    out = objects.select(
        "object_md5", bad_hash.alias("bad_hash"), bad_length.alias("bad_length"), bad_path.alias("bad_path")
    )
    return out.where(F.col("bad_hash") | F.col("bad_length") | F.col("bad_path"))


BLOCKING_CHECKS = ("undecodable", "not_grayscale")


def findings_summary(findings: DataFrame) -> DataFrame:
    """Count findings per check; image decoding and mode failures are errors, the rest warnings."""
    counts = findings.groupBy("check").agg(F.count(F.lit(1)).alias("findings"))
    severity = F.when(F.col("check").isin(*BLOCKING_CHECKS), "error").otherwise("warning")
    return counts.select("check", "findings", severity.alias("severity"))


def fail_if_any(findings: DataFrame, what: str) -> None:
    """Raise when a blocking findings table is not empty (one cheap probe)."""
    if findings.limit(1).count() > 0:
        raise ValidationFailed(f"{what}: findings present")
