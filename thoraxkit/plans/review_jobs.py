"""Jobs that use a model's scores to review the model, its cut-offs and the labels themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import CURRENT_MODEL_VERSION, OLD_MODEL_VERSION
from thoraxkit.operators import entries as E
from thoraxkit.operators import labels as L
from thoraxkit.operators import resampling, review
from thoraxkit.operators.evaluation import current_scores
from thoraxkit.session import materialize
from thoraxkit.sources.tables import table


def _labelled_studies(spark: SparkSession, base: str) -> DataFrame:
    """``image_index``, ``label_vec``, ``patient_id``, ``gender`` and ``age`` of all studies with labels."""
    studies = E.latest_studies(table(spark, base, "study_entries"), ["finding_labels", "patient_id", "patient_gender", "patient_age"])
    vec = C.multi_hot(C.parse_label_names("finding_labels")).alias("label_vec")
    return studies.where(F.col("finding_labels").isNotNull()).select(
        "image_index", vec, "patient_id", C.norm_gender("patient_gender").alias("gender"), C.int_or_null("patient_age").alias("age")
    )


def _usable_scores(spark: SparkSession, base: str, version: str) -> DataFrame:
    """The latest scores of a model version; images whose latest score isn't finite have none."""
    return current_scores(table(spark, base, "model_scores"), version).where(C.finite_vector("logits"))


def _probabilities(spark: SparkSession, base: str) -> DataFrame:
    scores = _usable_scores(spark, base, CURRENT_MODEL_VERSION).select("image_index", C.sigmoid_array("logits").alias("probs"))
    return _labelled_studies(spark, base).join(scores, "image_index")


def version_gain_interval(spark: SparkSession, base: str) -> DataFrame:
    """Gain of the current model over the older one in each overall metric, with a 95 % interval."""
    predictions = [
        _usable_scores(spark, base, version).select("image_index", C.threshold_array(C.sigmoid_array("logits"), 0.3).alias(name))
        for version, name in ((OLD_MODEL_VERSION, "pred_old"), (CURRENT_MODEL_VERSION, "pred_new"))
    ]
    studies = _labelled_studies(spark, base).select("image_index", "patient_id", "label_vec")
    return resampling.version_gain_interval(studies.join(predictions[0], "image_index").join(predictions[1], "image_index"))


def suspect_labels(spark: SparkSession, base: str) -> DataFrame:
    """Study labels that the current model confidently contradicts, for a second reading."""
    # The thresholds come from the same rows that are judged by them.
    return review.suspect_labels(materialize(_probabilities(spark, base).select("image_index", "label_vec", "probs")))


def mitigate_bias(spark: SparkSession, base: str) -> DataFrame:
    """Cut-offs that give every gender and age group at least the overall sensitivity, and their false alarms."""
    rows = _probabilities(spark, base).where(F.col("gender").isNotNull() & F.col("age").between(0, 100))
    return review.mitigate_bias(materialize(rows.select("gender", "age", "label_vec", "probs")))


def label_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often one finding is followed by another at a patient's next visit."""
    studies = E.latest_studies(table(spark, base, "study_entries"), ["finding_labels", "patient_id", "follow_up"])
    return L.label_transitions(studies)
