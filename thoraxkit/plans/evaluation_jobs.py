"""Evaluation and bias jobs over a folder of input tables.

Each job takes ``(spark, base)``: ``base`` is the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thoraxkit.functions.vocab import CURRENT_MODEL_VERSION, OLD_MODEL_VERSION
from thoraxkit.operators import entries as E
from thoraxkit.operators import evaluation as V
from thoraxkit.sources.tables import table


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return E.build_entries(
        table(spark, base, "study_entries"),
        table(spark, base, "manifest_objects"),
        table(spark, base, "image_objects"),
    )


def _rows(spark: SparkSession, base: str, threshold: float = 0.3, inclusive: bool = True) -> DataFrame:
    return V.evaluation_rows(table(spark, base, "model_scores"), _entries(spark, base), threshold, inclusive)


def _slices(spark: SparkSession, base: str) -> DataFrame:
    return V.slice_counts(V.slice_rows(table(spark, base, "model_scores"), _entries(spark, base), 0.5, False))


def cell_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy per label cell at p >= 0.3 for the current model."""
    return V.cell_accuracy(_rows(spark, base))


def per_label_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 per label at p >= 0.3."""
    return V.per_label_metrics(_rows(spark, base))


def macro_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted means over the 15 labels of precision, recall and F1 at p >= 0.3."""
    return V.macro_metrics(_rows(spark, base))


def bce_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean binary cross-entropy over all label cells."""
    return V.bce_loss(_rows(spark, base))


def evaluate_model(spark: SparkSession, base: str) -> DataFrame:
    """Cell accuracy, macro metrics at p >= 0.3 and mean loss of the current model."""
    return V.evaluate(_rows(spark, base))


def slice_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Macro metrics and accuracy per gender and age-group slice at p > 0.5."""
    return V.slice_metrics(_slices(spark, base))


def slice_label_recall(spark: SparkSession, base: str) -> DataFrame:
    """Recall per label within each slice."""
    return V.slice_label_recall(_slices(spark, base))


def mean_over_slices(spark: SparkSession, base: str) -> DataFrame:
    """Slice metrics averaged over slices, unweighted."""
    return V.mean_over_slices(slice_metrics(spark, base))


def bias_verdict(spark: SparkSession, base: str, max_gap: float = 0.1) -> DataFrame:
    """Accuracy gap between best and worst slice, verdict and favored slices."""
    return V.bias_verdict(slice_metrics(spark, base), max_gap)


def bias_audit(spark: SparkSession, base: str, max_gap: float = 0.1) -> DataFrame:
    """Per-slice metrics with the bias verdict and the best slices flagged."""
    return V.bias_audit(slice_metrics(spark, base), max_gap)


def latest_scores(spark: SparkSession, base: str) -> DataFrame:
    """Latest score per image and model version with its rescoring count."""
    return V.latest_scores(table(spark, base, "model_scores"))


def compare_model_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per-label F1 and recall of the older and the current model on images both scored."""
    return V.compare_model_versions(
        table(spark, base, "model_scores"), _entries(spark, base), OLD_MODEL_VERSION, CURRENT_MODEL_VERSION
    )


def _probs(spark: SparkSession, base: str, threshold: float = 0.3, inclusive: bool = True) -> DataFrame:
    from thoraxkit.operators import predictions as PD

    return PD.threshold_scores(V.current_scores(table(spark, base, "model_scores")), threshold, inclusive)


def threshold_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probabilities and 0/1 predictions at 0.3 (inclusive) for the current model."""
    return _probs(spark, base)


def decode_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Predicted label names per image, or 'No Findings'."""
    from thoraxkit.operators import predictions as PD

    return PD.decode_predictions(_probs(spark, base))


def label_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Label-to-probability map of the labels at or above 0.3."""
    from thoraxkit.operators import predictions as PD

    return PD.label_probabilities(_probs(spark, base))


def top_k_labels(spark: SparkSession, base: str) -> DataFrame:
    """Three likeliest labels per image with catalog names and descriptions."""
    from thoraxkit.operators import predictions as PD

    return PD.top_k_labels(_probs(spark, base), table(spark, base, "disease_catalog"))


def top_k_kept_labels(spark: SparkSession, base: str) -> DataFrame:
    """Up to three labels per image among those at or above 0.3."""
    from thoraxkit.operators import predictions as PD

    return PD.top_k_kept_labels(_probs(spark, base))


def describe_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Catalog details for every predicted label of every image."""
    from thoraxkit.operators import predictions as PD

    return PD.describe_predictions(_probs(spark, base), table(spark, base, "disease_catalog"))


def label_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC per label of the current model over all scored studies."""
    from thoraxkit.operators import curves

    return curves.label_auc(_rows(spark, base))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Per-label confusion counts, precision, recall and F1 at cut-offs 0.05 to 0.95."""
    from thoraxkit.operators import curves

    return curves.threshold_sweep(_rows(spark, base))


def calibration_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Per label and probability decile: mean probability, positive rate and the label's calibration error."""
    from thoraxkit.operators import curves

    return curves.calibration(_rows(spark, base))
