"""Model evaluation: confusion counts, macro metrics, loss and per-slice bias audit.

Every metric is one grouped count over label cells: the label and
prediction vectors are zipped and exploded, then counted per (group, label)
with map-side partial aggregation. The shuffle carries only
groups x labels rows per task, and the macro means are a second
aggregation over that tiny result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import CURRENT_MODEL_VERSION, LABELS
from thoraxkit.operators.keys import latest_per_key, latest_with_count


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """Latest score per (image_index, model_version), with how many scorings it had."""
    return latest_with_count(
        model_scores.select("image_index", "model_version", "logits", "scored_at"),
        ["image_index", "model_version"],
        "scored_at",
        "rescored",
    )


def current_scores(model_scores: DataFrame, version: str = CURRENT_MODEL_VERSION) -> DataFrame:
    """Latest logits per image_index for one model version (filter pushed to the scan)."""
    s = model_scores.where(F.col("model_version") == version).select("image_index", "logits", "scored_at")
    return latest_per_key(s, "image_index", "scored_at").select("image_index", "logits")


def scored_with_truth(scores: DataFrame, entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Inner join of scores to non-null label vectors; rows with a NaN logit dropped."""
    truth = entries.where(F.col("label_vec").isNotNull()).select("image_index", "label_vec", *extra)
    return scores.join(truth, "image_index", "inner").where(~C.has_nan("logits"))


def with_predictions(df: DataFrame, threshold: float, inclusive: bool) -> DataFrame:
    return df.withColumn("pred", C.threshold_array(C.sigmoid_array("logits"), threshold, inclusive))


def bce_row_sum(logits: str = "logits", labels: str = "label_vec") -> Column:
    """Sum over a row's cells of the stable binary cross-entropy from logits."""
    cells = F.zip_with(
        F.col(logits),
        F.col(labels),
        lambda x, y: F.greatest(x, F.lit(0.0)) - x * y + F.log1p(F.exp(-F.abs(x))),
    )
    return F.aggregate(cells, F.lit(0.0), lambda acc, v: acc + v)


def label_counts(
    rows: DataFrame, keys: Sequence[str] = (), y: str = "label_vec", p: str = "pred", logits: str | None = None
) -> DataFrame:
    """Per group and label position: n rows, true ones, predicted ones, true positives.

    One ``posexplode`` of the zipped vectors feeds a grouped count with
    map-side partial aggregation, so the shuffle carries at most
    groups x labels rows per task whatever the row count. With ``logits``
    the same pass also sums each cell's binary cross-entropy as ``bce``.
    """
    parts = [F.col(y).alias("y"), F.col(p).alias("p")]
    if logits:
        parts.append(F.col(logits).alias("z"))
    cells = rows.select(*keys, F.posexplode(F.arrays_zip(*parts)).alias("label_id", "c"))
    yi = F.col("c.y").cast("long")
    pi = F.col("c.p").cast("long")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(yi).alias("pos"),
        F.sum(pi).alias("pp"),
        F.sum(yi * pi).alias("tp"),
    ]
    if logits:
        z = F.col("c.z")
        aggs.append(F.sum(F.greatest(z, F.lit(0.0)) - z * yi + F.log1p(F.exp(-F.abs(z)))).alias("bce"))
    return cells.groupBy(*keys, "label_id").agg(*aggs)


def label_stats(counts: DataFrame, keys: Sequence[str] = (), vocab: Sequence[str] = LABELS) -> DataFrame:
    """Confusion counts and ratios per label from ``label_counts`` (0/0 counts as 0)."""
    names = F.element_at(C.vocab_array(vocab), F.col("label_id") + 1)
    loss = ["bce"] if "bce" in counts.columns else []
    tp = F.col("tp")
    fp = F.col("pp") - F.col("tp")
    fn = F.col("pos") - F.col("tp")
    return counts.select(
        *keys,
        "label_id",
        names.alias("label"),
        "n",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        (F.col("n") - tp - fp - fn).alias("tn"),
        F.col("pos").alias("positives"),
        C.safe_ratio(tp, tp + fp).alias("precision"),
        C.safe_ratio(tp, tp + fn).alias("recall"),
        C.safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        *loss,
    )


def macro_from_stats(stats: DataFrame, keys: Sequence[str] = (), n_labels: int = len(LABELS)) -> DataFrame:
    """Unweighted label means and cell accuracy per group of ``label_stats`` rows."""
    return stats.groupBy(*keys).agg(
        F.max("n").alias("n"),
        (F.sum("precision") / n_labels).alias("precision"),
        (F.sum("recall") / n_labels).alias("recall"),
        (F.sum("f1") / n_labels).alias("f1"),
        F.sum(F.col("tp") + F.col("tn")).alias("matching"),
    ).withColumn("accuracy", F.col("matching") / (F.col("n") * n_labels).cast("double"))


def evaluation_rows(
    model_scores: DataFrame, entries: DataFrame, threshold: float, inclusive: bool, extra: Sequence[str] = ()
) -> DataFrame:
    scores = current_scores(model_scores)
    rows = scored_with_truth(scores, entries, extra)
    return with_predictions(rows, threshold, inclusive)


def per_label_metrics(rows: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    stats = label_stats(label_counts(rows), (), vocab)
    return stats.select("label", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def _global(rows: DataFrame, n_labels: int) -> DataFrame:
    """One-row summary even for empty input: n, matching cells, macro means, loss sum.

    Everything comes from one pass of per-label counts, so the scored rows
    are read once.
    """
    stats = label_stats(label_counts(rows, logits="logits"))
    return stats.agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        F.sum("precision").alias("p_sum"),
        F.sum("recall").alias("r_sum"),
        F.sum("f1").alias("f_sum"),
        F.sum(F.col("tp") + F.col("tn")).alias("matching"),
        F.sum("bce").alias("bce_sum"),
    )


def cell_accuracy(rows: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    g = _global(rows, n_labels)
    cells = F.col("n") * n_labels
    acc = F.when(F.col("n") == 0, F.lit(None)).otherwise(100.0 * F.col("matching") / cells)
    return g.select("n", cells.alias("cells"), F.coalesce("matching", F.lit(0)).cast("long").alias("matching"), acc.alias("accuracy"))


def macro_metrics(rows: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    g = _global(rows, n_labels)
    return g.select(
        (F.col("p_sum") / n_labels).alias("precision"),
        (F.col("r_sum") / n_labels).alias("recall"),
        (F.col("f_sum") / n_labels).alias("f1"),
    )


def bce_loss(rows: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    """Mean binary cross-entropy over all cells; every cell weighs the same."""
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(bce_row_sum()).alias("_s"))
    loss = F.when(F.col("n") == 0, F.lit(None)).otherwise(F.col("_s") / (F.col("n") * n_labels))
    return agg.select("n", loss.alias("loss"))


def evaluate(rows: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    """n, cell accuracy (percent), macro precision, recall, F1 and mean loss."""
    g = _global(rows, n_labels)
    cells = F.col("n") * n_labels
    empty = F.col("n") == 0
    return g.select(
        "n",
        F.when(empty, F.lit(None)).otherwise(100.0 * F.col("matching") / cells).alias("accuracy"),
        (F.col("p_sum") / n_labels).alias("precision"),
        (F.col("r_sum") / n_labels).alias("recall"),
        (F.col("f_sum") / n_labels).alias("f1"),
        F.when(empty, F.lit(None)).otherwise(F.col("bce_sum") / cells).alias("loss"),
    )


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row.

    The right side is exactly one row by construction, so this is a broadcast
    of a constant-size table, never a pairing of data rows.
    """
    return df.join(F.broadcast(one_row), how="cross")


def slice_rows(
    model_scores: DataFrame, entries: DataFrame, threshold: float = 0.5, inclusive: bool = False
) -> DataFrame:
    """Scored rows with gender M/F and an integer age in 0..100."""
    rows = evaluation_rows(model_scores, entries, threshold, inclusive, ["patient_gender", "patient_age"])
    return rows.select(
        "image_index",
        "label_vec",
        "pred",
        C.norm_gender("patient_gender").alias("gender"),
        C.int_or_null("patient_age").alias("age"),
    ).where(F.col("gender").isNotNull() & F.col("age").between(0, 100))


def slice_counts(rows: DataFrame) -> DataFrame:
    """Per-label counts per (gender, age_group) from ``slice_rows`` in one pass.

    The rows are counted per (gender, age, label); ages are integers in
    0..100, so that table has at most 2 x 101 x labels rows however many
    studies there are. The age mean and population deviation (0 scales by
    1) of the rows, the z-score, the age group and the slice totals are all
    computed from it.
    """
    fine = label_counts(rows, ["gender", "age"])
    # The whole table is at most 2 x 101 x labels rows, so one task sums it.
    everything = Window.partitionBy()
    k = F.when(F.col("label_id") == 0, F.col("n")).otherwise(F.lit(0))
    n_all = F.sum(k).over(everything)
    mean = F.sum(k * F.col("age")).over(everything) / n_all
    var = F.sum(k * F.col("age") * F.col("age")).over(everything) / n_all - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = (F.col("age") - mean) / F.when(std == 0, F.lit(1.0)).otherwise(std)
    grouped = fine.withColumn("age_group", C.age_group(z))
    return grouped.groupBy("gender", "age_group", "label_id").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos"), F.sum("pp").alias("pp"), F.sum("tp").alias("tp")
    )


def slice_metrics(counts: DataFrame, n_labels: int = len(LABELS)) -> DataFrame:
    """Macro metrics and cell accuracy per observed (gender, age_group) from ``slice_counts``."""
    keys = ["gender", "age_group"]
    stats = label_stats(counts, keys)
    return macro_from_stats(stats, keys, n_labels).select(
        "gender", "age_group", "n", "precision", "recall", "f1", "accuracy"
    )


def slice_label_recall(counts: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Recall per label within each slice, from ``slice_counts``."""
    keys = ["gender", "age_group"]
    out = label_stats(counts, keys, vocab)
    recall = F.when(F.col("positives") == 0, F.lit(None)).otherwise(F.col("tp") / F.col("positives"))
    return out.select("gender", "age_group", "label", "positives", "tp", recall.alias("recall"))


def mean_over_slices(slices: DataFrame) -> DataFrame:
    return slices.agg(
        F.count(F.lit(1)).alias("slices"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.avg("accuracy").alias("accuracy"),
    )


def bias_verdict(slices: DataFrame, max_gap: float = 0.1) -> DataFrame:
    """Gap between best and worst slice accuracy, the verdict and the favored slices.

    ``slices`` is bounded by genders x age groups, so one group holds it all.
    """
    named = slices.select("accuracy", F.concat_ws(", ", "gender", "age_group").alias("name"))
    agg = named.agg(
        F.max("accuracy").alias("hi"),
        F.min("accuracy").alias("lo"),
        F.collect_list(F.struct("accuracy", "name")).alias("all"),
    )
    favored = F.array_sort(
        F.transform(F.filter(F.col("all"), lambda s: s["accuracy"] == F.col("hi")), lambda s: s["name"])
    )
    gap = F.col("hi") - F.col("lo")
    return agg.select(gap.alias("gap"), (gap >= F.lit(max_gap)).alias("biased"), favored.alias("favored"))


def bias_audit(slices: DataFrame, max_gap: float = 0.1) -> DataFrame:
    """Slice metrics with the verdict on every row and a flag on the best slices.

    ``slices`` has one row per (gender, age group), so a whole-table window
    (one task) finds the best and worst accuracy without reading it twice.
    """
    everything = Window.partitionBy()
    hi = F.max("accuracy").over(everything)
    lo = F.min("accuracy").over(everything)
    return slices.select(
        "gender",
        "age_group",
        "n",
        "precision",
        "recall",
        "f1",
        "accuracy",
        ((hi - lo) >= F.lit(max_gap)).alias("biased"),
        (F.col("accuracy") == hi).alias("best"),
    )


def compare_model_versions(
    model_scores: DataFrame,
    entries: DataFrame,
    old: str,
    new: str,
    threshold: float = 0.3,
    vocab: Sequence[str] = LABELS,
) -> DataFrame:
    """Per label F1 and recall of two model versions on images both scored."""
    s_old = current_scores(model_scores, old).withColumnRenamed("logits", "l_old")
    s_new = current_scores(model_scores, new).withColumnRenamed("logits", "l_new")
    truth = entries.where(F.col("label_vec").isNotNull()).select("image_index", "label_vec")
    both = s_old.join(s_new, "image_index").join(truth, "image_index")
    both = both.where(~C.has_nan("l_old") & ~C.has_nan("l_new"))
    both = both.select(
        "label_vec",
        C.threshold_array(C.sigmoid_array("l_old"), threshold).alias("p_old"),
        C.threshold_array(C.sigmoid_array("l_new"), threshold).alias("p_new"),
    )
    cells = both.select(
        F.posexplode(F.arrays_zip(F.col("label_vec").alias("y"), F.col("p_old").alias("a"), F.col("p_new").alias("b"))).alias("label_id", "c")
    )
    y, a, b = (F.col(f"c.{k}").cast("long") for k in ("y", "a", "b"))
    counts = cells.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("pos"),
        F.sum(a).alias("pa"),
        F.sum(y * a).alias("ta"),
        F.sum(b).alias("pb"),
        F.sum(y * b).alias("tb"),
    )

    def f1_recall(pp: str, tp: str):
        t = F.col(tp)
        fp = F.col(pp) - t
        fn = F.col("pos") - t
        return C.safe_ratio(2 * t, 2 * t + fp + fn), C.safe_ratio(t, t + fn)

    f1o, ro = f1_recall("pa", "ta")
    f1n, rn = f1_recall("pb", "tb")
    names = F.element_at(C.vocab_array(vocab), F.col("label_id") + 1)
    return counts.select(
        names.alias("label"),
        "n",
        f1o.alias("f1_old"),
        f1n.alias("f1_new"),
        ro.alias("recall_old"),
        rn.alias("recall_new"),
        (f1n - f1o).alias("f1_delta"),
    )
