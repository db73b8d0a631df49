"""What scores say about labels and groups: suspect labels and fairer cut-offs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import AGE_GROUPS, LABELS
from thoraxkit.operators.evaluation import attach_scalars
from thoraxkit.operators.ranking import values_at_ranks


def _cells(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per label of every row: ``label_id``, whether it is ``carried``, and its probability ``p``."""
    zipped = F.arrays_zip(F.col("label_vec").alias("y"), F.col("probs").alias("p"))
    cells = rows.select(*keys, F.posexplode(zipped).alias("label_id", "c"))
    return cells.select(*keys, "label_id", (F.col("c.y") == 1).alias("carried"), F.col("c.p").alias("p"))


def suspect_labels(rows: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Labels that a model confidently contradicts: ``image_index``, ``label``, ``problem`` and ``prob``.

    ``rows`` has ``image_index``, ``label_vec`` and ``probs``. How sure is sure differs
    between labels, so the scores themselves tell: the model is confident of a label from
    the mean probability of those that carry it on, and of its absence from the mean of
    1 - p of the others on. If both hold the likelier counts. A label is 'missing' if the
    model is confident of it and the study lacks it, and 'doubtful' in the opposite case.
    Labels that all or no studies carry have no such means and give no rows.
    """
    cells = _cells(rows, "image_index")
    p = F.col("p")
    means = cells.groupBy("label_id").agg(
        F.avg(F.when(F.col("carried"), p)).alias("sure"), F.avg(F.when(~F.col("carried"), 1 - p)).alias("sure_not")
    )
    known = means.where(F.col("sure").isNotNull() & F.col("sure_not").isNotNull())
    present, absent = p >= F.col("sure"), 1 - p >= F.col("sure_not")
    problem = F.when(~F.col("carried") & present & (~absent | (p > 0.5)), "missing").when(F.col("carried") & absent & (~present | (p < 0.5)), "doubtful")
    # One row per label of the vocabulary.
    judged = cells.join(F.broadcast(known), "label_id").withColumn("problem", problem).where(F.col("problem").isNotNull())
    label = F.element_at(C.vocab_array(vocab), F.col("label_id") + 1)
    return judged.select("image_index", label.alias("label"), "problem", p.alias("prob"))


def mitigate_bias(rows: DataFrame, threshold: float = 0.5, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Cut-offs per gender, age group and label that give every group the overall sensitivity.

    ``rows`` has ``gender``, ``age``, ``label_vec`` and ``probs``, without nulls. The target
    of a label is the share of all its carriers above ``threshold``. The ``cutoff`` of a
    group is the highest probability among its carriers that at least this share of them
    reaches. Recall and the share of false alarms are given before and after. Without
    carriers in a group there is no cut-off and no recall, and without others no false alarms.
    """
    ages = rows.agg(F.avg("age").alias("_mean"), F.stddev_pop("age").alias("_std"))
    z = (F.col("age") - F.col("_mean")) / F.when(F.col("_std") == 0, 1.0).otherwise(F.col("_std"))
    keys = ["gender", "age_group", "label_id"]
    cells = _cells(attach_scalars(rows, ages).withColumn("age_group", C.age_group(z)), *keys[:2])
    carried, p = F.col("carried"), F.col("p")

    slot = F.array_position(F.array(*map(F.lit, AGE_GROUPS)), F.col("age_group")) - 1 + F.when(F.col("gender") == "F", len(AGE_GROUPS)).otherwise(0)
    cells = cells.withColumn("group", (slot * len(vocab) + F.col("label_id")).cast("int"))

    # At most one row per gender, age group and label.
    groups = cells.groupBy("group", *keys).agg(
        F.count_if(carried).alias("positives"),
        F.count_if(carried & (p > threshold)).alias("found"),
        F.count_if(~carried).alias("others"),
        F.count_if(~carried & (p > threshold)).alias("false_before"),
    )
    overall = groups.groupBy("label_id").agg(F.sum("positives").alias("all_positives"), F.sum("found").alias("all_found"))
    # The fewest carriers that are the target share of the group, in whole numbers.
    fewest = F.expr("greatest(1, (all_found * positives + all_positives - 1) div all_positives)")
    ranks = groups.where(F.col("positives") > 0).join(overall, "label_id").select("group", fewest.alias("rank"))
    reached = cells.where(carried).groupBy("group", F.col("p").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cutoffs = values_at_ranks(reached, ranks).withColumnRenamed("value", "cutoff")
    after = cells.join(F.broadcast(cutoffs), "group").groupBy("group", "cutoff").agg(
        F.count_if(carried & (p >= F.col("cutoff"))).alias("kept"), F.count_if(~carried & (p >= F.col("cutoff"))).alias("false_after")
    )

    def share(part: str, whole: str):
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    label = F.element_at(C.vocab_array(vocab), F.col("label_id") + 1)
    return groups.join(after, "group", "left").select(
        "gender",
        "age_group",
        label.alias("label"),
        "positives",
        share("found", "positives").alias("recall_before"),
        "cutoff",
        share("kept", "positives").alias("recall_after"),
        share("false_before", "others").alias("false_alarms_before"),
        share("false_after", "others").alias("false_alarms_after"),
    )
