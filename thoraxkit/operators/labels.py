"""Label parsing, encoding and label statistics over the metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.functions import columns as C
from thoraxkit.functions.vocab import LABELS
from thoraxkit.operators.evaluation import attach_scalars
from thoraxkit.operators.keys import latest_per_key


def parse_labels(lines: DataFrame) -> DataFrame:
    """line_id and the trimmed, non-empty label names in order (repeats kept)."""
    return lines.select("line_id", C.parse_label_names("finding_labels").alias("labels"))


def encode_label_ids(lines: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Vocabulary ids per line (null if any name is unknown) and the unknown names."""
    parsed = parse_labels(lines).where(F.col("labels").isNotNull())
    return parsed.select(
        "line_id", C.label_ids("labels", vocab).alias("label_ids"), C.unknown_names("labels", vocab).alias("unknown")
    )


def multi_hot(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """15-wide 0/1 vector per study; unknown names ignored, null labels give null."""
    return studies.select("image_index", C.multi_hot(C.parse_label_names("finding_labels"), vocab).alias("label_vec"))


def study_label_pairs(studies: DataFrame, vocab: Sequence[str] | None = LABELS) -> DataFrame:
    """One row per (study, distinct label name); vocabulary names only unless ``vocab`` is None."""
    names = C.distinct_names(C.parse_label_names("finding_labels"))
    if vocab is not None:
        names = C.known_names(names, vocab)
    return studies.select("*", F.explode(names).alias("label"))


def label_frequencies(studies: DataFrame, stored: DataFrame) -> DataFrame:
    """Studies per label name (unknown names included) and how many have a stored image."""
    flagged = studies.join(stored.withColumn("_stored", F.lit(1)), "image_index", "left")
    pairs = study_label_pairs(flagged, None)
    counts = pairs.groupBy("label").agg(
        F.count(F.lit(1)).alias("studies"), F.count("_stored").alias("stored")
    )
    total = studies.agg(F.count("finding_labels").alias("_total"))
    out = attach_scalars(counts, total)
    return out.select("label", "studies", "stored", (F.col("studies") / F.col("_total")).alias("share"))


def label_index(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Long-form inverted index: (label, image_index, ord = line_id)."""
    pairs = study_label_pairs(studies, vocab)
    return pairs.select("label", "image_index", F.col("line_id").alias("ord"))


def labels_by_rarity(studies: DataFrame, spark_vocab: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Vocabulary labels ranked rarest first; ties to the label seen first, then lower id."""
    pairs = study_label_pairs(studies, vocab)
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("studies"), F.min("line_id").alias("_first"))
    full = spark_vocab.join(counts, "label", "left").select(
        "label", "label_id", F.coalesce("studies", F.lit(0)).cast("long").alias("studies"), "_first"
    )
    # At most one row per vocabulary label, so a single ordered window is fine here.
    w = Window.orderBy(F.col("studies"), F.col("_first").asc_nulls_last(), F.col("label_id"))
    return full.select("label", "studies", F.row_number().over(w).cast("int").alias("rank"))


def vocab_table(spark, vocab: Sequence[str] = LABELS) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(vocab)], "label string, label_id int")


def label_cooccurrence(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Studies per ordered pair of distinct labels carried together, with lift.

    Pairs are formed within one study's label set (at most |vocab|^2 per
    study, bounded by the vocabulary), then counted with partial aggregation.
    """
    labelled = studies.where(F.col("finding_labels").isNotNull()).select(
        C.distinct_names(C.known_names(C.parse_label_names("finding_labels"), vocab)).alias("labels")
    )
    pairs = labelled.select(F.explode("labels").alias("label_a"), "labels").select(
        "label_a", F.explode("labels").alias("label_b")
    ).where(F.col("label_a") != F.col("label_b"))
    together = pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("together"))
    singles = labelled.select(F.explode("labels").alias("label")).groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    n = labelled.agg(F.count(F.lit(1)).alias("_n"))
    out = together.join(F.broadcast(singles.select(F.col("label").alias("label_a"), F.col("c").alias("ca"))), "label_a")
    out = out.join(F.broadcast(singles.select(F.col("label").alias("label_b"), F.col("c").alias("cb"))), "label_b")
    out = attach_scalars(out, n)
    lift = F.col("together") * F.col("_n").cast("double") / (F.col("ca") * F.col("cb"))
    return out.select("label_a", "label_b", "together", lift.alias("lift"))


def patient_history(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Per patient: studies, first and last follow-up, abnormal studies, distinct genders.

    A plain grouped aggregate with partial aggregation: a patient holding a
    large share of the rows is combined inside each task before the shuffle.
    """
    other = [v for v in vocab if v != "No Finding"]
    names = C.parse_label_names("finding_labels")
    abnormal = F.exists(names, lambda x: x.isin(*other))
    gender = F.upper(C.strip_ws("patient_gender"))
    return studies.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("studies"),
        F.min("follow_up").alias("first_follow_up"),
        F.max("follow_up").alias("last_follow_up"),
        F.count_if(F.coalesce(abnormal, F.lit(False))).alias("abnormal"),
        F.count_distinct(gender).alias("genders"),
    )


def approx_patients_per_label(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Distinct patients per label, counted exactly.

    Each task first reduces its studies to distinct (label, patient) pairs, so a
    patient or label with most of the studies adds no more than one row per task.
    """
    pairs = study_label_pairs(studies.select("image_index", "finding_labels", "patient_id"), vocab)
    return (
        pairs.select("label", "patient_id")
        .distinct()
        .groupBy("label")
        .agg(F.count("patient_id").alias("patients"))
    )


def check_class_balance(studies: DataFrame, vocab: Sequence[str] = LABELS, threshold: float = 0.1) -> DataFrame:
    """Each label's share of all label occurrences and a warning when the rarest is below threshold x total."""
    counts = study_label_pairs(studies, vocab).groupBy("label").agg(F.count(F.lit(1)).alias("studies"))
    totals = counts.agg(F.sum("studies").alias("_sum"), F.min("studies").alias("_min"))
    out = attach_scalars(counts, totals)
    return out.select(
        "label",
        "studies",
        (F.col("studies") / F.col("_sum")).alias("share"),
        (F.col("_min") < F.lit(float(threshold)) * F.col("_sum")).alias("warn"),
    )


def label_persistence(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Per label, how findings carry over between a patient's consecutive follow-ups.

    ``studies`` has patient_id, follow_up, line_id and finding_labels (one row
    per image). A visit is (patient_id, follow_up) with a non-null label
    string; if several images share a visit, the latest line stands for it.
    Each visit is paired with the same patient's follow_up + 1 by an equi-join
    on that composite key, so a patient with a large share of all studies
    spreads over many keys instead of one task. Per label over all pairs:
    ``carried`` (present at the first visit), ``persisted`` (present at both),
    ``onset`` (absent, then present) and their rates.
    """
    names = C.known_names(C.parse_label_names("finding_labels"), vocab)
    visits = latest_per_key(
        studies.where(F.col("finding_labels").isNotNull()).select(
            "patient_id", "follow_up", "line_id", C.multi_hot(names, vocab).alias("v")
        ),
        ["patient_id", "follow_up"],
        "line_id",
    ).select("patient_id", "follow_up", "v")
    following = visits.select(
        "patient_id", (F.col("follow_up") - 1).alias("follow_up"), F.col("v").alias("w")
    )
    pairs = visits.join(following, ["patient_id", "follow_up"])
    cells = pairs.select(F.posexplode(F.arrays_zip(F.col("v").alias("a"), F.col("w").alias("b"))).alias("label_id", "c"))
    a = F.col("c.a").cast("long")
    b = F.col("c.b").cast("long")
    counts = cells.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(a).alias("carried"),
        F.sum(a * b).alias("persisted"),
        F.sum((1 - a) * b).alias("onset"),
    )
    label = F.element_at(C.vocab_array(vocab), F.col("label_id") + 1)
    absent = F.col("pairs") - F.col("carried")
    return counts.select(
        label.alias("label"),
        "pairs",
        "carried",
        "persisted",
        "onset",
        F.when(F.col("carried") > 0, F.col("persisted") / F.col("carried")).alias("persistence"),
        F.when(absent > 0, F.col("onset") / absent).alias("onset_rate"),
    )


#: Follow-ups of one patient that are put in order together.
NEARBY = 1 << 10


def _next_visits(visits: DataFrame) -> DataFrame:
    """Each of the ``visits`` with the ``labels`` of the patient's next one as ``later``.

    Visits are dealt out by patient and range of follow-ups, so a patient with very many
    of them isn't put in order by one task. Only the first visit of each range is needed
    to go on from the last one of the range before.
    """
    ranged = visits.withColumn("_range", F.floor(F.col("follow_up") / NEARBY))
    inside = F.lead("labels").over(Window.partitionBy("patient_id", "_range").orderBy("follow_up"))
    firsts = ranged.groupBy("patient_id", "_range").agg(F.min_by("labels", "follow_up").alias("_first"))
    onward = firsts.select("patient_id", "_range", F.lead("_first").over(Window.partitionBy("patient_id").orderBy("_range")).alias("_onward"))
    placed = ranged.withColumn("_inside", inside)
    within = placed.where(F.col("_inside").isNotNull()).select("labels", F.col("_inside").alias("later"))
    last = placed.where(F.col("_inside").isNull()).join(onward, ["patient_id", "_range"]).where(F.col("_onward").isNotNull())
    return within.unionByName(last.select("labels", F.col("_onward").alias("later")))


def label_transitions(studies: DataFrame, vocab: Sequence[str] = LABELS) -> DataFrame:
    """Per ordered pair of labels, how often the second follows the first at a patient's next visit.

    ``studies`` has ``patient_id``, ``follow_up`` and ``finding_labels``; rows with null
    labels don't count. A visit carries the labels of all its studies, maybe none. Of the
    ``from_steps`` that begin with the first label, ``followed`` end with the second, and
    ``newly`` counts those that didn't begin with it. ``rate`` is followed / from_steps,
    and ``lift`` compares it to the share of all steps that end with the second label.
    Pairs that never occur have no row.
    """
    names = C.known_names(C.parse_label_names("finding_labels"), vocab)
    known = studies.where(F.col("finding_labels").isNotNull()).select("patient_id", "follow_up", names.alias("labels"))
    visits = known.groupBy("patient_id", "follow_up").agg(F.array_distinct(F.flatten(F.collect_set("labels"))).alias("labels"))
    # There are at most 2 to the number of labels ways for a visit to be labelled, so steps are counted by them.
    ordered = visits.withColumn("labels", F.array_sort("labels"))
    steps = _next_visits(ordered).groupBy("labels", "later").agg(F.count(F.lit(1)).alias("n"))
    begun = steps.select("n", F.explode("labels").alias("from_label")).groupBy("from_label").agg(F.sum("n").alias("from_steps"))
    ended = steps.select("n", F.explode("later").alias("to_label")).groupBy("to_label").agg(F.sum("n").alias("to_steps"))
    pairs = (
        steps.select("labels", "later", "n", F.explode("labels").alias("from_label"))
        .select("labels", "n", "from_label", F.explode("later").alias("to_label"))
        .where(F.col("from_label") != F.col("to_label"))
        .groupBy("from_label", "to_label")
        .agg(F.sum("n").alias("followed"), F.sum(F.when(F.array_contains("labels", F.col("to_label")), 0).otherwise(F.col("n"))).alias("newly"))
    )
    out = pairs.join(F.broadcast(begun), "from_label").join(F.broadcast(ended), "to_label")
    out = attach_scalars(out, steps.agg(F.sum("n").alias("steps")))
    rate = F.col("followed") / F.col("from_steps")
    return out.select("from_label", "to_label", "from_steps", "followed", "newly", rate.alias("rate"), (rate / (F.col("to_steps") / F.col("steps"))).alias("lift"))
