"""Training, tuning, scoring and model storage jobs, plus tuning-log reports."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thoraxkit.functions import columns as C
from thoraxkit.operators import entries as E
from thoraxkit.operators import features as FE
from thoraxkit.operators import splits as S
from thoraxkit.operators import training as TR
from thoraxkit.operators.keys import latest_per_key, merge_by_priority_column
from thoraxkit.operators.ranking import with_position
from thoraxkit.plans.feature_jobs import latest_embeddings
from thoraxkit.plans.store_jobs import entries_table
from thoraxkit.session import job_dir, materialize
from thoraxkit.sources.tables import table

TRAIN_EPOCHS = 20
TRAIN_LEARNING_RATE = 0.02
TRAIN_BATCH = 64


def _with_embeddings(spark: SparkSession, base: str, entries: DataFrame) -> DataFrame:
    """Latest embedding, labels and demographics of every entry that has labels."""
    labelled = entries.where(F.col("label_vec").isNotNull()).select("image_index", "label_vec", "age", "gender", "line_id")
    return latest_embeddings(spark, base).join(labelled, "image_index")


def _labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    return _with_embeddings(spark, base, entries_table(spark, base))


def split_once(rows: DataFrame, splitter) -> DataFrame:
    """Split the labelled rows and keep the result cached.

    The split ranks the rows (a few passes over them) and the fitting and
    feature steps read the split rows again, so both are persisted instead
    of re-running the embedding, manifest and metadata joins for each pass.
    """
    rows = rows.persist()
    j = splitter(rows).persist()
    j.count()
    rows.unpersist()
    return j


class Preprocessors(NamedTuple):
    """What is fitted on train rows and saved with a model."""

    mean: float | None
    std: float | None
    categories: list[str]


def fit_preprocessors(j: DataFrame) -> Preprocessors:
    """Fit the scaler and categories on the train rows of a split."""
    train = j.where(F.col("split") == "train")
    scaler = FE.fit_scaler(train).first()
    return Preprocessors(scaler["mean"], scaler["std"], list(FE.fit_categories(train).first()["categories"]))


def assemble_features(rows: DataFrame, fitted: Preprocessors) -> DataFrame:
    """Add ``features`` with saved preprocessors; the age value is null for a null age."""
    spark = rows.sparkSession
    scaler = spark.createDataFrame([("age", fitted.mean, fitted.std)], "column string, mean double, std double")
    cats = spark.createDataFrame([("gender", fitted.categories)], "column string, categories array<string>")
    return FE.assemble(FE.one_hot(FE.standardize(rows, scaler), cats, null_unseen=False))


def training_input(j: DataFrame, fitted: Preprocessors) -> tuple[DataFrame, int]:
    """Stored training rows and their number of features. A missing age counts as the mean age."""
    filled = j.withColumn("age", F.coalesce(F.col("age").cast("double"), F.lit(fitted.mean), F.lit(0.0)))
    feats = assemble_features(filled, fitted._replace(mean=fitted.mean or 0.0))
    data = TR.prepare(feats.select("image_index", "features", "label_vec", "split"))
    first = data.select(F.size("features").alias("n")).first()
    return data, first["n"] if first else 0


def _train_single(spark: SparkSession, base: str):
    j = split_once(_labelled_rows(spark, base), S.holdout_split)
    fitted = fit_preprocessors(j)
    data, width = training_input(j, fitted)
    j.unpersist()
    trial = TR.Trial(0, TRAIN_EPOCHS, TRAIN_BATCH, TRAIN_LEARNING_RATE)
    return data, TR.train_trials(data, [trial], width)[0], fitted


def _append_history(spark: SparkSession, root: str, name: str, states) -> None:
    """Add the epochs of this run to the history under ``root``; earlier runs stay."""
    run_id = f"{name}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"
    TR.history_frame(spark, run_id, states).write.mode("append").partitionBy("run_id").parquet(f"{root}/history")


def train_multilabel(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Train on the holdout train split and score the test split.

    The model and its epochs are added to those under ``output``, by default a new
    folder in the shared one.
    """
    data, state, fitted = _train_single(spark, base)
    root = output or job_dir(spark, "models")
    TR.save_model(spark, f"{root}/registry", state.w, state.b, *fitted, state=state)
    _append_history(spark, root, "train_multilabel", [state])
    return TR.score(data.where(F.col("split") == "test"), state.w, state.b).select("image_index", "probs")


def _tune(spark: SparkSession, base: str, trials, name: str, output: str | None) -> DataFrame:
    j = split_once(_labelled_rows(spark, base), S.random_split)
    fitted = fit_preprocessors(j)
    data, width = training_input(j, fitted)
    j.unpersist()
    states = TR.train_trials(data, trials, width)
    root = output or job_dir(spark, "tuning")
    _append_history(spark, root, name, states)
    best = TR.best_state(states)
    spark.createDataFrame(
        [(best.trial.trial_id, best.trial.epochs, best.trial.batch_size, best.trial.learning_rate, best.trial.hidden_units)],
        "trial_id int, epochs int, batch_size int, learning_rate double, hidden_units int",
    ).write.mode("overwrite").json(f"{root}/best_params")
    refit_data = data.withColumn("split", F.when(F.col("split") == "val", "train").otherwise(F.col("split")))
    final = TR.train_trials(refit_data, [best.trial], width)[0]
    TR.save_model(spark, f"{root}/registry", final.w, final.b, *fitted, state=final)
    out = TR.trials_frame(spark, states)
    data.unpersist()
    return out


def grid_search(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All 36 combinations of the parameter grid, trained in shared scans; best refitted."""
    return _tune(spark, base, TR.grid(), "grid_search", output)


def random_search(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Ten seeded random trials; best refitted."""
    return _tune(spark, base, TR.random_trials(), "random_search", output)


def score_with_model(spark: SparkSession, base: str) -> DataFrame:
    """Score embeddings with a saved model and its saved scaler and categories.

    A model is trained and saved first (the scoring itself learns nothing),
    then loaded back from storage and applied. A row without an age has no scores.
    """
    data, state, fitted = _train_single(spark, base)
    data.unpersist()
    root = job_dir(spark, "models")
    version = TR.save_model(spark, root, state.w, state.b, *fitted)
    w, b, *saved = TR.model_arrays(TR.load_models(spark, root), version)
    ent = entries_table(spark, base).select("image_index", "age", "gender")
    rows = latest_embeddings(spark, base).join(ent, "image_index")
    return TR.score(assemble_features(rows, Preprocessors(*saved)), w, b).select("image_index", "logits", "probs", "pred")


def model_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Save the trained model as a timestamped version and load every version back."""
    data, state, fitted = _train_single(spark, base)
    data.unpersist()
    root = job_dir(spark, "models")
    TR.save_model(spark, root, state.w, state.b, *fitted)
    return TR.load_models(spark, root)


def newest_entries(study_entries: DataFrame) -> DataFrame:
    """Entries of all metadata lines merged by file, where the newest file has the say."""
    lines = E.trimmed_lines(study_entries).select(
        "image_index", "source_file", "line_id", "finding_labels", "patient_gender", "patient_age", "patient_id"
    )
    return E.entries_from_lines(merge_by_priority_column(lines, "image_index", "source_file", "line_id"))


def continue_training(spark: SparkSession, rows: DataFrame, root: str, epochs: int = 10) -> str:
    """Train the best model under ``root`` further on ``rows`` and save it as a new version.

    Its batch size and learning rate go on to hold, and its scaler and categories are
    used for the new rows and saved again, so that the weights keep their meaning.
    """
    version, batch_size, rate = TR.best_version(spark, root)
    w, b, *saved = TR.model_arrays(TR.load_models(spark, root), version)
    fitted = Preprocessors(*saved)
    j = split_once(rows, lambda r: S.random_split(r, fractions=(0.8,), names=("train", "val")))
    data, width = training_input(j, fitted)
    j.unpersist()
    trial = TR.Trial(0, epochs, batch_size or TRAIN_BATCH, rate or TRAIN_LEARNING_RATE)
    state = TR.train_trials(data, [trial], width or w.shape[1], init=(w, b))[0]
    data.unpersist()
    return TR.save_model(spark, root, state.w, state.b, *fitted, state=state)


def retrain_model(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Continue from the best saved model on older and newer labels merged; returns all versions.

    Models are read from and added to ``output``. Without it a first model is trained
    on the older labels.
    """
    root = f"{output or job_dir(spark, 'models')}/registry"
    if output is None:
        data, state, fitted = _train_single(spark, base)
        data.unpersist()
        TR.save_model(spark, root, state.w, state.b, *fitted, version="v00000000_000000", state=state)
    continue_training(spark, _with_embeddings(spark, base, newest_entries(table(spark, base, "study_entries"))), root)
    return TR.load_models(spark, root)


def _labelled_studies(spark: SparkSession, base: str) -> DataFrame:
    """``image_index``, ``patient_id``, ``label_vec``, ``gender`` and ``age`` of the latest line per image, if it has labels.

    Only images with an embedding count. Lines of others are dropped first, as there may be many.
    """
    cols = ["finding_labels", "patient_gender", "patient_age", "patient_id"]
    embedded = table(spark, base, "image_embeddings").where(F.col("embedding").isNotNull()).select("image_index")
    lines = E.trimmed_lines(table(spark, base, "study_entries").select("image_index", "line_id", *cols))
    latest = E.latest_studies(lines.join(embedded, "image_index", "left_semi"), cols)
    return latest.where(F.col("finding_labels").isNotNull()).select(
        "image_index",
        "patient_id",
        C.multi_hot(C.parse_label_names("finding_labels")).alias("label_vec"),
        C.strip_ws("patient_gender").alias("gender"),
        C.int_or_null("patient_age").alias("age"),
    )


def out_of_fold_scores(spark: SparkSession, base: str, folds: int = 5, epochs: int = TRAIN_EPOCHS, seed: int = 31) -> DataFrame:
    """Every labelled image scored by a model that never saw its patient.

    Patients are dealt at random into ``folds`` of equal size. The images of each are scored
    by a model trained on all others, with age and gender statistics fitted there too. If
    there are no others, ``probs`` is null.
    """
    images = materialize(latest_embeddings(spark, base).join(_labelled_studies(spark, base), "image_index"))
    patients = S.hashed_order(images.select("patient_id").distinct(), "patient_id", seed)
    dealt = with_position(patients, ["_h", "patient_id"]).select("patient_id", (F.col("_pos") % folds).cast("int").alias("fold"))
    rows = materialize(images.join(dealt, "patient_id"))
    scored = spark.createDataFrame([], "image_index string, probs array<double>")
    for fold in range(folds):
        j = rows.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        if len(j.select("split").distinct().take(2)) < 2:
            continue
        data, width = training_input(j, fit_preprocessors(j))
        state = TR.train_trials(data, [TR.Trial(fold, epochs, TRAIN_BATCH, TRAIN_LEARNING_RATE)], width)[0]
        scored = scored.unionByName(TR.score(data.where(F.col("split") == "test"), state.w, state.b).select("image_index", "probs"))
        data.unpersist()
    return rows.select("image_index", "patient_id", "fold").join(scored, "image_index", "left")


def monthly_images(embeddings: DataFrame, studies: DataFrame, seed: int = 23) -> tuple[DataFrame, DataFrame]:
    """Labelled images by the month in which they were new, and the embeddings of each month.

    ``embeddings`` has ``image_index``, ``embedding`` and ``extracted_at``, ``studies`` one row
    per image. In each month floor(0.8 n) of n new images, chosen at random, are for training
    and the others for validation.
    """
    month = F.date_format("extracted_at", "yyyy-MM").alias("month")
    usable = embeddings.where(F.col("embedding").isNotNull()).join(studies.select("image_index"), "image_index", "left_semi")
    extracted = materialize(latest_per_key(usable.select("image_index", month, "embedding", "extracted_at"), ["image_index", "month"], "extracted_at"))
    images = materialize(S.hashed_order(extracted.groupBy("image_index").agg(F.min("month").alias("month")), "image_index", seed))
    sizes = images.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    # One row per month.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = sizes.select("month", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.row_number().over(Window.orderBy("month")).alias("number"))
    placed = with_position(images.join(F.broadcast(months), "month"), [F.col("number") + F.col("_h") / float(1 << 60), "_h", "image_index"])
    train = F.col("_pos") - F.col("before") <= F.expr("n * 4 div 5")
    sides = placed.select("image_index", "month", F.when(train, "train").otherwise("val").alias("split"))
    return studies.join(sides, "image_index"), extracted


def _matching_cells(data: DataFrame, w, b) -> float | None:
    """Percentage of label cells of the validation rows that a model predicts right at p >= 0.5."""
    scored = TR.score(data.where(F.col("split") == "val"), w, b, threshold=0.5)
    right = F.size(F.filter(F.arrays_zip(F.col("pred").alias("p"), F.col("label_vec").alias("y")), lambda c: c["p"] == c["y"]))
    return scored.agg(100.0 * F.avg(right / F.size("label_vec"))).first()[0]


ROUNDS = (
    "month string, new_images long, train_rows long, val_rows long, accuracy_before double, accuracy_after double, "
    "promoted boolean, version string"
)


def monthly_retraining(spark: SparkSession, base: str, output: str | None = None, epochs: int = 10) -> DataFrame:
    """Retrain after each month with new images, and promote a model only if it validates better.

    Each round trains the last promoted model further on all training images so far. Its scaler
    and categories stay those of the first round, so that the weights keep their meaning.
    All models, their epochs and the rounds are added to those under ``output``, by default
    a new folder in the shared one, and months that it has a round for aren't repeated.
    Returns all rounds.
    """
    root = output or job_dir(spark, "monthly_models")
    spark.createDataFrame([], ROUNDS).write.mode("append").parquet(f"{root}/rounds")
    studies = materialize(_labelled_studies(spark, base).drop("patient_id"))
    images, extracted = monthly_images(table(spark, base, "image_embeddings"), studies)
    # Every round takes the latest row per image from these, so they are put in that order once.
    history = extracted.withColumnRenamed("month", "extracted_in").join(images, "image_index")
    history = history.repartition("image_index").sortWithinPartitions("image_index").persist()
    new = history.where(F.col("extracted_in") == F.col("month"))
    counts = new.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("train")).orderBy("month").collect()

    def read() -> DataFrame:
        return spark.read.schema(ROUNDS).parquet(f"{root}/rounds")

    done = {r.month for r in read().select("month").collect()}
    for at, row in enumerate(counts):
        if row.month in done:
            continue
        rows = latest_per_key(history.where(F.col("extracted_in") <= row.month), "image_index", "extracted_in")
        best = read().where("promoted").agg(F.max_by("version", "month")).first()[0]
        if best is None:
            start, fitted = None, fit_preprocessors(rows)
        else:
            *start, mean, std, categories = TR.model_arrays(TR.load_models(spark, f"{root}/registry"), best)
            fitted = Preprocessors(mean, std, categories)
        data, width = training_input(rows, fitted)
        state = TR.train_trials(data, [TR.Trial(at, epochs, TRAIN_BATCH, TRAIN_LEARNING_RATE)], width, init=start)[0]
        before = _matching_cells(data, *start) if start else None
        after = _matching_cells(data, state.w, state.b)
        data.unpersist()
        promoted = start is None or (after is not None and after > before)
        version = TR.save_model(spark, f"{root}/registry", state.w, state.b, *fitted, version=f"{TR.model_version()}_{row.month}", state=state)
        _append_history(spark, root, f"monthly_{row.month}", [state])
        so_far = counts[: at + 1]
        train_rows = sum(r.train for r in so_far)
        line = (row.month, row.n, train_rows, sum(r.n for r in so_far) - train_rows, before, after, promoted, version)
        spark.createDataFrame([line], ROUNDS).write.mode("append").parquet(f"{root}/rounds")
    history.unpersist()
    return read().drop("version")


def best_trial(spark: SparkSession, base: str) -> DataFrame:
    """Per tuning run, the trial with the best validation accuracy over its epochs."""
    logs = table(spark, base, "tuning_trials").dropDuplicates(["run_id", "trial_id", "epoch", "metric"])
    last = logs.groupBy("run_id", "trial_id").agg(F.max("epoch").alias("_last"))
    val = logs.where(F.col("metric") == "val_accuracy")
    per_trial = val.groupBy("run_id", "trial_id").agg(
        F.max("value").alias("best_val_accuracy"),
        F.first("epochs").alias("epochs"),
        F.first("batch_size").alias("batch_size"),
        F.first("learning_rate").alias("learning_rate"),
        F.first("hidden_units").alias("hidden_units"),
    )
    reached = val.join(per_trial.select("run_id", "trial_id", "best_val_accuracy"), ["run_id", "trial_id"]).where(
        F.col("value") == F.col("best_val_accuracy")
    ).groupBy("run_id", "trial_id").agg(F.min("epoch").alias("reached_epoch"))
    t = per_trial.join(reached, ["run_id", "trial_id"]).join(last, ["run_id", "trial_id"])
    t = t.withColumn("completed", F.col("_last") >= F.col("epochs"))
    cols = ["trial_id", "epochs", "batch_size", "learning_rate", "hidden_units", "best_val_accuracy", "reached_epoch", "completed"]
    win = F.min_by(F.struct(*cols), F.struct(-F.col("best_val_accuracy"), F.col("trial_id"))).alias("w")
    return t.groupBy("run_id").agg(win).select("run_id", *[F.col(f"w.{c}").alias(c) for c in cols])


HISTORY = "run_id string, trial_id int, epoch int, train_loss double, val_accuracy double, logged_at timestamp, stopped_early boolean"


def run_history(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Loss and accuracy of every epoch side by side, and whether its trial stopped early.

    Runs that the history under ``output`` lacks are added to it, and those it has are left
    as they are. By default the history starts in a new folder in the shared one. Returns
    all of it.
    """
    path = (output or job_dir(spark, "run_history")) + "/runs"
    logs = table(spark, base, "tuning_trials").dropDuplicates(["run_id", "trial_id", "epoch", "metric"])
    per_epoch = logs.groupBy("run_id", "trial_id", "epoch").agg(
        F.max(F.when(F.col("metric") == "train_loss", F.col("value"))).alias("train_loss"),
        F.max(F.when(F.col("metric") == "val_accuracy", F.col("value"))).alias("val_accuracy"),
        F.max("logged_at").alias("logged_at"),
    )
    last = logs.groupBy("run_id", "trial_id").agg((F.max("epoch") < F.max("epochs")).alias("stopped_early"))
    epochs = per_epoch.join(last, ["run_id", "trial_id"]).select(*StructType.fromDDL(HISTORY).names)
    try:
        epochs = epochs.join(spark.read.schema(HISTORY).parquet(path).select("run_id").distinct(), "run_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    epochs.write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.schema(HISTORY).parquet(path)
