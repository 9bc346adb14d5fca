"""End-to-end mortality studies: raw tables to held-out predictions and reported metrics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.models import gru
from icuflow.models import logistic as lr
from icuflow.operators import datasets as ds
from icuflow.operators import metrics as mt
from icuflow.plans.jobs import cohort_of, imputed_matrix_of, snapshot_of, store_matrix
from icuflow.session import output_path
from icuflow.sources.sinks import materialize, write_csv
from icuflow.sources.tables import Tables


def _side(df: DataFrame, split: DataFrame, side: str) -> DataFrame:
    return df.join(split.where(F.col("split") == side).select("subject_id"), "subject_id", "left_semi")


def logistic_study(spark: SparkSession, source_dir: str, out_dir: str, seed: int = 0, C: float = 1.0) -> DataFrame:
    """Regression baseline: imputed matrices, last snapshots, 70/30 split, fit, test predictions.

    Writes the matrix, the fitted model and the metric tables (binary metrics, classification
    report, ROC AUC) under ``out_dir``; returns the test patients' predictions.
    """
    t = Tables(spark, source_dir)
    matrix = store_matrix(spark, imputed_matrix_of(t), name="logistic_mortality/matrix")
    snapshot = materialize(ds.last_snapshot(matrix, t.get("patients")), "logistic-snapshot")
    split = ds.split_holdout(cohort_of(t), seed=seed)
    model = lr.fit_logistic(_side(snapshot, split, "train"), C=C)
    lr.save_model(model, f"{out_dir}/model")
    preds = materialize(lr.predict_logistic(model, _side(snapshot, split, "test")), "logistic-test-predictions")
    write_csv(mt.binary_metrics(preds), f"{out_dir}/binary_metrics", single_file=True)
    write_csv(mt.classification_report(preds), f"{out_dir}/classification_report", single_file=True)
    write_csv(mt.roc_auc(preds), f"{out_dir}/roc_auc", single_file=True)
    return preds


def logistic_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regression study with its outputs under the session's output root."""
    return logistic_study(spark, source_dir, output_path(spark, "logistic_mortality"))


FOLD_SCORES = "fold int, patients bigint, deaths bigint, auc double, accuracy double, log_loss double"


def cross_validate(snapshot: DataFrame, folds: int = 5, C: float = 1.0) -> DataFrame:
    """Quality of the regression on each fold of patients, by a model fitted on the other folds.

    A patient's fold is the remainder of the id. Measures are null for a fold whose model would
    see one label only, and the area is also null if the fold itself lacks a label. A null feature
    anywhere fails the job by name. The folds' models are fitted side by side.
    """
    fold = F.pmod(F.col("subject_id"), F.lit(folds)).cast("int")
    held = {
        row["fold"]: (row["patients"], row["deaths"])
        for row in snapshot.groupBy(fold.alias("fold"))
        .agg(F.count_distinct("subject_id").alias("patients"), F.count_if(F.col("label") == 1).alias("deaths")).collect()
    }

    def score(number: int) -> tuple:
        own = snapshot.where(fold == number)
        try:
            model = lr.fit_logistic(snapshot.where(fold != number), C=C)
        except lr.SingleClassError:
            return (number, *held[number], None, None, None)
        preds = lr.predict_logistic(model, own)
        right = F.avg((F.col("label") == F.col("prediction")).cast("double"))
        return (number, *held[number], mt.roc_auc(preds).first()["auc"], preds.agg(right).first()[0],
                lr.log_losses(model, own).agg(F.avg("loss")).first()[0])

    with ThreadPoolExecutor(max_workers=folds) as pool:
        return snapshot.sparkSession.createDataFrame(list(pool.map(score, sorted(held))), FOLD_SCORES)


def cross_validate_logistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the regression baseline's quality varies over five folds of the cohort patients."""
    return cross_validate(materialize(snapshot_of(Tables(spark, source_dir)), "snapshot"))


# ---------------------------------------------------------------- sequence model


def sequences_of(t: Tables) -> DataFrame:
    """Labelled 48-step sequences of every cohort patient, stored once for reuse."""
    return materialize(ds.assemble_sequences(imputed_matrix_of(t), t.get("patients")), "sequences")


def univariate_sequences(seqs: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One single-feature sequence per patient and feature, cut from the 13-feature sequences."""
    picked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("pos"))
                                 for i, f in enumerate(features)])).alias("f")
    return seqs.select("subject_id", "seq", "length", "label", picked).select(
        "subject_id", F.col("f.feature").alias("feature"),
        F.transform("seq", lambda row: F.array(F.element_at(row, F.col("f.pos")))).alias("seq"),
        "length", "label",
    )


def sequence_training(spark: SparkSession, source_dir: str, epochs: int = 10, seed: int = 1):
    """Train the sequence classifier on the 60% split, validating on the 20% split.

    Returns (sequences, split, best weights, statistics table, best epoch).
    """
    t = Tables(spark, source_dir)
    seqs = sequences_of(t)
    split = materialize(ds.split_train_valid_test(cohort_of(t)), "sequence-split")
    train = materialize(_side(seqs, split, "train"), "sequence-train")
    valid = materialize(_side(seqs, split, "valid"), "sequence-valid")
    best, stats, epoch = gru.fit_sequence_model(train, valid, epochs=epochs, seed=seed)
    return seqs, split, best, materialize(stats, "sequence-training-stats"), epoch


def score_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-class logits of every cohort patient's sequence under the seeded initial network."""
    seqs = sequences_of(Tables(spark, source_dir))
    return gru.score_sequences(seqs, gru.init_params(gru.SEQUENCE_MODEL, seed=1))


def score_univariate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five logits per patient and feature from the five-layer single-feature network."""
    seqs = univariate_sequences(sequences_of(Tables(spark, source_dir)))
    params = gru.init_params(gru.UNIVARIATE_MODEL, seed=1)
    return gru.score_sequences(seqs, params, gru.UNIVARIATE_MODEL, keys=("feature",))


def fit_sequence_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten epochs of training: the learning curves with the kept epoch flagged."""
    _, _, best, stats, epoch = sequence_training(spark, source_dir)
    curves = mt.learning_curves(stats)
    return curves.withColumn("kept", (F.col("epoch") == F.lit(-1 if epoch is None else epoch)).cast("int"))


def learning_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and validation loss and accuracy per epoch."""
    return mt.learning_curves(sequence_training(spark, source_dir)[3])


def best_epoch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The epoch kept by training: earliest with the highest validation accuracy above zero."""
    return mt.best_epoch(mt.learning_curves(sequence_training(spark, source_dir)[3]))


def batch_weighted_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per epoch and split, batch loss and accuracy averaged with batch sizes as weights."""
    return mt.batch_weighted_means(sequence_training(spark, source_dir)[3])


def study_report(scored: DataFrame) -> DataFrame:
    """The confusion matrix of scored sequences with their loss, accuracy in percent and ROC area.

    Four rows, one per true and predicted class; the three overall figures are equal in all.
    """
    preds = mt.logits_to_predictions(scored)
    overall = {**mt.evaluate_logits(scored).first().asDict(), **mt.roc_auc(preds).first().asDict()}
    return mt.confusion_matrix(preds).select("*", *[F.lit(v).cast("double").alias(k) for k, v in overall.items()])


def gru_study(spark: SparkSession, source_dir: str, out_dir: str, seed: int = 1) -> DataFrame:
    """Sequence-model study: matrices, 60/20/20 split, training, best epoch, test metrics and ROC.

    Writes the kept weights, learning curves, metrics, the report and the ROC curve under
    ``out_dir`` and returns the test patients' logits, scored with the weights as stored.
    """
    seqs, split, best, stats, _ = sequence_training(spark, source_dir, seed=seed)
    params = best if best is not None else gru.init_params(gru.SEQUENCE_MODEL, seed)
    gru.save_params(spark, params, f"{out_dir}/weights")
    kept = gru.load_params(spark, f"{out_dir}/weights")
    scored = materialize(gru.score_sequences(_side(seqs, split, "test"), kept), "gru-test-logits")
    preds = mt.logits_to_predictions(scored)
    write_csv(mt.learning_curves(stats), f"{out_dir}/learning_curves", single_file=True)
    write_csv(mt.binary_metrics(preds), f"{out_dir}/binary_metrics", single_file=True)
    write_csv(mt.roc_curve(preds), f"{out_dir}/roc_curve", order_by=["fpr", "tpr"])
    write_csv(mt.roc_auc(preds), f"{out_dir}/roc_auc", single_file=True)
    write_csv(study_report(scored), f"{out_dir}/report", single_file=True)
    return scored


def gru_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions for the test patients of the sequence-model study, whose outputs are stored."""
    return mt.logits_to_predictions(gru_study(spark, source_dir, output_path(spark, "gru_mortality")))


def sequence_study_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the trained sequence model does on the held-out test patients."""
    return study_report(gru_study(spark, source_dir, output_path(spark, "sequence_study")))


def score_with_stored_model(spark: SparkSession, source_dir: str, model_dir: str) -> DataFrame:
    """Each cohort patient's logits and probability of death under the model stored in ``model_dir``."""
    scored = gru.score_sequences(sequences_of(Tables(spark, source_dir)), gru.load_params(spark, model_dir))
    return scored.select(
        "subject_id", F.element_at("logits", 1).alias("logit_0"), F.element_at("logits", 2).alias("logit_1"),
        mt.class1_probability(F.col("logits")).alias("score"),
    )
