"""Metrics, splits, sequences and the logistic model against independent calculations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.models import logistic as lr
from icuflow.operators import datasets as ds
from icuflow.operators import metrics as mt
from icuflow.plans.mortality import study_report

LABELS = [1, 1, 1, 0, 0]
SCORES = [0.9, 0.6, 0.4, 0.6, 0.1]


def _preds(spark, labels=LABELS, scores=SCORES, threshold=0.5):
    rows = [(i, y, int(s > threshold), s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "subject_id long, label int, prediction int, score double")


def test_confusion_and_binary_metrics(spark):
    c = mt.confusion_counts(_preds(spark)).first().asDict()
    assert c == {"tp": 2, "tn": 1, "fp": 1, "fn": 1}
    m = mt.binary_metrics(_preds(spark)).first()
    assert (m["precision"], m["recall"], m["f1"]) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert m["accuracy"] == pytest.approx(0.6)


def test_binary_metrics_null_on_zero_divisor(spark):
    m = mt.binary_metrics(_preds(spark, [0, 0], [0.1, 0.2])).first()
    assert m["precision"] is None and m["recall"] is None and m["f1"] is None and m["accuracy"] == 1.0


def test_roc_curve_and_auc(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = mt.roc_curve(_preds(spark)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [(r["fpr"], r["tpr"]) for r in rows] == [(0, 0), (0, 1 / 3), (0.5, 2 / 3), (0.5, 1), (1, 1)]
    assert rows[0]["threshold"] is None
    assert [r["threshold"] for r in rows[1:]] == sorted((r["threshold"] for r in rows[1:]), reverse=True)
    assert mt.roc_auc(_preds(spark)).first()["auc"] == pytest.approx(0.75)


def test_auc_is_rank_statistic_and_invariant(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300).tolist()
    scores = np.round(rng.random(300), 2).tolist()
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    expected = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    preds = _preds(spark, labels, scores)
    assert mt.roc_auc(preds, buckets=8).first()["auc"] == pytest.approx(expected)
    squashed = preds.withColumn("score", F.col("score") * 3 - 7)
    assert mt.roc_auc(squashed, buckets=8).first()["auc"] == pytest.approx(expected)


def test_confusion_matrix_and_report(spark):
    cm = {(r["true_class"], r["predicted_class"]): (r["count"], r["fraction"])
          for r in mt.confusion_matrix(_preds(spark)).collect()}
    assert cm[(1, 1)] == (2, pytest.approx(2 / 3)) and cm[(0, 0)] == (1, pytest.approx(0.5))
    rep = {r["row"]: r for r in mt.classification_report(_preds(spark)).collect()}
    assert rep["1"]["precision"] == pytest.approx(2 / 3) and rep["1"]["support"] == 3
    assert rep["0"]["recall"] == pytest.approx(0.5) and rep["0"]["support"] == 2
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["macro avg"]["f1"] == pytest.approx((2 / 3 + 0.5) / 2)
    assert rep["weighted avg"]["recall"] == pytest.approx((2 / 3 * 3 + 0.5 * 2) / 5)


def test_logits(spark):
    df = spark.createDataFrame([(1, 1, [0.0, 2.0]), (2, 0, [1.0, 1.0])], "subject_id long, label int, logits array<double>")
    out = {r["subject_id"]: r for r in mt.logits_to_predictions(df).collect()}
    assert out[1]["prediction"] == 1 and out[2]["prediction"] == 0
    assert out[1]["score"] == pytest.approx(1 / (1 + np.exp(-2)))
    ev = mt.evaluate_logits(df).first()
    loss = np.mean([np.log(1 + np.exp(2)) - 2, np.log(2 * np.e) - 1])
    assert ev["loss"] == pytest.approx(loss) and ev["accuracy"] == pytest.approx(100.0)


def _cohort(spark, n):
    return spark.createDataFrame([(i,) for i in range(1, n + 1)], "subject_id long")


@pytest.mark.parametrize("n", [1, 11, 100, 1001])
def test_split_sizes(spark, n):
    three = {r["split"]: r["count"] for r in ds.split_train_valid_test(_cohort(spark, n)).groupBy("split").count().collect()}
    assert three.get("train", 0) == (6 * n) // 10
    assert three.get("valid", 0) == (8 * n) // 10 - (6 * n) // 10
    hold = ds.split_holdout(_cohort(spark, n))
    assert hold.where("split = 'test'").count() == ds.holdout_size(n)
    assert hold.count() == n
    again = {r["subject_id"]: r["split"] for r in ds.split_holdout(_cohort(spark, n).repartition(3)).collect()}
    assert again == {r["subject_id"]: r["split"] for r in hold.collect()}


def test_holdout_sizes_match_examples():
    assert ds.holdout_size(11) == 4 and ds.holdout_size(10) == 3


def _matrix(spark, patients=3, hours=48):
    rows = [(p, h, *[float(p * 100 + h + i) for i in range(len(FEATURES))]) for p in range(1, patients + 1) for h in range(hours)]
    schema = "subject_id long, hour int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_sequences_snapshot_and_padding(spark):
    patients = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "subject_id long, expire_flag int")
    seqs = ds.assemble_sequences(_matrix(spark), patients)
    one = {r["subject_id"]: r for r in seqs.collect()}
    assert one[2]["length"] == 48 and one[2]["seq"][5][0] == 205.0 and one[2]["label"] == 0
    snap = {r["subject_id"]: r for r in ds.last_snapshot(_matrix(spark), patients).collect()}
    assert snap[3]["bicarbonate"] == 347.0 and snap[3]["label"] == 1
    short = seqs.withColumn("seq", F.slice("seq", 1, F.col("subject_id").cast("int") * 10)).withColumn("length", F.size("seq"))
    padded = ds.pad_sequences(short, batch_size=2).collect()
    assert sorted(r["subject_id"] for r in padded) == [1, 2, 3]
    for r in padded:
        mates = [m for m in padded if m["batch_id"] == r["batch_id"]]
        assert len(r["padded"]) == max(m["length"] for m in mates)
        assert all(v == 0.0 for row in r["padded"][r["length"]:] for v in row)
    assert sorted(len([m for m in padded if m["batch_id"] == b]) for b in {r["batch_id"] for r in padded}) == [1, 2]


def test_missing_label_fails(spark):
    patients = spark.createDataFrame([(1, 1)], "subject_id long, expire_flag int")
    with pytest.raises(Exception, match="no patients row"):
        ds.last_snapshot(_matrix(spark, patients=2), patients).collect()


def _newton(x: np.ndarray, y: np.ndarray, C: float = 1.0) -> np.ndarray:
    """Independent Newton solve of 0.5|w|^2 + C sum log(1 + exp(-s (w.x + b)))."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = reg @ theta + C * xb.T @ (p - y)
        hess = reg + C * (xb.T * (p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def test_logistic_matches_newton(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, len(FEATURES))) * rng.uniform(0.5, 20, len(FEATURES)) + rng.uniform(-5, 50, len(FEATURES))
    logit = 0.05 * (x[:, 0] - x[:, 0].mean()) - 0.1 * (x[:, 3] - x[:, 3].mean())
    y = (rng.random(200) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(200)]
    df = spark.createDataFrame(rows, "subject_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int")
    model = lr.fit_logistic(df)
    got = np.array([*model.coefficients.toArray(), model.intercept])
    assert np.allclose(got, _newton(x, y), rtol=1e-4, atol=1e-5)
    preds = lr.predict_logistic(model, df).collect()
    margins = x @ got[:-1] + got[-1]
    for r in preds:
        assert r["score"] == pytest.approx(1 / (1 + np.exp(-margins[r["subject_id"]])), rel=1e-6)


def test_logistic_rejects_nulls_and_single_class(spark):
    schema = "subject_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int"
    base = [(i, *[float(i + j) for j in range(len(FEATURES))], i % 2) for i in range(6)]
    with pytest.raises(lr.TrainingDataError, match="null"):
        lr.fit_logistic(spark.createDataFrame(base + [(9, *([None] * len(FEATURES)), 1)], schema))
    with pytest.raises(lr.TrainingDataError, match="single class"):
        lr.fit_logistic(spark.createDataFrame([r[:-1] + (1,) for r in base], schema))


def test_learning_curves_and_best_epoch_with_a_tie(spark):
    rows = [(e, "train", 0, b, 1.0 + b, 50.0 * b, 10 * (1 + 2 * b)) for e in range(3) for b in range(2)]
    rows += [(0, "valid", 0, 0, 0.9, 60.0, 8), (1, "valid", 0, 0, 0.8, 75.0, 8), (2, "valid", 0, 0, 0.7, 75.0, 8)]
    stats = spark.createDataFrame(rows, "epoch int, split string, shard int, batch int, loss double, accuracy double, rows long")
    curves = mt.learning_curves(stats)
    assert [tuple(r) for r in curves.collect()] == [(0, 1.75, 0.9, 37.5, 60.0), (1, 1.75, 0.8, 37.5, 75.0), (2, 1.75, 0.7, 37.5, 75.0)]
    assert mt.best_epoch(curves).first()["epoch"] == 1
    assert mt.best_epoch(curves.withColumn("valid_accuracy", F.lit(0.0))).count() == 0


def test_class_counts_put_the_largest_first(spark):
    labels = spark.createDataFrame([(1,), (0,), (1,), (2,), (0,), (1,)], "label int")
    assert [tuple(r) for r in ds.class_counts(labels).collect()] == [(1, 3), (0, 2), (2, 1)]


def test_study_report_covers_every_scored_patient(spark):
    rows = [(1, 1, [0.0, 2.0]), (2, 1, [1.0, 0.0]), (3, 0, [3.0, 0.0]), (4, 0, [1.0, 0.5])]
    report = study_report(spark.createDataFrame(rows, "subject_id long, label int, logits array<double>")).collect()
    assert {(r["true_class"], r["predicted_class"]): (r["count"], r["fraction"]) for r in report} == {
        (0, 0): (2, 1.0), (0, 1): (0, 0.0), (1, 0): (1, 0.5), (1, 1): (1, 0.5)}
    assert {(r["accuracy"], r["auc"]) for r in report} == {(75.0, 0.75)}
    expected = np.mean([np.log(np.exp(x).sum()) - x[y] for _, y, x in rows])
    assert report[0]["loss"] == pytest.approx(expected)
