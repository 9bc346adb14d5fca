"""Cross-validation of the regression against models fitted fold by fold."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES
from icuflow.models import logistic as lr
from icuflow.plans.mortality import cross_validate

SCHEMA = "subject_id long, " + ", ".join(f"{f} double" for f in FEATURES) + ", label int"


def snapshot(spark, labels):
    rng = random.Random(1)
    return spark.createDataFrame([(i, *[rng.gauss(y, 1) for _ in FEATURES], y) for i, y in labels], SCHEMA)


def test_each_fold_is_scored_by_the_other_folds(spark):
    rows = snapshot(spark, [(i, (i // 5) % 2) for i in range(100)]).cache()
    found = {r["fold"]: r for r in cross_validate(rows).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4]
    model = lr.fit_logistic(rows.where("subject_id % 5 <> 2"))
    own = lr.predict_logistic(model, rows.where("subject_id % 5 = 2")).collect()
    losses = [-math.log(r["score"] if r["label"] else 1 - r["score"]) for r in own]
    assert (found[2]["patients"], found[2]["deaths"]) == (20, 10)
    assert found[2]["log_loss"] == pytest.approx(sum(losses) / 20, rel=1e-6)
    assert found[2]["accuracy"] == sum(r["label"] == r["prediction"] for r in own) / 20
    pairs = [(a["score"] > b["score"]) + (a["score"] == b["score"]) / 2 for a in own if a["label"] for b in own if not b["label"]]
    assert found[2]["auc"] == pytest.approx(sum(pairs) / 100)


def test_a_fold_without_two_labels_to_learn_from_has_no_measures(spark):
    found = {r["fold"]: r for r in cross_validate(snapshot(spark, [(i, int(i % 5 == 1)) for i in range(20)])).collect()}
    assert tuple(found[1])[1:] == (4, 4, None, None, None)
    assert found[0]["auc"] is None and found[0]["log_loss"] > 0


def test_null_features_fail_by_name(spark):
    rows = snapshot(spark, [(i, i % 2) for i in range(20)]).withColumn("urine", F.when(F.col("subject_id") != 3, F.col("urine")))
    with pytest.raises(lr.TrainingDataError, match="urine"):
        cross_validate(rows)
