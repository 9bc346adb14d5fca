"""Evaluation of binary mortality predictions as distributed aggregates.

Inputs are DataFrames of predictions, never driver-side lists: ``label`` (1 = died),
``prediction`` and ``score`` (probability of class 1), or two-class ``logits``. Counts come from
one aggregate; the ROC curve and its area use a running sum over distinct scores ordered by an
order-preserving bucket, so no step funnels all rows through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from icuflow.operators.ranking import bucketize, quantile_splits, running_totals


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def _zero_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


# ---------------------------------------------------------------- logits


def argmax(logits: Column) -> Column:
    """Index of the largest logit; the first index wins a tie."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def log_sum_exp(logits: Column) -> Column:
    """Stable ``log(sum(exp(logits)))`` of an array column."""
    m = F.array_max(logits)
    total = F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def class1_probability(logits: Column) -> Column:
    """Softmax probability of class 1."""
    return F.exp(F.element_at(logits, 2) - log_sum_exp(logits))


def logits_to_predictions(df: DataFrame, logits: str = "logits", keep: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Predicted class (arg-max, ties to 0) and class-1 probability score of each row."""
    lg = F.col(logits)
    return df.select(*keep, F.col("label").cast("int").alias("label"),
                     argmax(lg).alias("prediction"), class1_probability(lg).cast("double").alias("score"))


def evaluate_logits(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Mean cross-entropy and accuracy in percent over rows of logits and labels."""
    lg = F.col(logits)
    own = F.element_at(lg, F.col("label").cast("int") + 1)
    return df.agg(
        F.avg(log_sum_exp(lg) - own).cast("double").alias("loss"),
        (F.avg((argmax(lg) == F.col("label")).cast("double")) * 100.0).alias("accuracy"),
    )


# ---------------------------------------------------------------- counts and ratios


def confusion_counts(preds: DataFrame) -> DataFrame:
    """TP, TN, FP and FN in one aggregate, class 1 positive."""
    y, p = F.col("label"), F.col("prediction")
    return preds.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def binary_metrics(preds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy as fractions; null where a divisor is 0."""
    c = confusion_counts(preds)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    precision, recall = _div(tp, tp + fp), _div(tp, tp + fn)
    with_pr = c.select("*", precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return with_pr.select(
        "precision",
        "recall",
        _div(2 * p * r, p + r).alias("f1"),
        _div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Counts per (true, predicted) class, normalised by the true class's total (null if absent)."""
    spark = preds.sparkSession
    grid = spark.createDataFrame([(t, p) for t in (0, 1) for p in (0, 1)], "true_class int, predicted_class int")
    counts = preds.groupBy(
        F.col("label").cast("int").alias("true_class"), F.col("prediction").cast("int").alias("predicted_class")
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = grid.join(counts, ["true_class", "predicted_class"], "left").withColumn(
        "count", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    totals = counts.groupBy("true_class").agg(F.sum("n").alias("class_total"))
    return joined.join(totals, "true_class", "left").select(
        "true_class", "predicted_class", "count", _div(F.col("count"), F.col("class_total")).alias("fraction")
    )


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.

    A zero divisor gives 0 here, as in the usual report layout.
    """
    c = confusion_counts(preds)
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn

    def per_class(hit: Column, predicted: Column, support: Column):
        p, r = _zero_div(hit, predicted), _zero_div(hit, support)
        return p, r, _zero_div(2 * p * r, p + r), support

    p0, r0, f0, s0 = per_class(tn, tn + fn, tn + fp)
    p1, r1, f1, s1 = per_class(tp, tp + fp, tp + fn)
    acc = _zero_div(tp + tn, n)

    def w(a0: Column, a1: Column) -> Column:
        return _zero_div(a0 * s0 + a1 * s1, n)

    def row(name: str, p, r, f, s) -> Column:
        return F.struct(
            F.lit(name).alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------- ROC


def _score_counts(preds: DataFrame, buckets: int) -> DataFrame:
    """Positives and negatives per distinct score, with cumulative counts in descending order."""
    per_score = preds.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).withColumn("key", -F.col("score"))
    splits = quantile_splits(per_score, "key", buckets)
    bucketed = bucketize(per_score, "key", splits, "_sb")
    return running_totals(bucketed, F.col("_sb"), [F.col("key")], {"pos": F.col("pos"), "neg": F.col("neg")})


def roc_curve(preds: DataFrame, buckets: int = 256) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, descending, after an origin row."""
    cum = _score_counts(preds, buckets)
    points = cum.select(
        F.col("score").cast("double").alias("threshold"),
        _div(F.col("neg_cum"), F.col("neg_total")).alias("fpr"),
        _div(F.col("pos_cum"), F.col("pos_total")).alias("tpr"),
    )
    totals = preds.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        _div(F.lit(0), F.col("n")).alias("fpr"),
        _div(F.lit(0), F.col("p")).alias("tpr"),
    )
    return origin.unionByName(points).orderBy(F.desc_nulls_first("threshold"))


def roc_auc(preds: DataFrame, buckets: int = 256) -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs ranked correctly,
    ties counting half; null when a class is absent."""
    cum = _score_counts(preds, buckets)
    above = F.col("pos_cum") - F.col("pos")
    agg = cum.agg(
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("area"),
        F.max("pos_total").alias("p"),
        F.max("neg_total").alias("n"),
    )
    return agg.select(_div(F.col("area"), F.col("p") * F.col("n")).alias("auc"))


# ---------------------------------------------------------------- training history


def weighted_mean(df: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Weight-averaged ``value`` per group: sum(value * weight) / sum(weight)."""
    return df.groupBy(*keys).agg(
        _div(F.sum(F.col(value) * F.col(weight)), F.sum(F.col(weight))).alias(value)
    )


def batch_weighted_means(batches: DataFrame) -> DataFrame:
    """Per epoch and split, loss and accuracy averaged over batches weighted by batch size."""
    return batches.groupBy("epoch", "split").agg(
        _div(F.sum(F.col("loss") * F.col("rows")), F.sum("rows")).alias("loss"),
        _div(F.sum(F.col("accuracy") * F.col("rows")), F.sum("rows")).alias("accuracy"),
        F.sum("rows").cast("long").alias("rows"),
    )


def learning_curves(batches: DataFrame) -> DataFrame:
    """One row per epoch with training and validation loss and accuracy side by side."""
    means = batch_weighted_means(batches)
    return means.groupBy("epoch").agg(
        F.max(F.when(F.col("split") == "train", F.col("loss"))).alias("train_loss"),
        F.max(F.when(F.col("split") == "valid", F.col("loss"))).alias("valid_loss"),
        F.max(F.when(F.col("split") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("split") == "valid", F.col("accuracy"))).alias("valid_accuracy"),
    ).orderBy("epoch")


def best_epoch(curves: DataFrame) -> DataFrame:
    """The earliest epoch with the highest validation accuracy above zero (no row if none)."""
    return curves.where(F.col("valid_accuracy") > 0).orderBy(F.desc("valid_accuracy"), F.asc("epoch")).limit(1)
