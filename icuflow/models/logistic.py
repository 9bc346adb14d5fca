"""L2-regularised logistic regression of mortality on the snapshot features, on MLlib.

The objective is ``0.5 * |w|^2 + C * sum(log(1 + exp(-s (w.x + b))))`` with an unpenalised
intercept and unscaled features. MLlib minimises ``mean loss + regParam / 2 * |w|^2``, so
``regParam = 1 / (C * n)`` gives the same minimiser; ``standardization=False`` keeps the penalty
on the raw coefficients. Training is a distributed L-BFGS over the rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icuflow.dictionaries import FEATURES


class TrainingDataError(ValueError):
    """The training rows cannot define the model (null features or a single class)."""


class SingleClassError(TrainingDataError):
    """The training rows hold one label only."""


def check_training_rows(df: DataFrame, features: tuple[str, ...] = FEATURES) -> int:
    """Reject null features and single-class labels with a clear error; return the row count."""
    any_null = F.lit(False)
    for f in features:
        any_null = any_null | F.col(f).isNull()
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("null_rows"),
        F.count_distinct("label").alias("classes"),
        *[F.count_if(F.col(f).isNull()).alias(f"null_{f}") for f in features],
    ).first()
    if stats["null_rows"]:
        bad = [f for f in features if stats[f"null_{f}"]]
        raise TrainingDataError(f"{stats['null_rows']} training rows have null features: {', '.join(bad)}")
    if stats["classes"] < 2:
        raise SingleClassError("training rows hold a single class; logistic regression needs both labels")
    return int(stats["n"])


def assemble(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)


def fit_logistic(df: DataFrame, features: tuple[str, ...] = FEATURES, C: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegressionModel:
    """Fit the L2 objective with penalty weight ``C`` on rows of ``features`` and ``label``."""
    n = check_training_rows(df, features)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return lr.fit(assemble(df.withColumn("label", F.col("label").cast("double")), features))


def coefficients(spark: SparkSession, model: LogisticRegressionModel, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """The fitted coefficients, one row per feature plus ``intercept``."""
    values = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(features, values)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def log_losses(model: LogisticRegressionModel, df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Minus the log of the probability given to each row's true label, finite for any margin."""
    margin = vector_to_array(F.col("rawPrediction")).getItem(1)
    against = F.when(F.col("label") == 1, -margin).otherwise(margin)
    loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return model.transform(assemble(df, features)).select("subject_id", loss.alias("loss"))


def predict_logistic(model: LogisticRegressionModel, df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Probability of class 1 and the class predicted at probability 0.5 (margin > 0)."""
    scored = model.transform(assemble(df, features))
    return scored.select(
        "subject_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability")).getItem(1).alias("score"),
    )


def save_model(model: LogisticRegressionModel, path: str) -> None:
    """Write the model folder, replacing any earlier model there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)
