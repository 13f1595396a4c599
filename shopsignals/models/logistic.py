"""Logistic regression on named columns, fitted with MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, exp, least, lit, log

from shopsignals.reporting import Report


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        log_odds = sum(
            (col(name) * value for name, value in self.coefficients.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    weight: Column | None = None,
    penalty: float = 0.001,
    standardize: bool = True,
    tolerance: float = 1e-6,
) -> LogisticModel:
    """Fit an L2-regularised logistic regression.

    Minimises the mean log loss plus ``penalty / 2`` times the sum of squared coefficients. ``df``
    is read twice. Unless both classes are present, the model has no coefficients and predicts the
    smoothed base rate.
    """
    train_df = df.select(
        *features,
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    n_pos, n_neg = (count_if(col("label") == value) for value in (1, 0))
    minority_count, base_log_odds = train_df.agg(
        least(n_pos, n_neg), log((n_pos + 1) / (n_neg + 1))
    ).first()
    if not minority_count:
        return LogisticModel(base_log_odds, {})

    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=standardize, tol=tolerance
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    return LogisticModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def measure(scored_df: DataFrame, label: str, probability_col: str) -> Report:
    """Compute the row count, positive rate, mean predicted probability and ROC AUC.

    The AUC is None unless both classes are present.
    """
    eval_df = scored_df.select(
        col(label).cast("double").alias("label"), probability_col
    )
    count, positive_rate, mean_probability = eval_df.agg(
        F.count("*"), avg("label"), avg(probability_col)
    ).first()
    auc = None
    if positive_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            eval_df
        )
    return {
        "rows": count,
        f"{label}_share": positive_rate,
        f"mean_{probability_col}": mean_probability,
        "area_under_roc": auc,
    }
