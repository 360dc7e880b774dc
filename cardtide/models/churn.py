"""Logistic regression models of churn based on a company's early activity."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.labels import CHURNED
from cardtide.models.scaling import Scaling
from cardtide.operators.features import (
    aggregate_histories,
    up_to_age,
    with_lifecycle_status,
)
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize

# Length of the feature observation window, in days after a company's first transaction.
OBSERVED_DAYS = 30
# Companies older than TRAIN_AFTER_DAYS form the training set; those between the two thresholds form the test set.
TRAIN_AFTER_DAYS = 180
TEST_AFTER_DAYS = 90

# Activity relative to company size. Volume, recency, plan and industry do not improve cross-validation results.
_PREDICTORS = ("log_txns", "company_size")


def _churn_label() -> Column:
    return (F.col("churn_flag") == CHURNED).cast("int").alias("churned")


def _count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the total and churned company counts."""
    return tuple(df.agg(F.count("*"), F.count_if(F.col("churned") == 1)).first())


def build_examples(
    companies: DataFrame, daily_totals: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Return each activated company's split, label and features. Features use only attributes and early activity."""
    early_activity = aggregate_histories(
        daily_totals,
        rules,
        F.log(F.sum(up_to_age(OBSERVED_DAYS, "transactions"))).alias("log_txns"),
    )
    age = F.col("days_since_first_txn")
    split = (
        F.when(age > TRAIN_AFTER_DAYS, "train")
        .when(age > TEST_AFTER_DAYS, "test")
        .otherwise("score")
    )
    company_status = with_lifecycle_status(
        companies.join(early_activity, "company_id"), as_of, rules
    )
    return company_status.select(
        "company_id", split.alias("split"), _churn_label(), *_PREDICTORS
    )


def fit(train: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression, falling back to a constant model unless both classes are present."""
    company_count, churned_count = _count_labels(train)
    if churned_count in (0, company_count):
        base_rate = churned_count / company_count if company_count else 0.5
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate}D AS churn_probability FROM __THIS__"
                )
            ]
        )
    # Feature hashing needs no vocabulary of company sizes and handles null and unseen values.
    hasher = FeatureHasher(
        inputCols=list(_PREDICTORS), outputCol="features", numFeatures=1024
    )
    return Pipeline(
        stages=[hasher, LogisticRegression(labelCol="churned", regParam=0.02, tol=1e-4)]
    ).fit(train)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to examples."""
    scored = model.transform(examples)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "churn_probability", vector_to_array("probability")[1]
        )
    return scored.select(*examples.columns, "churn_probability")


def evaluate(scored_test: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC of the model and of a baseline that ranks by fewest early transactions."""
    company_count, churned_count = _count_labels(scored_test)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rank", labelCol="churned", numBins=0
    )
    aucs = [
        (
            evaluator.evaluate(scored_test.select(risk_score.alias("rank"), "churned"))
            if 0 < churned_count < company_count
            else None
        )
        for risk_score in (F.col("churn_probability"), -F.col("log_txns"))
    ]
    return scored_test.sparkSession.range(1).select(
        F.lit(company_count).cast("bigint").alias("test_companies"),
        *[
            F.lit(auc).cast("double").alias(name)
            for name, auc in zip(("model_auc", "baseline_auc"), aucs)
        ],
    )


def fit_factor_weights(
    features: DataFrame, rules: Rules, penalty: float = 0.005
) -> DataFrame:
    """Regress churn on early transaction count, early volume and age for companies past the early stage.

    The weights minimise mean log loss plus ``penalty`` times their sum of squares. Predictors are log-transformed
    and standardised, so the weights are comparable. The result is empty unless both classes are present.
    """
    feature_cols = [
        rules.early_txns_column,
        rules.early_volume_column,
        "days_since_first_txn",
    ]
    mature = features.filter(F.col("days_since_first_txn") > rules.early_days)
    train = materialize(
        mature.select(
            _churn_label(), *[F.log(name).alias(name) for name in feature_cols]
        )
    )
    company_count, churned_count = _count_labels(train)
    weights = (
        _fit_ridge_weights(train, feature_cols, penalty)
        if 0 < churned_count < company_count
        else {}
    )
    weight_map = F.create_map(
        *[F.lit(item) for pair in weights.items() for item in pair]
    ).cast("map<string,double>")
    return features.sparkSession.range(1).select(
        F.explode(weight_map).alias("term", "weight"),
        F.lit(company_count).cast("bigint").alias("companies"),
    )


def _fit_ridge_weights(
    train: DataFrame, feature_cols: Sequence[str], penalty: float
) -> dict[str, float]:
    scaled = train.select("churned", *Scaling.fit(train, feature_cols).columns())
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(scaled)
    # MLlib's L2 penalty is regParam / 2 times the sum of squares.
    model = LogisticRegression(
        labelCol="churned", regParam=2 * penalty, standardization=False
    ).fit(assembled)
    weights = np.array([model.intercept, *model.coefficients.toArray()])
    return dict(
        zip(
            ["intercept", *feature_cols],
            _newton_step(scaled, feature_cols, weights, penalty).tolist(),
        )
    )


def _newton_step(
    scaled: DataFrame, feature_cols: Sequence[str], weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Refine the weights with one Newton step, since MLlib's approximate solution varies with partitioning."""
    inputs = [F.lit(1.0), *map(F.col, feature_cols)]
    logit = sum(value * weight for value, weight in zip(inputs, weights.tolist()))
    probability = F.col("chance")
    error = probability - F.col("churned")
    curvature = probability * (1 - probability)
    gradient = F.array(*[F.avg(error * value) for value in inputs])
    hessian = F.array(
        *[F.array(*[F.avg(curvature * x_i * x_j) for x_j in inputs]) for x_i in inputs]
    )
    gradient, hessian = (
        scaled.withColumn("chance", 1 / (1 + F.exp(-logit)))
        .agg(gradient, hessian)
        .first()
    )
    ridge = 2 * penalty * np.diag([0] + [1] * len(feature_cols))
    return weights - np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
