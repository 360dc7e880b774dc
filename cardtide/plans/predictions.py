"""Jobs that train models, save them with their evaluation metrics, and generate predictions."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.models import churn, resolution, segments, support_effect
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.schemas import TICKETS
from cardtide.sources.table import Table
from cardtide.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def _filter_split(examples: DataFrame, name: str) -> DataFrame:
    return examples.filter(F.col("split") == name)


def _write_model_metrics(metrics: DataFrame, path: str) -> None:
    log.info(
        "%s: %s",
        path,
        Table(metrics.sparkSession, path).replace(metrics).first().asDict(),
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a churn model on older companies' first 30 days, evaluate it on newer ones, and score all companies.

    Writes the test metrics, those of a ranking baseline, and the model path to ``churn_model_quality``.
    """
    portfolio = Portfolio(spark, data_dir, rules)
    out_dir = resolve_output_dir(spark, out_dir)
    examples = materialize(
        churn.build_examples(
            portfolio.companies, portfolio.days, portfolio.as_of, rules
        )
    )
    path = f"{out_dir}/churn_models/{uuid4().hex}"
    churn.fit(_filter_split(examples, "train")).save(path)
    predictions = churn.score(PipelineModel.load(path), examples)
    metrics = churn.evaluate(_filter_split(predictions, "test")).withColumn(
        "model_path", F.lit(path)
    )
    _write_model_metrics(metrics, f"{out_dir}/churn_model_quality")
    return predictions.select("company_id", "split", "churned", "churn_probability")


def churn_drivers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate how early transaction count, early volume and account age each relate to churn, all else equal."""
    return churn.fit_factor_weights(Portfolio(spark, data_dir, rules).features, rules)


def company_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster the activated companies into five segments by frequency, volume and recency.

    Writes the centroids and scaling parameters to ``segment_centres``; reload them with ``Segmentation.from_rows``.
    """
    portfolio = Portfolio(spark, data_dir, rules)
    metrics = materialize(
        segments.compute_behaviour_metrics(
            portfolio.companies, portfolio.spending, portfolio.as_of
        )
    )
    segmentation = segments.fit(metrics)
    Table(spark, f"{resolve_output_dir(spark, out_dir)}/segment_centres").replace(
        segmentation.to_rows(spark)
    )
    return segmentation.assign(metrics)


def ticket_resolution_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train a resolution time model on ticket type, priority and agent, and score every ticket.

    Tickets created after ``recent_tickets_after`` are held out. Writes the holdout error of the model and of a
    per-type mean baseline to ``resolution_model_quality``, and the model to ``resolution_model``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tickets = Portfolio(spark, data_dir, rules).frozen_tickets
    examples = materialize(resolution.examples(tickets, rules.recent_tickets_after))
    train = _filter_split(examples, "train")
    model = Table(spark, f"{out_dir}/resolution_model").replace(resolution.fit(train))
    predictions = resolution.predict(model, examples)
    _write_model_metrics(
        resolution.quality(train, _filter_split(predictions, "test")),
        f"{out_dir}/resolution_model_quality",
    )
    return predictions.select("ticket_id", "split", "resolution_time", "predicted_days")


def support_effect_on_churn(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the causal effect of unresolved and slow tickets on churn by comparing otherwise similar companies."""
    portfolio = Portfolio(spark, data_dir, rules)
    tickets = portfolio.cleaned(TICKETS)
    cases = support_effect.build_cases(
        portfolio.standings, portfolio.days, tickets, portfolio.as_of, rules
    )
    return support_effect.estimate_effects(cases)
