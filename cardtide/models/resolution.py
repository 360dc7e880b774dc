"""Ticket resolution time model: the overall mean multiplied by one factor each for type, priority and agent.

The type factors reproduce the mean of each type. Priority and agent factors then adjust those means, shrunk to
reflect only group differences beyond sampling noise (Bühlmann-Straub credibility). The model is an ordinary
table, fitted with aggregations and applied with joins, so it scales to any number of agents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import day
from cardtide.functions.numbers import mean, ratio
from cardtide.operators.relational import lookup, union_all
from cardtide.sources.workspace import materialize

PREDICTORS = ("ticket_type", "priority", "agent")

_OVERALL = "overall"


def examples(ticket_snapshot: DataFrame, train_through: date) -> DataFrame:
    """Return the snapshot's tickets that have a unique id and valid dates, each assigned to a ``split``."""
    # first() is safe here because only ids with a single row are kept.
    first_row = F.first(F.struct("created_date", "resolution_time", *PREDICTORS)).alias(
        "row"
    )
    tickets_by_id = ticket_snapshot.groupBy("ticket_id").agg(
        first_row, F.count("*").alias("rows")
    )
    unique_tickets = tickets_by_id.filter(F.col("rows") == 1).select(
        "ticket_id", "row.*"
    )
    resolution_time = F.col("resolution_time")
    valid_tickets = unique_tickets.dropna(subset=["ticket_id", "created_date"]).filter(
        resolution_time.isNull() | (resolution_time >= 0)
    )
    in_train_period = F.col("created_date") <= day(train_through)
    split = (
        F.when(resolution_time.isNull(), "score")
        .when(in_train_period, "train")
        .otherwise("test")
        .alias("split")
    )
    return valid_tickets.select("ticket_id", split, resolution_time, *PREDICTORS)


def fit(train: DataFrame) -> DataFrame:
    """Fit the model and return it as a table of ``predictor``, ``value`` and ``factor``."""
    resolution_time = F.col("resolution_time")
    aggregates = [
        F.count("*").alias("tickets"),
        F.sum(resolution_time).alias("days"),
        F.sum(F.pow(resolution_time, 2)).alias("squares"),
    ]
    cells = materialize(train.groupBy(*PREDICTORS).agg(*aggregates))
    overall_mean = cells.agg(
        F.coalesce(ratio(F.sum("days"), F.sum("tickets")), F.lit(0.0)).alias("factor")
    )
    cells = cells.withColumn("expected", overall_mean.scalar())
    factor_tables = [overall_mean.withColumn("predictor", F.lit(_OVERALL))]
    for predictor in PREDICTORS:
        fit_factors = (
            _fit_raw_factors if predictor == PREDICTORS[0] else _fit_shrunk_factors
        )
        factors = materialize(fit_factors(cells, predictor))
        factor_tables.append(
            factors.withColumnRenamed(predictor, "value").withColumn(
                "predictor", F.lit(predictor)
            )
        )
        cells = _apply_factors(cells, factors, predictor, "expected")
    return union_all(factor_tables).select("predictor", "value", "factor")


def _fit_raw_factors(cells: DataFrame, predictor: str) -> DataFrame:
    observed_to_expected = ratio(
        F.sum("days"), F.sum(F.col("tickets") * F.col("expected"))
    )
    return cells.groupBy(predictor).agg(
        F.coalesce(observed_to_expected, F.lit(1.0)).alias("factor")
    )


def _fit_shrunk_factors(cells: DataFrame, predictor: str) -> DataFrame:
    """Fit each group's least-squares factor, shrunk towards 1 by the ratio of within- to between-group variance.

    The between-group variance is the spread left after subtracting expected sampling noise plus one standard error.
    """
    expected = F.col("expected")
    ticket_count = F.col("tickets")
    total_days = F.col("days")
    squared_errors = (
        F.col("squares") - 2 * expected * total_days + ticket_count * expected**2
    )
    group_stats = (
        cells.filter(expected > 0)
        .groupBy(predictor)
        .agg(
            F.sum(ticket_count * expected**2).alias("weight"),
            F.sum(expected * (total_days - ticket_count * expected)).alias("excess"),
            F.sum(expected**2 * squared_errors).alias("scatter"),
        )
    )
    group_stats = materialize(group_stats)
    weight = F.col("weight")
    weighted_residual = F.col("excess")
    noise = ratio(F.sum("scatter"), F.sum(weight))
    chi2_threshold = F.count("*") + F.sqrt(2 * F.count("*"))
    signal = ratio(
        F.sum(weighted_residual**2 / weight) - chi2_threshold * noise, F.sum(weight)
    )
    within_var, between_var = group_stats.agg(
        F.greatest(noise, F.lit(0.0)), F.greatest(signal, F.lit(0.0))
    ).first()
    correction = F.coalesce(
        ratio(weighted_residual * between_var, weight * between_var + within_var),
        F.lit(0.0),
    )
    return group_stats.select(predictor, (1 + correction).alias("factor"))


def _apply_factors(
    df: DataFrame, factors: DataFrame, predictor: str, column: str
) -> DataFrame:
    scaled = F.col(column) * F.coalesce("factor", F.lit(1.0))
    return lookup(df, factors, [predictor]).withColumn(column, scaled).drop("factor")


def predict(model: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_days``. Null is treated as its own category, and unseen categories get a factor of 1."""
    overall_mean = model.filter(F.col("predictor") == _OVERALL).select("factor")
    tickets = tickets.withColumn("predicted_days", overall_mean.scalar())
    for predictor in PREDICTORS:
        factors = model.filter(F.col("predictor") == predictor).select(
            F.col("value").alias(predictor), "factor"
        )
        tickets = _apply_factors(tickets, factors, predictor, "predicted_days")
    return tickets


def quality(train: DataFrame, test_predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of a baseline that predicts the mean for each ticket type."""
    type_means = train.groupBy("ticket_type").agg(
        mean("resolution_time").alias("type_mean")
    )
    baseline = F.coalesce("type_mean", train.agg(mean("resolution_time")).scalar())

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("resolution_time"), 2)))

    return (
        lookup(test_predictions, type_means, ["ticket_type"])
        .withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("test_tickets"),
            rmse("predicted_days").alias("model_rmse"),
            rmse("baseline").alias("baseline_rmse"),
        )
    )
