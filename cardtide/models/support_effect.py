"""Causal effect of poor support on churn, estimated by propensity score weighting.

A naive comparison of companies with and without poorly handled tickets is biased: those that stay longer raise
more tickets, so more of them are handled poorly. Each company is therefore included once, using the first ticket
it raised as an active customer. Companies whose ticket was handled poorly are compared with those whose ticket
was resolved promptly. Overlap weights (Li, Morgan and Zaslavsky, 2018) balance the two groups on the covariates
known when the ticket was created. Unobserved confounders, such as a customer having already decided to leave,
can still bias the estimate.
"""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import day
from cardtide.functions.labels import CHURNED
from cardtide.functions.numbers import ratio
from cardtide.operators.relational import lookup, union_all
from cardtide.operators.support import spending_around_tickets
from cardtide.rules import Rules
from cardtide.session import run_concurrently
from cardtide.sources.workspace import materialize

PROMPT = "prompt"
EXPOSURES = {
    "unresolved": ("unresolved",),
    "slow": ("slow",),
    "unresolved_or_slow": ("unresolved", "slow"),
}

NUMERIC_COVARIATES = (
    "log_txns_before",
    "log_volume_before",
    "log_age",
    "log_follow_up",
)
CATEGORICAL_COVARIATES = ("plan", "company_size", "ticket_type", "priority")

_Z_95 = 1.959964


def build_cases(
    company_status: DataFrame,
    daily_totals: DataFrame,
    tickets: DataFrame,
    as_of: date | None,
    rules: Rules,
) -> DataFrame:
    """Return one row per company with its first eligible ticket's handling, baseline covariates and churn label.

    The company must have spent shortly before the ticket, and the ticket must be old enough to observe churn.
    """
    companies = materialize(
        company_status.select(
            "company_id", "plan", "company_size", "first_txn_date", "churn_flag"
        )
    )
    resolution_days = F.datediff("resolved_date", "created_date")
    age = F.datediff("created_date", "first_txn_date")
    follow_up = F.datediff(day(as_of), "created_date")
    valid_tickets = tickets.filter(
        F.col("ticket_id").isNotNull()
        & (resolution_days.isNull() | (resolution_days >= 0))
    )
    is_observable = (age > 0) & (follow_up > 2 * rules.churn_days)
    eligible_tickets = lookup(valid_tickets, companies, ["company_id"], "inner").filter(
        is_observable
    )
    ticket_struct = F.struct(
        "created_date", "ticket_id", "resolved_date", "ticket_type", "priority"
    )
    first_tickets = eligible_tickets.groupBy(companies.columns).agg(
        F.min(ticket_struct).alias("first")
    )
    first_tickets = materialize(first_tickets.select(*companies.columns, "first.*"))

    activity = spending_around_tickets(
        first_tickets, daily_totals, as_of, rules
    ).select("company_id", "txns_before", "volume_before")
    handling = (
        F.when(resolution_days.isNull(), "unresolved")
        .when(resolution_days > rules.slow_ticket_days, "slow")
        .otherwise(PROMPT)
    )
    return first_tickets.join(
        activity.filter(F.col("txns_before") > 0), "company_id"
    ).select(
        "company_id",
        handling.alias("handling"),
        (F.col("churn_flag") == CHURNED).cast("int").alias("churned"),
        F.log("txns_before").alias("log_txns_before"),
        F.log("volume_before").alias("log_volume_before"),
        F.log(age).alias("log_age"),
        F.log(follow_up).alias("log_follow_up"),
        *CATEGORICAL_COVARIATES,
    )


def estimate_effects(all_cases: DataFrame) -> DataFrame:
    """Estimate each exposure's ``effect`` on the churn rate, with a 95 percent confidence interval.

    ``extra_churned`` is the number of exposed companies whose churn is attributable to the exposure; for that
    figure the controls are reweighted to match the exposed group (ATT weights). The imbalance columns hold the
    largest absolute standardised mean difference across numeric covariates, before and after overlap weighting.
    """
    all_cases = materialize(all_cases)
    tasks = [partial(_estimate_effect, all_cases, exposure) for exposure in EXPOSURES]
    return union_all(run_concurrently(all_cases.sparkSession, tasks))


def _with_overlap_weights(cases: DataFrame) -> DataFrame:
    """Add the overlap ``weight``: a company's probability of being in the opposite group."""
    if cases.select("exposed").distinct().count() < 2:
        return cases.withColumn("weight", F.lit(1.0))
    covariates = [*NUMERIC_COVARIATES, *CATEGORICAL_COVARIATES]
    hashed = FeatureHasher(
        inputCols=covariates, outputCol="features", numFeatures=512
    ).transform(cases)
    model = LogisticRegression(labelCol="exposed", regParam=0.001, tol=1e-4).fit(hashed)
    # Avoid model.transform: it serialises the training summary, including the session, for the executors,
    # which fails on Spark 4.1 once the session has observed a metric.
    terms = F.zip_with(
        vector_to_array("features"),
        F.lit(model.coefficients.toArray()),
        lambda x, w: x * w,
    )
    propensity = 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
        )
    )
    return hashed.select(
        *cases.columns, F.abs(F.col("exposed") - propensity).alias("weight")
    )


def _estimate_effect(all_cases: DataFrame, exposure: str) -> DataFrame:
    is_exposed = F.col("handling").isin(*EXPOSURES[exposure])
    is_control = F.col("handling") == PROMPT
    weighted_cases = _with_overlap_weights(
        all_cases.filter(is_exposed | is_control).withColumn(
            "exposed", is_exposed.cast("int")
        )
    )
    unit_weight = F.lit(1.0)
    overlap_weight = F.col("weight")

    def weighted_mean(name: str, in_group: Column, weight: Column) -> Column:
        return ratio(
            F.sum(F.when(in_group, F.col(name) * weight)),
            F.sum(F.when(in_group, weight)),
        )

    def mean_difference(name: str, weight: Column) -> Column:
        return weighted_mean(name, is_exposed, weight) - weighted_mean(
            name, is_control, weight
        )

    def max_imbalance(weight: Column) -> Column:
        return F.greatest(
            *[
                F.abs(ratio(mean_difference(name, weight), F.stddev_pop(name)))
                for name in NUMERIC_COVARIATES
            ]
        )

    def variance(in_group: Column) -> Column:
        rate = weighted_mean("churned", in_group, overlap_weight)
        weight = F.when(in_group, overlap_weight)
        return (
            rate * (1 - rate) * ratio(F.sum(weight * weight), F.pow(F.sum(weight), 2))
        )

    effect = mean_difference("churned", overlap_weight)
    margin = _Z_95 * F.sqrt(variance(is_exposed) + variance(is_control))
    effect_on_exposed = mean_difference(
        "churned",
        F.when(is_exposed, unit_weight).otherwise(
            ratio(overlap_weight, 1 - overlap_weight)
        ),
    )
    return weighted_cases.agg(
        F.lit(exposure).alias("exposure"),
        F.count_if(is_exposed).alias("exposed_companies"),
        F.count_if(is_control).alias("control_companies"),
        weighted_mean("churned", is_exposed, unit_weight).alias("churn_rate_exposed"),
        weighted_mean("churned", is_control, unit_weight).alias("churn_rate_controls"),
        effect.alias("effect"),
        (effect - margin).alias("effect_low"),
        (effect + margin).alias("effect_high"),
        (effect_on_exposed * F.count_if(is_exposed)).alias("extra_churned"),
        max_imbalance(unit_weight).alias("imbalance_before"),
        max_imbalance(overlap_weight).alias("imbalance_after"),
    )
