"""Monthly engagement of active companies and transitions between engagement states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.dates import month_index, month_start
from cardtide.functions.numbers import ratio, rounded_ratio, total_count, total_volume
from cardtide.operators.activity import spending_aggregates, drop_null_companies
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize

STATES = (
    labels.HIGH_ENGAGEMENT,
    labels.MEDIUM_ENGAGEMENT,
    labels.LOW_ENGAGEMENT,
    labels.INACTIVE,
)


def _aggregate_card_months(spending: DataFrame) -> DataFrame:
    by_card = spending.groupBy(
        "company_id", month_start("transaction_date").alias("period_date"), "card_id"
    )
    return by_card.agg(
        *spending_aggregates(), F.max("transaction_date").alias("last_txn_date")
    )


def _card_rollup_aggregates() -> list[Column]:
    return [
        total_count("transactions").alias("transactions"),
        total_volume("volume").alias("transaction_volume"),
        F.count("card_id").alias("active_cards"),
        F.max("last_txn_date").alias("last_txn_in_month"),
    ]


def aggregate_monthly_activity(spending: DataFrame) -> DataFrame:
    """Aggregate transactions, volume, active cards and latest date per company (including null) and active month."""
    return (
        _aggregate_card_months(spending)
        .groupBy("company_id", "period_date")
        .agg(*_card_rollup_aggregates())
    )


def count_activated_cards(spending: DataFrame) -> DataFrame:
    """Count the distinct cards each company has ever used, based on spending rather than the cards table."""
    card_count = F.count_distinct("card_id").alias("activated_cards")
    return drop_null_companies(spending).groupBy("company_id").agg(card_count)


def compute_monthly_average(activity: DataFrame) -> DataFrame:
    """Compute each month's mean transaction count per company row, rounded half up to two decimals."""
    average = rounded_ratio(F.sum("transactions"), F.count("*"), 2).cast(
        "decimal(20,2)"
    )
    return activity.groupBy("period_date").agg(average.alias("avg_txns_month"))


def engagement(spending: DataFrame, companies: DataFrame, rules: Rules) -> DataFrame:
    """Label each active company-month based on its transaction count and card utilization.

    Utilization is relative to all cards ever used, so a new card also lowers it for earlier months.
    """
    # Aggregate by company-month and by company-card in a single pass. Company-card rows have a null month.
    grouping_sets = [["company_id", "period_date"], ["company_id", "card_id"]]
    totals = (
        _aggregate_card_months(spending)
        .groupingSets(grouping_sets, "company_id", "period_date", "card_id")
        .agg(*_card_rollup_aggregates())
    )
    totals = materialize(totals)
    is_month_row = F.col("period_date").isNotNull()
    activity = totals.filter(is_month_row)
    utilization = rounded_ratio("active_cards", "activated_cards", 2).cast(
        "decimal(3,2)"
    )
    label = labels.engagement_label(
        F.col("transactions"), F.col("avg_txns_month"), utilization, rules
    )
    # Safe to broadcast: the averages have one row per calendar month.
    return (
        activity.join(F.broadcast(compute_monthly_average(activity)), "period_date")
        .join(count_activated_cards(totals.filter(~is_month_row)), "company_id", "left")
        .join(companies.select("company_id", "company_name"), "company_id", "left")
        .select(
            "period_date",
            "company_id",
            "company_name",
            "transactions",
            "transaction_volume",
            "active_cards",
            "activated_cards",
            utilization.alias("card_utilization"),
            "last_txn_in_month",
            "avg_txns_month",
            label.alias("engagement_label"),
        )
    )


def count_transitions(labelled: DataFrame) -> DataFrame:
    """Count month-to-month state transitions by destination month, ``from_state`` and ``to_state``.

    Between its first month and the latest month in the data, a company is inactive whenever it has no row.
    Companies with the same interval are pre-aggregated before the interval is exploded into months.
    """
    company_window = Window.partitionBy("company_id").orderBy("period_date")
    intervals = drop_null_companies(labelled).select(
        "period_date",
        "engagement_label",
        F.lead("period_date").over(company_window).alias("next_month"),
        F.lead("engagement_label").over(company_window).alias("next_label"),
    )
    intervals = materialize(intervals.groupBy(intervals.columns).count())
    end_month = F.coalesce("next_month", intervals.agg(F.max("period_date")).scalar())
    monthly_steps = (
        intervals.withColumn(
            "length", month_index(end_month) - month_index("period_date")
        )
        .filter(F.col("length") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), "length")))
    )
    month = F.add_months("period_date", "step")
    from_state = F.when(F.col("step") == 1, F.col("engagement_label")).otherwise(
        labels.INACTIVE
    )
    to_state = F.when(month == F.col("next_month"), F.col("next_label")).otherwise(
        labels.INACTIVE
    )
    return monthly_steps.groupBy(
        month.alias("period_date"),
        from_state.alias("from_state"),
        to_state.alias("to_state"),
    ).agg(F.sum("count").alias("companies"))


def compute_transition_shares(labelled: DataFrame) -> DataFrame:
    """Return transition counts with their ``share`` of all transitions from the same state in the same month."""
    outgoing_total = F.sum("companies").over(
        Window.partitionBy("period_date", "from_state")
    )
    return count_transitions(labelled).withColumn(
        "share", ratio("companies", outgoing_total)
    )


def forecast_state_distribution(
    labelled: DataFrame, months_ahead: int = 12
) -> DataFrame:
    """Forecast the state distribution from the latest month using a Markov chain fitted to all past transitions."""
    labelled = materialize(
        drop_null_companies(labelled).select(
            "company_id", "period_date", "engagement_label"
        )
    )

    def append_next_month(acc: Column, _: Column) -> Column:
        distribution = F.element_at(acc, -1)
        indices = range(len(STATES))
        next_distribution = [
            sum(distribution[i] * F.col("chances")[i][j] for i in indices)
            for j in indices
        ]
        return F.array_append(acc, F.array(*next_distribution))

    markov_chain = _get_latest_state_counts(labelled).withColumn(
        "chances", _build_transition_matrix(count_transitions(labelled)).scalar()
    )
    initial_value = F.array("mix").cast("array<array<double>>")
    distributions = F.aggregate(
        F.array_repeat(F.lit(0), months_ahead), initial_value, append_next_month
    )
    by_state = F.arrays_zip(F.lit(list(STATES)).alias("state"), "expected_companies")
    by_month = markov_chain.select(
        F.posexplode(distributions).alias("months_ahead", "expected_companies")
    )
    return by_month.select("months_ahead", F.inline(by_state))


def _get_latest_state_counts(labelled: DataFrame) -> DataFrame:
    """Return a single row with the latest month's company count for each state in ``STATES``."""
    is_latest_month = (
        F.col("period_date") == labelled.agg(F.max("period_date")).scalar()
    )
    latest_labels = labelled.select(
        "company_id", F.when(is_latest_month, F.col("engagement_label")).alias("state")
    )
    states = latest_labels.groupBy("company_id").agg(
        F.coalesce(F.max("state"), F.lit(labels.INACTIVE)).alias("state")
    )
    return states.agg(
        F.array(*[F.count_if(F.col("state") == state) for state in STATES]).alias("mix")
    )


def _build_transition_matrix(transition_counts: DataFrame) -> DataFrame:
    """Build the transition probability matrix as a single row. States with no outgoing transitions are absorbing."""

    def estimate_probability(from_state: str, to_state: str) -> Column:
        outgoing_count = F.when(F.col("from_state") == from_state, F.col("companies"))
        transition_total = total_count(
            F.when(F.col("to_state") == to_state, outgoing_count)
        )
        return F.coalesce(
            ratio(transition_total, F.sum(outgoing_count)),
            F.lit(float(from_state == to_state)),
        )

    matrix_rows = [
        F.array(*[estimate_probability(from_state, to_state) for to_state in STATES])
        for from_state in STATES
    ]
    return transition_counts.agg(F.array(*matrix_rows).alias("chances"))
