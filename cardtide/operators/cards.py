"""Reconciliation of registered cards against card spending."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import day, month_start
from cardtide.functions.numbers import as_volume, total_count, total_volume
from cardtide.operators.activity import spending_aggregates
from cardtide.operators.cleaning import deduplicate_by_key
from cardtide.operators.relational import lookup
from cardtide.rules import Rules
from cardtide.sources.schemas import CARDS


def summarize_usage(
    cards: DataFrame, spending: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Return spending totals, the number of months over limit and the usage status for each registered card."""
    card_dim = deduplicate_by_key(cards, CARDS).select(
        "card_id", "company_id", "card_limit"
    )
    monthly_totals = spending.groupBy("card_id", month_start("transaction_date")).agg(
        *spending_aggregates(), F.max("transaction_date").alias("last_txn_date")
    )
    limit = F.col("card_limit")
    card_usage = (
        card_dim.join(monthly_totals, "card_id", "left")
        .groupBy(card_dim.columns)
        .agg(
            total_count("transactions").alias("transactions"),
            total_volume("volume").alias("volume"),
            as_volume(F.max("volume")).alias("peak_month_volume"),
            F.max("last_txn_date").alias("last_txn_date"),
            F.when(limit.isNotNull(), F.count_if(F.col("volume") > limit)).alias(
                "months_over_limit"
            ),
        )
    )
    days_inactive = F.datediff(day(as_of), "last_txn_date")
    status = (
        F.when(days_inactive.isNull(), "unused")
        .when(days_inactive <= rules.churn_days, "in_use")
        .otherwise("dormant")
    )
    return card_usage.withColumn("usage", status)


def find_spending_conflicts(cards: DataFrame, spending: DataFrame) -> DataFrame:
    """Find transactions on registered cards that belong to another company or were not activated at the time.

    A card may be listed under any number of companies, so ownership is checked with a join, not an array per card.
    """
    card_dim = deduplicate_by_key(cards, CARDS).select("card_id", "activation_date")
    card_owners = (
        cards.select("card_id", "company_id")
        .dropna()
        .distinct()
        .withColumn("owned", F.lit(True))
    )
    enriched_txns = lookup(
        lookup(spending, card_dim, ["card_id"], "inner"),
        card_owners,
        ["card_id", "company_id"],
    )
    conflict = (
        F.when(
            F.col("company_id").isNotNull() & F.col("owned").isNull(), "other_company"
        )
        .when(F.col("activation_date").isNull(), "never_activated")
        .when(F.col("transaction_date") < F.col("activation_date"), "before_activation")
    )
    output_cols = [
        "transaction_id",
        "card_id",
        "company_id",
        "transaction_date",
        "amount",
        "activation_date",
    ]
    return enriched_txns.select(*output_cols, conflict.alias("conflict")).filter(
        F.col("conflict").isNotNull()
    )
