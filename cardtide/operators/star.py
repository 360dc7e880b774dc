"""Star schema for dashboard tools: facts, dimensions, and measures for every filter combination.

Facts reference dimensions through non-null surrogate keys, and dimensions have a member for every key in
use, registered or not. Joins therefore never drop fact rows, and all totals reconcile with the KPI tables.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.dates import day, explode_date_range, month_start
from cardtide.functions.numbers import ratio, total_volume
from cardtide.operators import kpis, support
from cardtide.operators.activity import spending_aggregates
from cardtide.operators.relational import lookup, union_all

# The company attributes by which every dashboard can be filtered.
COMPANY_FILTERS = ("industry", "company_size", "plan")

_ID_PREFIX = "#"
_NULL_ID_KEY = "none"


def with_surrogate_keys(df: DataFrame, *entities: str) -> DataFrame:
    """Replace each ``<entity>_id`` with a surrogate ``<entity>_key``, mapping null IDs to a dedicated key."""
    keys = [
        F.coalesce(
            F.concat(F.lit(_ID_PREFIX), f"{entity}_id"), F.lit(_NULL_ID_KEY)
        ).alias(f"{entity}_key")
        for entity in entities
    ]
    return df.select(*keys, "*").drop(*[f"{entity}_id" for entity in entities])


def build_spending_fact(spending: DataFrame) -> DataFrame:
    """Build the spending fact table at company, card and day grain."""
    daily_totals = spending.groupBy("company_id", "card_id", "transaction_date").agg(
        *spending_aggregates()
    )
    return with_surrogate_keys(daily_totals, "company", "card")


def build_dimension(
    source: DataFrame, entity: str, facts: Sequence[DataFrame]
) -> DataFrame:
    """Build a dimension from ``source``, adding inferred members with null attributes for keys found only in facts."""
    key = f"{entity}_key"
    fact_keys = union_all(fact.select(key) for fact in facts).distinct()
    members = (
        with_surrogate_keys(source, entity)
        .withColumn("is_registered", F.lit(True))
        .join(fact_keys, key, "full")
    )
    natural_key = F.when(
        F.col(key) != _NULL_ID_KEY, F.substr(key, F.lit(len(_ID_PREFIX) + 1))
    ).alias(f"{entity}_id")
    return members.select(key, natural_key, *members.columns[1:]).fillna(
        {"is_registered": False}
    )


def build_date_dimension(dates: DataFrame, as_of: date | None) -> DataFrame:
    """Build a daily date dimension covering the full calendar years spanned by the ``date`` column."""
    last_day = F.make_date(F.year(F.max("date")), F.lit(12), F.lit(31))
    date_bounds = dates.agg(
        F.trunc(F.min("date"), "year").alias("first"), last_day.alias("last")
    )
    return date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("date")
    ).select(
        "date",
        month_start("date").alias("month"),
        F.trunc("date", "quarter").alias("quarter"),
        F.year("date").alias("year"),
        (F.weekday("date") + 1).alias("weekday"),
        F.coalesce(F.col("date") <= F.last_day(day(as_of)), F.lit(False)).alias(
            "is_closed"
        ),
    )


def _aggregate_by_company_filters(
    df: DataFrame, companies: DataFrame, group_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Pre-aggregate to the finest grain so that only aggregated rows are replicated per filter combination."""
    attributes = companies.select("company_key", *COMPANY_FILTERS)
    return (
        lookup(df, attributes, ["company_key"])
        .groupBy(*group_by, *COMPANY_FILTERS)
        .agg(*measures)
    )


def _cube_by_filters(
    aggregated: DataFrame,
    filters: Sequence[str],
    measures: Sequence[Column],
    always: Sequence[str] = (),
) -> DataFrame:
    """Aggregate measures for every subset of the filters. ``filtered_by`` lists the active ones; the rest are null."""
    filters = [*filters, *COMPANY_FILTERS]
    grouping_sets = [
        [*always, *subset]
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    active_filters = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in filters]
    )
    return aggregated.groupingSets(grouping_sets, *always, *filters).agg(
        active_filters.alias("filtered_by"), *measures
    )


def _sums(*columns: str) -> list[Column]:
    return [
        (total_volume if name == "volume" else F.sum)(name).alias(name)
        for name in columns
    ]


def business_health_measures(spending: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute monthly volume, transactions, active companies and growth. A null ``period_date`` means all months."""
    by_company_month = spending.groupBy(
        "company_key", month_start("transaction_date").alias("period_date")
    )
    # Distinct company counts are not additive across months, so each company also gets an all-months rollup row.
    by_company_period = by_company_month.agg(
        *_sums("volume", "transactions")
    ).groupingSets(
        [["company_key", "period_date"], ["company_key"]], "company_key", "period_date"
    )
    has_company_id = (F.col("company_key") != _NULL_ID_KEY).cast("int")
    activity = by_company_period.agg(*_sums("volume", "transactions")).withColumn(
        "active_companies", has_company_id
    )
    sums = _sums(*kpis.GROWTH_COLUMNS)
    aggregated = _aggregate_by_company_filters(
        activity, companies, ["period_date"], *sums
    )
    measures = _cube_by_filters(aggregated, [], sums, always=["period_date"])
    return kpis.with_growth(
        measures, kpis.GROWTH_COLUMNS, within=["filtered_by", *COMPANY_FILTERS]
    )


def _label_counts(column: str, labels_by_alias: dict[str, str]) -> list[Column]:
    counts = [
        F.count_if(F.col(column) == label).alias(alias)
        for alias, label in labels_by_alias.items()
    ]
    return [F.count("*").alias("companies"), *counts]


def engagement_measures(engagement: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute monthly active company counts by engagement label, total spending and pooled card utilization."""
    labels_by_alias = {
        "high": labels.HIGH_ENGAGEMENT,
        "medium": labels.MEDIUM_ENGAGEMENT,
        "low": labels.LOW_ENGAGEMENT,
    }
    sums = _sums("transactions", "volume", "active_cards", "activated_cards")
    df = engagement.filter(F.col("company_key") != _NULL_ID_KEY).withColumnRenamed(
        "transaction_volume", "volume"
    )
    aggregated = _aggregate_by_company_filters(
        df,
        companies,
        ["period_date"],
        *_label_counts("engagement_label", labels_by_alias),
        *sums,
    )
    utilization = ratio(F.sum("active_cards"), F.sum("activated_cards")).alias(
        "card_utilization"
    )
    return _cube_by_filters(
        aggregated,
        [],
        [*_sums("companies", *labels_by_alias), *sums, utilization],
        ["period_date"],
    )


def risk_measures(risks: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute early-stage company counts by risk label, total volume and the high-risk share."""
    labels_by_alias = {
        "healthy": labels.HEALTHY,
        "medium_risk": labels.MEDIUM_RISK,
        "high_risk": labels.HIGH_RISK,
    }
    df = risks.withColumnRenamed("total_volume", "volume")
    filters = ["life_cycle_bucket"]
    aggregated = _aggregate_by_company_filters(
        df,
        companies,
        filters,
        *_label_counts("risk_label", labels_by_alias),
        *_sums("volume"),
    )
    high_risk_share = ratio(F.sum("high_risk"), F.sum("companies")).alias(
        "high_risk_share"
    )
    return _cube_by_filters(
        aggregated,
        filters,
        [*_sums("companies", *labels_by_alias, "volume"), high_risk_share],
    )


def support_measures(tickets: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute total and unresolved ticket counts, mean resolution time and mean satisfaction."""
    filters = ["period_date", "ticket_type", "priority"]
    tickets_with_month = tickets.withColumn("period_date", month_start("created_date"))
    aggregated = _aggregate_by_company_filters(
        tickets_with_month, companies, filters, *support.ticket_sums()
    )
    return _cube_by_filters(
        aggregated,
        filters,
        [*_sums("tickets", "unresolved_tickets"), *support.ticket_means()],
    )
