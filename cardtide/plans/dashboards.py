"""Jobs that write the dashboard tables. If ``database`` is set, they are also published there as permanent views."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.operators import kpis, star
from cardtide.operators.cleaning import deduplicate_by_key
from cardtide.operators.relational import union_all
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import run_concurrently
from cardtide.sources.catalog import publish_temp_view, publish_permanent_view
from cardtide.sources.schemas import CARDS
from cardtide.sources.table import Table
from cardtide.sources.workspace import resolve_output_dir

# Many-to-one relationships in the star schema: (fact, foreign key, dimension, dimension key).
RELATIONSHIPS = (
    ("fact_spending", "company_key", "dim_company", "company_key"),
    ("fact_spending", "card_key", "dim_card", "card_key"),
    ("fact_spending", "transaction_date", "dim_calendar", "date"),
    ("fact_engagement", "company_key", "dim_company", "company_key"),
    ("fact_engagement", "period_date", "dim_calendar", "date"),
    ("fact_risk", "company_key", "dim_company", "company_key"),
    ("fact_tickets", "company_key", "dim_company", "company_key"),
    ("fact_tickets", "created_date", "dim_calendar", "date"),
)


def _write_and_publish(
    name: str, df: DataFrame, out_dir: str | None, database: str | None = None
) -> DataFrame:
    table = Table(
        df.sparkSession, f"{resolve_output_dir(df.sparkSession, out_dir)}/{name}"
    )
    stored = table.replace(df)
    if database:
        publish_permanent_view(database, name, table)
    return stored


def kpi_business_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write volume, transactions and active companies per closed month, with month-over-month growth."""
    health = kpis.business_health(Portfolio(spark, data_dir, rules).months)
    return _write_and_publish("kpi_business_health", health, out_dir, database)


def kpi_engagement_mix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write the distribution of engagement labels per closed month, with the volume for each label."""
    mix = kpis.engagement_mix(Portfolio(spark, data_dir, rules).engagement)
    return _write_and_publish("kpi_engagement_mix", mix, out_dir, database)


def kpi_risk_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write early-stage company counts and volume by life-cycle bucket and risk label."""
    summary = kpis.risk_summary(Portfolio(spark, data_dir, rules).risks, rules)
    return _write_and_publish("kpi_risk_summary", summary, out_dir, database)


def kpi_support_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write monthly ticket metrics by type: created and resolved counts, resolution time and satisfaction."""
    monthly = kpis.support_monthly(Portfolio(spark, data_dir, rules).frozen_tickets)
    return _write_and_publish("kpi_support_monthly", monthly, out_dir, database)


def top_companies_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top ten companies by volume in each closed month, with their share of the total."""
    return kpis.rank_top_companies(Portfolio(spark, data_dir, rules).spending)


def currency_mix(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down each closed month's volume by currency to show the distortion from summing unconverted amounts."""
    return kpis.compute_currency_mix(
        Portfolio(spark, data_dir, rules).spending_with("currency")
    )


def dashboard_model_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write and publish the dashboard star schema: facts, dimensions, calendar and measures.

    ``model_relationships`` lists the join keys between tables and counts unmatched foreign keys, which
    should be zero. Views are updated only after all tables are written. Returns the model's catalog:
    each table with its role and row count.
    """
    portfolio, out_dir = Portfolio(spark, data_dir, rules), resolve_output_dir(
        spark, out_dir
    )
    portfolio.share_spending()
    model: dict[str, DataFrame] = {}

    def add_tables(builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        def write_table(name: str) -> None:
            model[name] = _write_and_publish(name, builders[name](), out_dir)

        run_concurrently(spark, [partial(write_table, name) for name in builders])

    def get_fact_keys(dimension: str) -> list[DataFrame]:
        relationships = [rel for rel in RELATIONSHIPS if rel[2] == dimension]
        return [
            model[fact].select(F.col(column).alias(key))
            for fact, column, _, key in relationships
        ]

    add_tables(
        {
            "fact_spending": lambda: star.build_spending_fact(portfolio.spending),
            "fact_engagement": lambda: star.with_surrogate_keys(
                portfolio.engagement.drop("company_name"), "company"
            ),
            "fact_risk": lambda: star.with_surrogate_keys(
                portfolio.risks.drop("company_name"), "company"
            ),
            "fact_tickets": lambda: star.with_surrogate_keys(
                portfolio.frozen_tickets, "company"
            ),
        }
    )
    companies = portfolio.companies.join(
        portfolio.dashboard_features.drop("company_name"), "company_id"
    )
    cards = deduplicate_by_key(portfolio.cleaned(CARDS), CARDS)
    add_tables(
        {
            "dim_company": lambda: star.build_dimension(
                companies, "company", get_fact_keys("dim_company")
            ),
            "dim_card": lambda: star.build_dimension(
                cards, "card", get_fact_keys("dim_card")
            ),
            "dim_calendar": lambda: star.build_date_dimension(
                union_all(get_fact_keys("dim_calendar")), portfolio.as_of
            ),
        }
    )
    measures = {
        "measures_business_health": (star.business_health_measures, "fact_spending"),
        "measures_engagement": (star.engagement_measures, "fact_engagement"),
        "measures_risk": (star.risk_measures, "fact_risk"),
        "measures_support": (star.support_measures, "fact_tickets"),
    }
    add_tables(
        {
            name: partial(build, model[fact], model["dim_company"])
            for name, (build, fact) in measures.items()
        }
        | {
            "model_relationships": lambda: union_all(
                _check_relationship(model, *rel) for rel in RELATIONSHIPS
            )
        }
    )
    for name, df in model.items():
        publish_temp_view(name, df)
        if database:
            publish_permanent_view(database, name, Table(spark, f"{out_dir}/{name}"))
    row_counts = union_all(
        df.groupBy().count().withColumn("table_name", F.lit(name))
        for name, df in model.items()
    )
    role = F.substring_index("table_name", "_", 1).alias("role")
    return row_counts.select("table_name", role, F.col("count").alias("row_count"))


def _check_relationship(
    model: Mapping[str, DataFrame], fact: str, column: str, dimension: str, key: str
) -> DataFrame:
    fact_keys = model[fact].select(F.col(column).alias(key)).dropna().distinct()
    dimension_keys = model[dimension].select(key, F.lit(True).alias("found"))
    relationship = {
        "from_table": fact,
        "from_column": column,
        "to_table": dimension,
        "to_column": key,
    }
    return fact_keys.join(dimension_keys, key, "left").agg(
        *[F.lit(value).alias(name) for name, value in relationship.items()],
        F.count_if(F.col("found").isNull()).alias("unmatched_keys"),
    )
