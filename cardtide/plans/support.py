"""Customer support jobs covering ticket types, resolution times and business impact."""

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import support
from cardtide.plans.portfolio import Portfolio
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import TICKET_UPDATES, TICKETS


def tickets_created_after(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the cleaned tickets created after ``recent_tickets_after``."""
    return support.created_after(
        Portfolio(spark, data_dir).cleaned(TICKETS), rules.recent_tickets_after
    )


def tickets_by_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the tickets created after ``recent_tickets_after`` by type, to identify common customer issues."""
    return support.count_by_type(tickets_created_after(spark, data_dir, rules))


def ticket_backlog_daily(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily opened, resolved and backlog ticket counts by priority, through the cutoff date."""
    return support.daily_backlog(
        Portfolio(spark, data_dir).cleaned(TICKETS), rules.ticket_cutoff
    )


def support_bottlenecks(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize resolution time, unresolved tickets and satisfaction by agent, ticket type and priority."""
    tickets_df = Portfolio(spark, data_dir, rules).frozen_tickets
    return support.bottlenecks(tickets_df, ["agent", "ticket_type", "priority"])


def support_by_churn_flag(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare support metrics across churned, retained and never-activated companies."""
    portfolio = Portfolio(spark, data_dir, rules)
    return support.metrics_by_churn_flag(portfolio.frozen_tickets, portfolio.standings)


def activity_around_tickets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the company's spending in the windows before and after each ticket was created."""
    portfolio = Portfolio(spark, data_dir, rules)
    return support.spending_around_tickets(
        portfolio.source(TICKETS), portfolio.days, portfolio.as_of, rules
    )


def ticket_time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time in status for each status transition in the ticket change feed."""
    return support.time_in_status(Inputs(spark, data_dir).read(TICKET_UPDATES))
