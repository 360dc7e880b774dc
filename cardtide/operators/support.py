"""Support tickets: the reporting snapshot, service quality, and how tickets relate to spending.

A ticket is resolved if it has a resolved date. Its status often disagrees; see ``find_status_conflicts``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions.dates import day, explode_date_range
from cardtide.functions.numbers import as_count, as_volume, mean, ratio, total_count
from cardtide.functions.text import normalize_code
from cardtide.operators.relational import lookup, union_all, with_range_buckets
from cardtide.rules import Rules

_MICROS_PER_HOUR = 3_600_000_000


def _is_unresolved() -> Column:
    return F.col("resolved_date").isNull()


def snapshot(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Return the reporting snapshot of tickets, with ``resolution_time`` in days.

    Rows resolved after the cutoff are dropped, along with all other rows that share their ticket ID.
    """
    is_late = F.col("resolved_date") > day(cutoff)
    late_ids = (
        tickets.filter(is_late & F.col("ticket_id").isNotNull())
        .select("ticket_id")
        .distinct()
    )
    return lookup(
        tickets.filter(_is_unresolved() | ~is_late),
        late_ids,
        ["ticket_id"],
        "left_anti",
    ).select(
        "ticket_id",
        "company_id",
        "ticket_type",
        "priority",
        "status",
        "created_date",
        "resolved_date",
        F.datediff("resolved_date", "created_date").alias("resolution_time"),
        "agent",
        "satisfaction_score",
    )


def created_after(tickets: DataFrame, after: date) -> DataFrame:
    """Return the tickets created strictly after the given date."""
    return tickets.filter(F.col("created_date") > day(after))


def count_by_type(tickets: DataFrame) -> DataFrame:
    """Count rows per ticket type. The ``tickets`` column counts non-null types, so it is 0 for the null group."""
    counts = [F.count("ticket_type").alias("tickets"), F.count("*").alias("row_count")]
    return tickets.groupBy("ticket_type").agg(*counts)


def find_status_conflicts(tickets: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per ticket row and failed consistency check on its status and dates."""
    checks = {
        "finished_without_date": normalize_code("status").isin(*rules.finished_statuses)
        & _is_unresolved(),
        "unfinished_with_date": normalize_code("status").isin(
            *rules.unfinished_statuses
        )
        & ~_is_unresolved(),
        "resolved_before_created": F.col("resolved_date") < F.col("created_date"),
    }
    conflict = F.explode(
        F.array(*[F.when(check, name) for name, check in checks.items()])
    )
    checked = tickets.select(
        "ticket_id",
        "status",
        "created_date",
        "resolved_date",
        conflict.alias("conflict"),
    )
    return checked.filter(F.col("conflict").isNotNull())


def ticket_sums() -> list[Column]:
    """Return additive aggregates over snapshot rows, which ``ticket_means`` can roll up into means."""
    return [
        F.count("*").alias("tickets"),
        F.count_if(_is_unresolved()).alias("unresolved_tickets"),
        F.count("resolution_time").alias("timed_tickets"),
        F.sum("resolution_time").alias("resolution_days"),
        F.count("satisfaction_score").alias("rated_tickets"),
        F.sum("satisfaction_score").alias("satisfaction_points"),
    ]


def ticket_means() -> list[Column]:
    """Return aggregates over ``ticket_sums`` for mean resolution time and score, weighting tickets equally."""
    return [
        ratio(F.sum("resolution_days"), F.sum("timed_tickets")).alias(
            "avg_resolution_days"
        ),
        ratio(F.sum("satisfaction_points"), F.sum("rated_tickets")).alias(
            "avg_satisfaction"
        ),
    ]


def ticket_totals_by_company(ticket_snapshot: DataFrame) -> DataFrame:
    """Compute ``ticket_sums`` for each company in the snapshot."""
    return ticket_snapshot.groupBy("company_id").agg(*ticket_sums())


def metrics_by_churn_flag(
    ticket_snapshot: DataFrame, churn_status: DataFrame
) -> DataFrame:
    """Aggregate support metrics by churn flag, including companies without tickets."""
    return (
        churn_status.join(
            ticket_totals_by_company(ticket_snapshot), "company_id", "left"
        )
        .groupBy("churn_flag")
        .agg(
            F.count("*").alias("companies"),
            total_count("tickets").alias("tickets"),
            total_count("unresolved_tickets").alias("unresolved_tickets"),
            F.count_if(F.col("unresolved_tickets") > 0).alias(
                "companies_with_unresolved"
            ),
            *ticket_means(),
        )
    )


def bottlenecks(ticket_snapshot: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ticket counts, resolution-time quantiles and satisfaction for every value of each dimension."""
    measures = [
        "created_date",
        "resolved_date",
        "resolution_time",
        "satisfaction_score",
    ]
    # The exact percentile keeps one counter per distinct number of days, not one entry per ticket.
    quantiles = F.percentile("resolution_time", [0.5, 0.9])
    return (
        ticket_snapshot.unpivot(measures, list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(_is_unresolved()).alias("unresolved"),
            F.min(F.when(_is_unresolved(), F.col("created_date"))).alias(
                "oldest_unresolved_date"
            ),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
            mean("satisfaction_score").alias("avg_satisfaction"),
        )
    )


def daily_backlog(tickets: DataFrame, cutoff: date) -> DataFrame:
    """Count tickets opened, resolved and still open per priority and day, through the cutoff."""
    created = F.col("created_date")
    resolved = F.col("resolved_date")
    end = day(cutoff)
    valid_tickets = tickets.filter(
        (created <= end) & (_is_unresolved() | (resolved >= created))
    )
    events = valid_tickets.unpivot(
        "priority", ["created_date", "resolved_date"], "event", "day"
    )
    daily_counts = (
        events.filter(F.col("day") <= end)
        .groupBy("priority", "day")
        .agg(
            F.count_if(F.col("event") == "created_date").alias("opened"),
            F.count_if(F.col("event") == "resolved_date").alias("resolved"),
        )
    )
    priority_window = Window.partitionBy("priority").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("resolved")).over(priority_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(priority_window), 1), end
            ),
        }
    )
    is_event_day = F.col("backlog_date") == F.col("day")
    event_counts = [
        as_count(F.when(is_event_day, F.col(name))).alias(name)
        for name in ("opened", "resolved")
    ]
    all_days = intervals.withColumn(
        "backlog_date", explode_date_range(F.col("day"), F.col("until"))
    )
    return all_days.select("priority", "backlog_date", *event_counts, "backlog")


def spending_around_tickets(
    tickets: DataFrame, daily_totals: DataFrame, as_of: date | None, rules: Rules
) -> DataFrame:
    """Compute the company's spending in the windows before and after each ticket's creation date.

    Joining a large company's tickets to its transactions would be a many-to-many join. Instead, the ticket dates
    are unioned with the company's daily totals and both windows are computed as differences of running sums.
    """
    key = ["company_id", "created_date"]
    window_days = rules.ticket_window_days
    ticket_dates = tickets.select("ticket_id", *key).dropna().distinct()
    # For each ticket date, sample the running sums at the four boundaries of its two windows.
    bounds = {"before": (-window_days - 1, -1), "after": (0, window_days)}
    offsets = (
        ticket_dates.select(key)
        .distinct()
        .withColumn("edge", F.explode(F.lit([*bounds["before"], *bounds["after"]])))
    )
    timeline = union_all(
        [
            daily_totals,
            offsets.withColumn("transaction_date", F.date_add("created_date", "edge")),
        ]
    )
    window = Window.partitionBy("company_id").orderBy("transaction_date")
    running_sums = timeline.select(
        *key,
        "edge",
        F.sum("transactions").over(window).alias("txns"),
        F.sum("volume").over(window).alias("volume"),
    ).filter(F.col("edge").isNotNull())

    def sum_between(start: int, end: int, name: str) -> Column:
        return F.sum(
            F.when(F.col("edge") == end, F.col(name)).when(
                F.col("edge") == start, -F.col(name)
            )
        )

    window_totals = running_sums.groupBy(key).agg(
        *[
            cast_fn(sum_between(start, end, name)).alias(f"{name}_{period}")
            for period, (start, end) in bounds.items()
            for name, cast_fn in (("txns", as_count), ("volume", as_volume))
        ]
    )
    is_complete = F.coalesce(
        F.datediff(day(as_of), "created_date") >= window_days, F.lit(False)
    )
    return lookup(ticket_dates, window_totals, key).withColumn("complete", is_complete)


def status_intervals(updates: DataFrame) -> DataFrame:
    """Return each completed status interval: ticket_id, status, next_status, entered_at, left_at.

    The feed may be heavily skewed towards one ticket, so no window covers all of a ticket's updates. The feed is
    split into evenly sized range buckets, and runs of the same status are found within each bucket. Only the
    first and last run of a bucket, which may continue in an adjacent one, are then merged across buckets.
    """
    order_by = ["changed_at", "update_id"]
    changes = updates.select(
        "ticket_id", *order_by, normalize_code("status").alias("status")
    ).distinct()
    state = F.struct("status")

    bucket_window = Window.partitionBy("ticket_id", "slice").orderBy(*order_by)
    runs = (
        with_range_buckets(changes, ["ticket_id", *order_by])
        .withColumn("previous", F.lag(state).over(bucket_window))
        .filter(~state.eqNullSafe(F.col("previous")))
        .withColumn(
            "next", F.lead(F.struct("status", "changed_at")).over(bucket_window)
        )
    )

    is_interior_run = F.col("previous").isNotNull() & F.col("next").isNotNull()
    merge_window = Window.partitionBy(
        "ticket_id", F.when(is_interior_run, F.col("slice"))
    ).orderBy(*order_by)
    open_state = F.when(F.col("next").isNull(), state)
    is_interval_start = ~state.eqNullSafe(F.lag(open_state).over(merge_window))
    intervals = runs.withColumns(
        {
            "entered_at": F.when(is_interval_start, F.col("changed_at")),
            "end": F.coalesce(
                "next", F.lead(F.struct("status", "changed_at")).over(merge_window)
            ),
        }
    ).select(
        "ticket_id",
        "status",
        F.col("end.status").alias("next_status"),
        F.last("entered_at", ignorenulls=True).over(merge_window).alias("entered_at"),
        F.col("end.changed_at").alias("left_at"),
    )
    return intervals.filter(
        F.col("left_at").isNotNull() & ~F.col("status").eqNullSafe(F.col("next_status"))
    )


def time_in_status(updates: DataFrame) -> DataFrame:
    """Compute the interval count, distinct tickets, and mean and maximum duration per status transition."""
    duration_micros = (F.unix_micros("left_at") - F.unix_micros("entered_at")).cast(
        "decimal(20,0)"
    )
    return (
        status_intervals(updates)
        .groupBy("status", "next_status")
        .agg(
            F.count("*").alias("stays"),
            F.count_distinct("ticket_id").alias("tickets"),
            (mean(duration_micros) / _MICROS_PER_HOUR).alias("avg_hours"),
            ratio(F.max(duration_micros), F.lit(_MICROS_PER_HOUR)).alias("max_hours"),
        )
    )
