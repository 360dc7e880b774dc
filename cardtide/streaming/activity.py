"""Incremental streaming aggregations. Each micro-batch recomputes only the totals it affects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import month_start
from cardtide.functions.numbers import total_count, total_volume
from cardtide.functions.text import normalize_code
from cardtide.operators import cleaning
from cardtide.operators.activity import (
    qualifying_raw,
    spending_aggregates,
    drop_null_companies,
)
from cardtide.operators.relational import is_broadcastable, union_all
from cardtide.operators.sieve import split_by_bloom_filter
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import bounded_tasks
from cardtide.sources.schemas import COMPANIES, TICKETS, TRANSACTIONS
from cardtide.sources.table import Table, partition_by_month
from cardtide.sources.upserts import KeyedTable
from cardtide.sources.workspace import materialize
from cardtide.streaming.runtime import (
    BATCH_ID_COLUMN,
    LiveTable,
    append_batch,
    deduplicate_by_digest,
    row_digest,
    start,
    upsert_changes,
    with_batch_id,
)

_COMPANY_MONTH_KEYS = ["company_id", "period_date"]


def company_month_activity(
    transactions: DataFrame,
    raw_companies: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Maintain each company's monthly transaction count, volume and active cards, including the current month.

    Duplicates can arrive arbitrarily late, so all qualifying transactions must be retained. They are stored next to
    the output, along with totals per card and month, and each batch is compared against them in bulk; the streaming
    state store would need two lookups per row. A replayed batch overwrites its earlier output.
    """
    spark = transactions.sparkSession
    path = f"{out_dir}/company_month_activity"
    ingested_table = Table(spark, f"{path}_arrivals")
    card_month_table = Table(spark, f"{path}_cards")
    company_month_table = KeyedTable(
        Table(spark, path, partition_by_month("period_date")),
        _COMPANY_MONTH_KEYS,
        BATCH_ID_COLUMN,
    )
    qualifying_df = drop_null_companies(qualifying_raw(transactions, rules)).select(
        TRANSACTIONS.columns
    )
    company_names = materialize(
        cleaning.build_dimension(raw_companies, COMPANIES).select(
            "company_id", "company_name"
        )
    )

    def with_company_name(df: DataFrame) -> DataFrame:
        return df.join(company_names, "company_id", "left").select(
            *_COMPANY_MONTH_KEYS, "company_name", *df.columns[2:]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_current_batch = F.col(BATCH_ID_COLUMN) == batch_id
        append_batch(ingested_table, with_batch_id(batch_df, batch_id), batch_id)
        dedup_candidates = _read_dedup_candidates(
            ingested_table.read(), batch_id, "transaction_date", [TRANSACTIONS.key]
        )
        with bounded_tasks(dedup_candidates):
            new_transactions = cleaning.convert_types(
                _deduplicate_by_first_batch(dedup_candidates).filter(is_current_batch),
                TRANSACTIONS,
            )
            append_batch(
                card_month_table,
                with_batch_id(_aggregate_card_months(new_transactions), batch_id),
                batch_id,
            )
        card_months = _read_dedup_candidates(
            card_month_table.read(), batch_id, "period_date", _COMPANY_MONTH_KEYS
        )
        with bounded_tasks(card_months):
            company_month_table.merge(
                with_company_name(
                    _aggregate_company_months(card_months).filter(is_current_batch)
                )
            )

    schema_template_df = with_batch_id(
        _aggregate_card_months(cleaning.convert_types(qualifying_df, TRANSACTIONS)), 0
    )
    company_month_table.table.create(
        with_company_name(_aggregate_company_months(schema_template_df)).schema
    )
    query = start(
        spark,
        qualifying_df.writeStream.foreachBatch(process_batch),
        company_month_table.table.path,
        every,
    )
    return LiveTable(query, lambda: company_month_table.read().drop(BATCH_ID_COLUMN))


def _read_dedup_candidates(
    stored_df: DataFrame, batch_id: int, date_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return a batch's rows and all rows matching them on date and keys, plus false positives from those dates."""
    batch_df = stored_df.filter(F.col(BATCH_ID_COLUMN) == batch_id)
    # Collects at most one value per calendar day.
    date_exprs = [
        f"date_from_unix_date({row[0]})"
        for row in batch_df.select(F.unix_date(date_column)).distinct().collect()
    ]
    date_filtered_df = stored_df.filter(
        f"{date_column} IN ({', '.join(date_exprs) or 'NULL'})"
    )
    return (
        split_by_bloom_filter(date_filtered_df, batch_df.select(*keys)).listed
        if is_broadcastable(batch_df)
        else date_filtered_df
    )


def _deduplicate_by_first_batch(ingested_df: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the earliest batch ID for each."""

    def keep_first_batch(df: DataFrame) -> DataFrame:
        return df.groupBy(TRANSACTIONS.columns).agg(
            F.min(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
        )

    return cleaning.group_within_keys(
        ingested_df, TRANSACTIONS, keep_first_batch, lambda df: df
    )


def _aggregate_card_months(transactions: DataFrame) -> DataFrame:
    by_card_month = transactions.groupBy(
        "company_id", month_start("transaction_date").alias("period_date"), "card_id"
    )
    return by_card_month.agg(
        *spending_aggregates(), F.max("transaction_date").alias("last_txn_date")
    )


def _aggregate_company_months(card_months: DataFrame) -> DataFrame:
    """Aggregate all batches by company and month, keeping the latest contributing batch ID."""
    return card_months.groupBy(_COMPANY_MONTH_KEYS).agg(
        total_count("transactions").alias("transactions"),
        total_volume("volume").alias("transaction_volume"),
        F.count_distinct("card_id").alias("active_cards"),
        F.max("last_txn_date").alias("last_txn_in_month"),
        F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
    )


def tickets_after_declines(
    tickets: DataFrame,
    transactions: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of the days on which a company raised tickets shortly after declined payments.

    A stream-stream join would pair a large company's tickets with all of its declines. Instead, each decline is
    exploded to the few ticket dates whose lookback window includes it, and one aggregation counts both.
    """
    keys = ["company_id", "created_date"]
    unique_tickets = deduplicate_by_digest(
        tickets.dropna(subset=keys), row_digest(TICKETS.columns), *keys
    )
    declines = transactions.filter(normalize_code("status") == rules.declined_status)
    valid_declines = declines.dropna(subset=["company_id", "transaction_date"])
    unique_declines = deduplicate_by_digest(
        valid_declines,
        row_digest(TRANSACTIONS.columns),
        "company_id",
        "transaction_date",
    )
    window_dates = [
        F.date_add("transaction_date", offset)
        for offset in range(rules.decline_lookback_days + 1)
    ]
    daily_counts = (
        union_all(
            [
                unique_tickets,
                unique_declines.withColumn(
                    "created_date", F.explode(F.array(*window_dates))
                ),
            ]
        )
        .groupBy(keys)
        .agg(
            F.count_if(F.col("transaction_date").isNull()).alias("tickets"),
            F.count("transaction_date").alias("declines"),
            F.max("transaction_date").alias("last_decline_date"),
        )
    )
    alerts = daily_counts.filter((F.col("tickets") > 0) & (F.col("declines") > 0))
    table = Table(
        tickets.sparkSession,
        f"{out_dir}/tickets_after_declines",
        partition_by_month("created_date"),
    )
    return upsert_changes(alerts, table, keys, every)
