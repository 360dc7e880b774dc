"""Streaming jobs that track each company's lifecycle and churn risk.

Flags depend on the latest date across all companies, which per-key streaming state cannot access. Histories
are therefore stored in a table, and each batch is aggregated by company and day before being merged into it.
The table is hash-bucketed. A batch reads only its companies' buckets, unless it advances the as-of date.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardtide.functions import labels
from cardtide.functions.dates import day
from cardtide.functions.numbers import checksum, total_count, total_volume
from cardtide.functions.text import pack_columns
from cardtide.operators import activity, cleaning, features, risk
from cardtide.operators.relational import union_all
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.schemas import COMPANIES, TRANSACTIONS
from cardtide.sources.table import Table
from cardtide.sources.upserts import KeyedTable
from cardtide.sources.workspace import cached, stage
from cardtide.streaming.runtime import (
    BATCH_ID_COLUMN,
    LiveTable,
    deduplicate_by_digest,
    row_digest,
    start,
    with_batch_id,
)

_COMPANY_DAY_KEYS = ["company_id", "transaction_date"]
_NUM_BUCKETS = 64
_MAX_PENDING = 16
# Commit metadata key mapping each bucket to the last batch that added a transaction to it.
_LAST_BATCHES = "last_batches"


def _company_bucket() -> Column:
    return F.pmod(F.xxhash64("company_id"), F.lit(_NUM_BUCKETS)).cast("string")


class _CompanyHistoryStore:
    """Persisted history of every company with qualifying spend, including its early-stage daily totals.

    A late transaction can only make a company's first date earlier, so a day outside the early-stage window
    never re-enters it and can be dropped. This bounds the row size regardless of company size.
    """

    def __init__(self, transactions: DataFrame, path: str, rules: Rules) -> None:
        self.rules = rules
        self.events = self._events(transactions)
        self.table = Table(transactions.sparkSession, path, _company_bucket())
        self._stored = KeyedTable(
            self.table, ["company_id"], BATCH_ID_COLUMN, _MAX_PENDING, split_by_key=True
        )
        empty_daily_totals = self._days(
            self.table.spark.createDataFrame([], self.events.schema)
        )
        self.table.create(
            with_batch_id(self._summarize(empty_daily_totals, None), 0).schema
        )

    def read(self, buckets: set[str] | None = None) -> DataFrame:
        return (
            self._stored.read() if buckets is None else self._stored.read_parts(buckets)
        )

    def as_of(self) -> date | None:
        return self.table.date_note("as_of")

    def follow(
        self, every: str | None, after_batch: Callable[[], object] = lambda: None
    ) -> StreamingQuery:
        """Start the streaming query that updates the histories."""

        def process_batch(events: DataFrame, batch_id: int) -> None:
            self._absorb(events, batch_id)
            after_batch()

        return start(
            self.table.spark,
            self.events.writeStream.foreachBatch(process_batch),
            self.table.path,
            every,
        )

    def _events(self, transactions: DataFrame) -> DataFrame:
        """Deduplicate qualifying transactions. Other rows only advance the as-of date, so keep one per day."""
        dated_df = transactions.dropna(subset=["transaction_date"])
        amount = cleaning.parse_column(TRANSACTIONS, "amount")
        is_spend = (
            labels.is_qualifying(amount, self.rules) & F.col("company_id").isNotNull()
        )
        flagged_df = dated_df.withColumn("spends", is_spend)
        is_spend = F.col("spends")
        digest = F.when(is_spend, row_digest(TRANSACTIONS.columns)).otherwise(
            pack_columns(["transaction_date"])
        )
        spending_company_id = F.when(is_spend, F.col("company_id")).alias("company_id")
        return deduplicate_by_digest(
            flagged_df,
            digest,
            spending_company_id,
            "transaction_date",
            amount.alias("amount"),
        )

    def _days(self, events: DataFrame) -> DataFrame:
        return events.groupBy(_COMPANY_DAY_KEYS).agg(*activity.spending_aggregates())

    def _absorb(self, events: DataFrame, batch_id: int) -> None:
        with cached(self._days(events)) as batch_totals:
            # A replayed batch must still be fully consumed, or deduplication would not commit its state.
            bucket = F.when(F.col("company_id").isNotNull(), _company_bucket())
            max_date, buckets = batch_totals.agg(
                F.max("transaction_date"), F.collect_set(bucket)
            ).first()
            if max_date and batch_id > self.table.note(BATCH_ID_COLUMN, -1):
                as_of = max(max_date, self.as_of() or max_date)
                updated_histories = self._changes(
                    activity.drop_null_companies(batch_totals), set(buckets), as_of
                )
                last_batches = self.table.note(_LAST_BATCHES, {}) | dict.fromkeys(
                    buckets, batch_id
                )
                metadata = {
                    "as_of": as_of,
                    BATCH_ID_COLUMN: batch_id,
                    _LAST_BATCHES: last_batches,
                }
                self._stored.merge(
                    with_batch_id(updated_histories, batch_id), **metadata
                )

    def _changes(
        self, batch_totals: DataFrame, buckets: set[str], as_of: date
    ) -> DataFrame:
        """Return updated histories for companies with new spend or whose churn flag changes at ``as_of``."""
        batch_companies = batch_totals.select("company_id").distinct()
        if as_of == self.as_of():
            stale_histories = self.read(buckets).join(
                batch_companies, "company_id", "left_semi"
            )
        else:
            new_churn_flag = labels.churn_flag(
                F.datediff(day(as_of), "last_txn_date"), self.rules
            )
            flagged_df = self.read().join(
                batch_companies.withColumn("spent", F.lit(True)), "company_id", "left"
            )
            stale_histories = flagged_df.filter(
                F.col("spent") | (new_churn_flag != F.col("churn_flag"))
            )
        # Preserve last_txn_date through re-aggregation by including it as a day with zero totals.
        zero_totals = [F.lit(0).alias("transactions"), F.lit(0).alias("volume")]
        last_day = F.struct(
            F.col("last_txn_date").alias("transaction_date"), *zero_totals
        )
        stored_totals = stale_histories.select(
            "company_id", F.inline(F.concat("early_days", F.array(last_day)))
        )
        return self._summarize(union_all([stored_totals, batch_totals]), as_of)

    def _summarize(self, days: DataFrame, as_of: date | None) -> DataFrame:
        # Rows are already daily totals, so one shuffle by company is safe from skew and serves all later steps.
        daily_totals = (
            days.repartition("company_id")
            .groupBy(_COMPANY_DAY_KEYS)
            .agg(
                total_count("transactions").alias("transactions"),
                total_volume("volume").alias("volume"),
            )
        )
        early_day = F.when(
            F.col("age") <= self.rules.early_days,
            F.struct("transaction_date", "transactions", "volume"),
        )
        histories = features.aggregate_histories(
            daily_totals, self.rules, F.collect_list(early_day).alias("early_days")
        )
        return features.with_lifecycle_status(histories, as_of, self.rules).select(
            *histories.columns, "churn_flag"
        )


class _Watchlist:
    """Inputs to the risk alerts: the early-stage companies and one ``retained_totals`` row per bucket."""

    def __init__(
        self, history_store: _CompanyHistoryStore, raw_companies: DataFrame, path: str
    ) -> None:
        self._histories = history_store
        self._table = Table(raw_companies.sparkSession, path)
        company_dim = cleaning.build_dimension(raw_companies, COMPANIES).select(
            "company_id", "company_name"
        )
        self._companies = stage(
            company_dim.withColumn("bucket", _company_bucket()).sortWithinPartitions(
                "bucket"
            )
        )
        self._register_stamp = str(
            self._companies.agg(checksum("company_id")).first()[0]
        )

    def update(self) -> DataFrame:
        """Recompute buckets with new transactions, or all buckets if the as-of date or company IDs changed."""
        watchlist_metadata = self._table.version().notes
        history_metadata = self._histories.table.version().notes
        cache_key = [history_metadata.get("as_of"), self._register_stamp]
        last_batches = history_metadata.get(_LAST_BATCHES, {})
        if watchlist_metadata.get("basis") == cache_key:
            stale_buckets = {
                bucket
                for bucket, _ in last_batches.items()
                - watchlist_metadata[_LAST_BATCHES].items()
            }
            is_stale = F.col("bucket").isin(*stale_buckets)
            refreshed_entries = self._entries(
                self._histories.read(stale_buckets), self._companies.filter(is_stale)
            )
            entries = (
                self._table.read().filter(~is_stale).unionByName(refreshed_entries)
            )
        else:
            entries = self.from_scratch()
        return self._table.replace(
            entries, basis=cache_key, **{_LAST_BATCHES: last_batches}
        )

    def from_scratch(self) -> DataFrame:
        return self._entries(self._histories.read(), self._companies)

    def _entries(self, histories: DataFrame, companies: DataFrame) -> DataFrame:
        rules = self._histories.rules
        matched_histories = histories.drop("early_days").join(companies, "company_id")
        lifecycle_df = features.with_lifecycle_status(
            matched_histories, self._histories.as_of(), rules
        )
        early_stage_df = lifecycle_df.filter(F.col("is_early_stage") == 1)
        return union_all(
            [early_stage_df, risk.retained_totals(lifecycle_df, rules, "bucket")]
        )


def company_lifecycle(
    transactions: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Maintain each company's first and last transaction dates, early-stage totals and churn flag.

    A late-arriving transaction that predates the company's first shifts its early-stage window earlier.
    """
    history_store = _CompanyHistoryStore(
        transactions, f"{out_dir}/company_lifecycle", rules
    )
    output_columns = [
        "first_txn_date",
        "last_txn_date",
        rules.early_txns_column,
        rules.early_volume_column,
        "churn_flag",
    ]
    return LiveTable(
        history_store.follow(every),
        lambda: history_store.read().select("company_id", *output_columns),
    )


def risk_alerts(
    transactions: DataFrame,
    raw_companies: DataFrame,
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
) -> LiveTable:
    """Maintain a table of early-stage companies at high churn risk, without waiting for month-end close.

    Benchmarks and days of inactivity change with every batch, so the small alerts table is rebuilt each time from
    the early-stage companies and the retained companies' totals. This also clears alerts that no longer apply.
    """
    history_store = _CompanyHistoryStore(
        transactions, f"{out_dir}/risk_alert_histories", rules
    )
    watchlist = _Watchlist(
        history_store, raw_companies, f"{out_dir}/risk_alert_watchlist"
    )

    def build_alerts(entries: DataFrame) -> DataFrame:
        benchmark = risk.benchmark_from_totals(
            entries.filter(F.col("company_id").isNull()), rules
        )
        high_risk_df = risk.early_stage_risk(entries, rules, benchmark).filter(
            F.col("risk_label") == labels.HIGH_RISK
        )
        return high_risk_df.drop("company_name", "total_volume", "risk_label")

    alerts_table = Table(transactions.sparkSession, f"{out_dir}/risk_alerts")
    alerts_table.create(build_alerts(watchlist.from_scratch()).schema)
    return LiveTable(
        history_store.follow(
            every, lambda: alerts_table.replace(build_alerts(watchlist.update()))
        ),
        alerts_table.read,
    )
