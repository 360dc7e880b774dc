"""Streaming results must match batch results, regardless of arrival order or where the query is interrupted."""

import random
import re
from collections import Counter
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardtide.operators import features, relational
from cardtide.plans.portfolio import Portfolio
from cardtide.sources.schemas import EXPORT_LINES, TICKET_UPDATES, TICKETS, TRANSACTIONS
from cardtide.sources.table import Table
from cardtide.streaming import ingest, lifecycle
from cardtide.streaming.landing import LandingZone
from cardtide.streaming.runtime import append_batch, read_stream
from tests.compare import assert_same_rows, collect_by_key, rows
from tests.failures import stopping_at
from tests.made_up import (
    days_before_as_of,
    make_company,
    make_export_lines,
    generate_dirty_tables,
    make_transactions,
    ticket,
    update,
    write_table,
)

# Synthetic export lines: a valid line, its duplicate, an invalid date and a truncated line.
VALID_LINE = 'T1,K,A,2024-01-02, 5,,"Bar, ""Q""",,purchase,success'
LINES = [VALID_LINE, VALID_LINE, "T2,K,A,2024-02-30,,,,,,", "T3,K"]


@pytest.fixture
def landing(spark, data, tmp_path, out) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"), data(), out)


@pytest.fixture
def deliver(landing):
    """Return a function that writes rows to a new Parquet file in the landing zone."""
    file_numbers = count()
    return lambda table, records: write_table(
        Path(landing.folder, table.name, f"{next(file_numbers)}.parquet"),
        table,
        records,
    )


@pytest.fixture
def messy(data) -> dict[str, list[dict]]:
    tables = generate_dirty_tables(seed=3)
    data(**tables)
    return tables


@pytest.fixture
def batch(spark, landing, messy) -> Portfolio:
    return Portfolio(spark, landing.data_dir, open_month=True)


def split_into_thirds(records: list[dict]) -> list[list[dict]]:
    return [records[start::3] for start in range(3)]


def test_load_lines_is_idempotent_on_batch_replay(spark, landing, deliver, out):
    def run_ingest():
        return ingest.load_lines(
            read_stream(spark, f"{landing.folder}/export_lines", EXPORT_LINES), out
        ).result()

    deliver(
        EXPORT_LINES,
        make_export_lines("transactions_raw", "a", *LINES)
        + make_export_lines("cards_raw", "c", VALID_LINE),
    )
    with stopping_at("transactions_raw_rejected"):
        run_ingest()
    deliver(EXPORT_LINES, make_export_lines("transactions_raw", "b", VALID_LINE))
    assert (
        rows(run_ingest(), "amount", "currency", "merchant_name")
        == [(" 5", "", 'Bar, "Q"')] * 3
    )
    rejected_df = Table(spark, f"{out}/transactions_raw_rejected").read()
    assert rows(rejected_df, "file_name", "line_no", "reason") == [
        ("a", 4, "bad_type"),
        ("a", 5, "bad_shape"),
    ]


def test_csv_files_are_loaded_incrementally(spark, landing, out):
    csv_dir = Path(landing.folder, "csv")
    csv_dir.mkdir(parents=True)
    for file_number in (1, 2):
        (csv_dir / f"transactions_raw_{file_number}.csv").write_text(
            "\n".join(["header", *LINES])
        )
        assert landing.load_transactions().result().count() == 2 * file_number
    assert rows(Table(spark, f"{out}/transactions_raw_rejected").read(), "line_no") == [
        (4,),
        (4,),
        (5,),
        (5,),
    ]


def test_appended_batches_are_compacted_without_losing_or_duplicating_rows(spark, out):
    table = Table(spark, out)
    for batch_id in [0, 1, 2, 3, 3, 4, 4]:
        append_batch(table, spark.range(batch_id, batch_id + 1), batch_id, bundle=3)
    assert rows(table.read()) == [(i,) for i in range(5)]
    assert set(table.version().parts) == {"before-3", "batch-3", "batch-4"}


def test_duplicates_are_dropped_across_restarts(landing, deliver, messy, batch):
    for records in split_into_thirds(messy["transactions"]):
        deliver(TRANSACTIONS, records)
        result_df = landing.clean_transactions().result()
    assert rows(result_df) == rows(batch.cleaned(TRANSACTIONS))


def test_deduplication_distinguishes_null_and_blank_positions(landing, deliver):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("null", None),
    ]
    deliver(
        TRANSACTIONS,
        [
            {"currency": currency, "category": category}
            for currency, category in pairs * 2
        ],
    )
    assert_same_rows(
        rows(landing.clean_transactions().result(), "currency", "category"), pairs
    )


def test_ticket_upsert_keeps_highest_update_id_and_replaces_whole_rows(
    landing, data, deliver
):
    solved_ticket = ticket("K", resolved_date=days_before_as_of(0), status="solved")
    data(
        tickets=[
            solved_ticket,
            ticket("K"),
            ticket("L"),
            ticket("L", status="new"),
            ticket(None),
        ]
    )
    deliver(
        TICKET_UPDATES,
        [
            update(5, ticket("K", status="reopened")),
            update(1, ticket("M", status="new")),
        ],
    )
    with stopping_at("clean_tickets_current", version=2, after_commit=True):
        landing.upsert_tickets().result()
    deliver(
        TICKET_UPDATES,
        [
            update(4, solved_ticket),
            update(2, ticket("M", resolved_date=days_before_as_of(1))),
        ],
    )
    assert rows(
        landing.upsert_tickets().result(),
        "ticket_id",
        "status",
        "resolved_date",
        "update_id",
    ) == [
        (None, None, None, None),
        ("K", "reopened", None, 5),
        ("L", None, None, None),
        ("L", "new", None, None),
        ("M", None, days_before_as_of(1), 2),
    ]


def test_monthly_activity_matches_batch_totals(landing, deliver, messy, batch):
    first, second, third = split_into_thirds(messy["transactions"])
    deliver(TRANSACTIONS, first)
    landing.company_month_activity().result()
    deliver(TRANSACTIONS, second)
    with stopping_at("company_month_activity", version=3, after_commit=True):
        landing.company_month_activity().result()
    deliver(TRANSACTIONS, third + first)
    result_df = landing.company_month_activity().result()
    assert rows(result_df) == rows(
        batch.engagement.dropna(subset=["company_id"]), *result_df.columns
    )


@pytest.mark.parametrize(("table", "few_rows"), [("arrivals", 0), ("cards", 100)])
def test_monthly_activity_counts_exactly_once_without_state_store(
    landing, deliver, monkeypatch, table, few_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", few_rows)
    old_txn, recent_txn = make_transactions("A", 400, 3, card_id="K")
    (null_id_txn,) = make_transactions("A", 2, card_id=None, transaction_id=None)
    deliver(
        TRANSACTIONS,
        [
            old_txn,
            recent_txn,
            recent_txn,
            null_id_txn,
            *make_transactions("B", 3, card_id="K"),
        ],
    )
    landing.company_month_activity().result()
    deliver(
        TRANSACTIONS,
        [
            old_txn,
            null_id_txn,
            recent_txn | {"amount": "10.0"},
            *make_transactions("A", 401, card_id="L") * 2,
        ],
    )
    with stopping_at(f"company_month_activity_{table}", version=2, after_commit=True):
        landing.company_month_activity().result()
    deliver(TRANSACTIONS, make_transactions("A", 1, status="declined"))
    stream = landing.company_month_activity()
    columns = [
        "company_id",
        "last_txn_in_month",
        "transactions",
        "transaction_volume",
        "active_cards",
    ]
    expected = [
        ("A", days_before_as_of(400), 2, 20, 2),
        ("A", days_before_as_of(2), 3, 30, 1),
        ("B", days_before_as_of(3), 1, 10, 1),
    ]
    assert rows(stream.result(), *columns) == expected
    assert not stream.query.lastProgress.stateOperators


@pytest.mark.parametrize("after_commit", [False, True])
def test_lifecycle_matches_batch_features(landing, deliver, messy, batch, after_commit):
    first, second, third = split_into_thirds(messy["transactions"])
    deliver(TRANSACTIONS, first)
    landing.company_lifecycle().result()
    deliver(TRANSACTIONS, second)
    with stopping_at("company_lifecycle", version=3, after_commit=after_commit):
        landing.company_lifecycle().result()
    deliver(TRANSACTIONS, third + second)
    result_df = landing.company_lifecycle().result()
    expected_df = features.with_lifecycle_status(
        features.aggregate_histories(batch.days, batch.rules), batch.as_of, batch.rules
    )
    assert rows(result_df) == rows(expected_df, *result_df.columns)


def test_inactive_company_churns_and_late_data_shifts_activation_window(
    landing, deliver
):
    def process_batch(records):
        deliver(TRANSACTIONS, records)
        return rows(
            landing.company_lifecycle().result(),
            "first_txn_date",
            "activation_60d_txns",
            "churn_flag",
        )

    assert process_batch(make_transactions("A", 60, 41, 40)) == [
        (days_before_as_of(60), 3, "unchurned")
    ]
    assert process_batch(make_transactions(None, 9, status="declined")) == [
        (days_before_as_of(60), 3, "churned")
    ]
    assert process_batch(make_transactions("A", 101, 101)) == [
        (days_before_as_of(101), 4, "churned")
    ]


def test_only_affected_bucket_is_read_and_rewritten_when_as_of_date_is_unchanged(
    spark, landing, deliver, out, monkeypatch
):
    monkeypatch.setattr(lifecycle, "_MAX_PENDING", 1)
    deliver(
        TRANSACTIONS, [row for i in range(12) for row in make_transactions(f"C{i}", 1)]
    )
    landing.company_lifecycle().result()
    table = Table(spark, f"{out}/company_lifecycle")
    original_read = Table.read
    scanned_partitions = set()
    initial_partitions = table.version().parts

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        scanned_partitions.update(re.findall(r"part=(\d+)", " ".join(df.inputFiles())))
        return df

    deliver(TRANSACTIONS, make_transactions("C3", 5))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        stream = landing.company_lifecycle()
        stream.query.awaitTermination()
    rewritten_partitions = {
        partition
        for partition, _ in initial_partitions.items() - table.version().parts.items()
    }
    assert (
        len(initial_partitions) > 5
        and len(rewritten_partitions) == 1
        and scanned_partitions == rewritten_partitions
    )
    assert collect_by_key(stream.read(), "company_id", "activation_60d_txns") == {
        f"C{n}": 1 + (n == 3) for n in range(12)
    }


def test_risk_alerts_match_batch_labels(landing, deliver, messy, batch):
    first, *rest = split_into_thirds(messy["transactions"])
    deliver(TRANSACTIONS, first)
    landing.risk_alerts().result()
    deliver(TRANSACTIONS, sum(rest, []))
    with stopping_at("risk_alerts", version=3):
        landing.risk_alerts().result()
    result_df = landing.risk_alerts().result()
    expected = rows(
        batch.risks.filter(F.col("risk_label") == "High Risk"), *result_df.columns
    )
    assert expected and rows(result_df) == expected


def test_alerts_are_cleared_on_recovery_and_after_early_stage(landing, data, deliver):
    data(companies=[make_company("recovers"), make_company("ages")])
    deliver(
        TRANSACTIONS,
        make_transactions("recovers", 20)
        + make_transactions("ages", 60)
        + make_transactions("unregistered", 20, 0),
    )
    alerts_df = landing.risk_alerts().result()
    assert collect_by_key(alerts_df, "company_id", "days_since_last_txn") == {
        "recovers": 20,
        "ages": 60,
    }
    deliver(TRANSACTIONS, make_transactions("recovers", -1))
    assert landing.risk_alerts().result().isEmpty()


def test_late_data_for_retained_company_updates_benchmark_in_other_buckets(
    landing, data, deliver
):
    data(
        companies=[
            make_company(company_id)
            for company_id in ("veteran", "regular", "newcomer")
        ]
    )
    deliver(
        TRANSACTIONS,
        make_transactions("veteran", 200, 0)
        + make_transactions("regular", 200, 1)
        + make_transactions("newcomer", 1),
    )
    assert landing.risk_alerts().result().isEmpty()
    deliver(TRANSACTIONS, make_transactions("veteran", 199, 198, 197, 196))
    assert collect_by_key(
        landing.risk_alerts().result(), "company_id", "benchmark"
    ) == {"newcomer": 3}
    deliver(TRANSACTIONS, make_transactions("newcomer", 3, status="declined"))
    assert collect_by_key(
        landing.risk_alerts().result(), "company_id", "benchmark"
    ) == {"newcomer": 3}
    deliver(TRANSACTIONS, make_transactions("newcomer", 2))
    assert landing.risk_alerts().result().isEmpty()


def test_tickets_join_declines_regardless_of_arrival_order(landing, deliver):
    rng = random.Random(4)
    company_ids = ["A", "A", "B", "", None]
    tickets = [
        ticket(f"K{i}", rng.choice(company_ids), days_before_as_of(rng.randrange(40)))
        for i in range(90)
    ]
    declines = [
        make_transactions(
            rng.choice(company_ids), rng.randrange(40), status="Declined "
        )[0]
        for _ in range(45)
    ]
    for new_tickets, new_declines in zip(
        split_into_thirds(tickets), split_into_thirds(declines)
    ):
        deliver(
            TICKETS, new_tickets + tickets[:9] + [ticket("undated", created_date=None)]
        )
        deliver(
            TRANSACTIONS,
            new_declines + declines[:9] + make_transactions("A", *range(40)),
        )
        result_df = landing.tickets_after_declines().result()

    expected = []
    for (company_id, created_date), ticket_count in Counter(
        (row["company_id"], row["created_date"]) for row in tickets
    ).items():
        decline_dates = [
            row["transaction_date"]
            for row in declines
            if row["company_id"] == company_id
        ]
        recent_dates = [
            decline_date
            for decline_date in decline_dates
            if created_date - timedelta(days=3) <= decline_date <= created_date
        ]
        if recent_dates and company_id is not None:
            expected.append(
                (
                    company_id,
                    created_date,
                    ticket_count,
                    len(recent_dates),
                    max(recent_dates),
                )
            )
    assert_same_rows(result_df.collect(), expected)


def test_output_is_readable_while_query_is_running(spark, landing, deliver, out):
    deliver(TRANSACTIONS, make_transactions("A", 1))
    stream = LandingZone(
        spark, landing.folder, landing.data_dir, out, every="1 second"
    ).company_month_activity()
    try:
        for expected in (1, 2):
            stream.query.processAllAvailable()
            assert rows(stream.read(), "transactions") == [(expected,)]
            deliver(TRANSACTIONS, make_transactions("A", 2) if expected == 1 else [])
    finally:
        stream.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
