"""Test data factories. All names, IDs, amounts and malformed text are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardtide.sources import schemas

AS_OF = date(2024, 6, 30)
FEED_START = datetime(2024, 7, 18, tzinfo=UTC)

TABLES = {
    "companies": schemas.COMPANIES,
    "cards": schemas.CARDS,
    "transactions": schemas.TRANSACTIONS,
    "tickets": schemas.TICKETS,
    "transaction_updates": schemas.TRANSACTION_UPDATES,
    "ticket_updates": schemas.TICKET_UPDATES,
    "export_lines": schemas.EXPORT_LINES,
}

_id_counter = count(1)


def days_before_as_of(days: int) -> date:
    return AS_OF - timedelta(days=days)


def make_company(company_id, **overrides) -> dict:
    return {"company_id": company_id, "company_name": f"Firm {company_id}", **overrides}


def make_card(card_id, company_id, **overrides) -> dict:
    return {"card_id": card_id, "company_id": company_id, **overrides}


def make_transaction(company_id, transaction_date, amount="10.00", **overrides) -> dict:
    """Build a qualifying transaction with a unique ID."""
    return {
        "transaction_id": f"T{next(_id_counter)}",
        "card_id": f"{company_id}-card",
        "company_id": company_id,
        "transaction_date": transaction_date,
        "amount": amount,
        "transaction_type": "purchase",
        "status": "success",
        **overrides,
    }


def make_transactions(company_id, *days_ago: int, **overrides) -> list[dict]:
    return [
        make_transaction(company_id, days_before_as_of(days), **overrides)
        for days in days_ago
    ]


def make_month_close_transactions() -> list[dict]:
    """Build two declined transactions that make AS_OF the reporting date and leave the following month open."""
    return make_transactions(None, 0, -5, status="declined")


def ticket(
    ticket_id, company_id="A", created_date=AS_OF, resolved_date="", **overrides
) -> dict:
    dates = {
        "created_date": created_date,
        "resolved_date": resolved_date and str(resolved_date),
    }
    return {"ticket_id": ticket_id, "company_id": company_id, **dates, **overrides}


def update(update_id: int, row: dict, hours: float = 0, **overrides) -> dict:
    """Build a record for the transaction or ticket change feed."""
    timestamp = FEED_START + timedelta(hours=hours)
    return {
        **row,
        "update_id": update_id,
        "received_at": timestamp,
        "changed_at": timestamp,
        **overrides,
    }


def make_export_lines(target: str, file_name: str, *lines: str) -> list[dict]:
    """Build the export rows for one file: a header followed by the given lines."""
    return [
        {
            "line_id": next(_id_counter),
            "target": target,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def write_table(path: Path, table: schemas.Input, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given TABLES as Parquet. Omitted tables are left unchanged if they exist, otherwise written empty."""
    for name, table in TABLES.items():
        path = data_dir / f"{table.name}.parquet"
        if name in tables or not path.exists():
            write_table(path, table, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


class _DirtyDataGenerator:
    """Generates small random tables with frequent data quality issues of every kind."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.company_ids = [f"C{i}" for i in range(60)] + [
            "",
            "c1",
            "C1 ",
            "Ç2",
            "😀",
            "￮",
        ]

    def mostly(self, default, *edge_cases, odds: float = 0.12):
        return (
            self.random.choice([None, *edge_cases])
            if self.random.random() < odds
            else default
        )

    def one_of(self, *values):
        return self.random.choice(values)

    def company_id(self):
        return self.mostly(
            self.one_of("C0", *self.random.sample(self.company_ids, 2)),
            "ghost",
            odds=0.05,
        )

    def date_text(self, default: date):
        return self.mostly(
            str(default),
            "",
            "",
            "",
            " ",
            "tbd",
            "2024-02-30",
            "2024-2-3",
            f" {default}",
            odds=0.3,
        )

    def with_repeats(self, rows: list[dict], column: str, values: list) -> list[dict]:
        duplicates = self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 25
        variants = [
            {**row, column: self.one_of(*values)}
            for row in self.random.sample(rows, len(rows) // 12)
        ]
        all_rows = rows + duplicates + variants
        return self.random.sample(all_rows, len(all_rows))

    def companies(self) -> list[dict]:
        rows = [
            make_company(
                company_id,
                company_name=self.mostly(
                    f"Firm {company_id}x",
                    "",
                    " é-Straße 1 ",
                    "É STRASSE1",
                    "--",
                    odds=0.2,
                ),
                industry=self.mostly(self.one_of("Energy", "Retail"), ""),
                company_size=self.mostly(self.one_of("Small", "Large")),
                kyb_approval_date=self.mostly(
                    days_before_as_of(self.random.randrange(330))
                ),
                account_manager=self.mostly(self.one_of("m1", "m2"), ""),
                plan=self.mostly(self.one_of("Starter", "Plus")),
            )
            for company_id in [*self.company_ids, None, None]
        ]
        name_variants = [
            {**row, "company_name": f" {row['company_name']}".lower()}
            for row in rows[::9]
        ]
        return self.with_repeats(rows + name_variants, "plan", ["Scale", None])

    def cards(self) -> list[dict]:
        rows = [
            make_card(
                self.mostly(f"{company_id}-{i}", odds=0.02),
                self.mostly(company_id, "ghost", odds=0.05),
                issued_date=self.mostly(days_before_as_of(400)),
                activation_date=self.date_text(
                    days_before_as_of(self.random.randrange(100, 400))
                ),
                card_limit=self.mostly(Decimal(self.one_of(0, 100, 500))),
            )
            for company_id in self.company_ids[:-3]
            for i in range(4)
        ]
        return self.with_repeats(rows, "company_id", self.company_ids)

    def transaction(self, company_id, transaction_date: date) -> dict:
        amount = f"{self.random.lognormvariate(4, 1):.2f}"
        return make_transaction(
            company_id,
            self.mostly(transaction_date, odds=0.02),
            self.mostly(
                amount,
                "",
                " ",
                "n/a",
                "1,249.50",
                "0.004",
                "0.005",
                "-5",
                " 7.5 ",
                "1e2",
                "9" * 14,
            ),
            transaction_id=self.mostly(f"T{next(_id_counter)}", "", odds=0.03),
            card_id=self.mostly(
                f"{company_id}-{self.random.randrange(3)}", "C1-1", "lost", odds=0.05
            ),
            currency=self.mostly("USD", "EUR"),
            merchant_name=self.mostly(
                self.one_of("Café", 'The "Q", Ltd', "Лавка"), "", " "
            ),
            category=self.mostly(self.one_of("fuel", "meals"), ""),
            transaction_type=self.mostly(
                "purchase", "cash_withdrawal", " PURCHASE", "refund", odds=0.2
            ),
            status=self.mostly(
                "success", "Success ", "declined", "Declined", "pending", odds=0.3
            ),
        )

    def transactions(self) -> list[dict]:
        activity = [("C0", self.random.randrange(-12, 330)) for _ in range(600)]
        for company_id in [*self.company_ids[5:], "ghost", None]:
            first = self.one_of(
                self.random.randrange(-5, 330),
                self.random.randrange(150),
                14,
                30,
                60,
                61,
            )
            last = min(
                first, self.one_of(-10, -10, 7, 15, 30, 31, first - 20, first // 2)
            )
            between = [
                self.random.randint(last, first)
                for _ in range(self.random.randrange(40))
            ]
            activity += [(company_id, days) for days in [first, last, *between]]
        # Exclude December transactions to leave a gap in the monthly time series.
        rows = [
            self.transaction(company_id, days_before_as_of(days))
            for company_id, days in activity
            if days_before_as_of(days).month != 12
        ]
        return self.with_repeats(
            rows + make_month_close_transactions(), "amount", ["1.0", "1.00"]
        )

    def ticket(self, ticket_id) -> dict:
        created_date = days_before_as_of(self.random.randrange(-12, 200))
        return ticket(
            ticket_id,
            self.company_id(),
            self.mostly(created_date, odds=0.04),
            self.date_text(
                created_date + timedelta(days=self.random.randrange(-2, 25))
            ),
            ticket_type=self.mostly(self.one_of("Lost card", "Invoice"), ""),
            priority=self.mostly(self.one_of("P1", "P2")),
            status=self.mostly(
                self.one_of("new", "working", "solved"),
                " Solved",
                "archived",
                "odd",
                odds=0.3,
            ),
            agent=self.mostly(self.one_of("desk-1", "desk-2")),
            satisfaction_score=self.mostly(
                self.one_of("4", "4.0", "1"), "", "4.25", "4,5", "100", odds=0.3
            ),
        )

    def tickets(self) -> list[dict]:
        rows = [self.ticket(self.mostly(f"K{i}", "", odds=0.05)) for i in range(300)]
        return self.with_repeats(
            rows, "resolved_date", ["2024-07-09", "2024-06-30", ""]
        )

    def feed(self, records: list[dict]) -> list[dict]:
        rows = [
            update(i, row, hours=self.random.randrange(0, 400, 4))
            for i, row in enumerate(records)
        ]
        return rows + self.random.sample(rows, len(rows) // 10)

    def transaction_updates(self, transactions: list[dict]) -> list[dict]:
        inserts = [
            self.transaction(
                self.company_id(), days_before_as_of(self.random.randrange(-36, 20))
            )
            for _ in range(150)
        ]
        changes = [
            {"status": "reversed"},
            {"amount": "3"},
            {"company_id": "C2"},
            {"transaction_date": days_before_as_of(200)},
        ]
        rows_to_update = self.random.sample(transactions + inserts, 150)
        updates = [
            {**row, **self.one_of(*changes)}
            for row in self.random.choices(rows_to_update, k=250)
        ]
        return self.feed(
            [row for row in inserts + updates if row["transaction_id"] is not None]
        )

    def ticket_updates(self) -> list[dict]:
        return self.feed(
            [
                self.ticket(f"K{self.one_of(0, self.random.randrange(250, 330))}")
                for _ in range(500)
            ]
        )

    def export_line(self, table: schemas.Input, row: dict) -> str:
        values = [
            "" if row.get(name) is None else str(row[name]) for name in table.columns
        ]
        values[self.random.randrange(len(values))] += (
            self.mostly("", "x", "\\", odds=0.4) or ""
        )
        quoted = ['"' + value.replace('"', '""') + '"' for value in values]
        fields = [
            q if set(v) & set(',"') or self.random.random() < 0.1 else v
            for v, q in zip(values, quoted)
        ]
        line = ",".join(fields)
        return (
            self.mostly(
                line,
                line + ",",
                line[:-9],
                f'"{line}',
                line.replace(",", '",', 1),
                odds=0.2,
            )
            or ""
        )

    def export_lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        lines = make_export_lines("other_raw", "other.csv", "a,b")
        for name, rows in tables.items():
            for part in (0, 1):
                csv_lines = [
                    self.export_line(TABLES[name], row) for row in rows[part:80:2]
                ]
                lines += make_export_lines(
                    TABLES[name].name, f"part-{part}.csv", *csv_lines
                )
        return lines


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all TABLES with nulls, duplicates, conflicting and orphaned IDs, malformed text and one hot key each."""
    generator = _DirtyDataGenerator(seed)
    raw_tables = {
        name: getattr(generator, name)()
        for name in ("companies", "cards", "transactions", "tickets")
    }
    return raw_tables | {
        "transaction_updates": generator.transaction_updates(
            raw_tables["transactions"]
        ),
        "ticket_updates": generator.ticket_updates(),
        "export_lines": generator.export_lines(raw_tables),
    }
