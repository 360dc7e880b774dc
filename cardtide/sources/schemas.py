"""Schema definitions for all input tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()


@dataclass(frozen=True, eq=False)
class Input:
    """The name and schema of an input table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_columns(self) -> list[str]:
        return [column.name for column in self.schema if column.dataType == TEXT]


@dataclass(frozen=True, eq=False)
class Entity(Input):
    """One of the four raw business tables. The first column is the primary key, which is not enforced."""

    clean_name: str
    # Target types for string columns cast during cleaning. A TEXT target only converts '' to null.
    conversions: dict[str, DataType] = field(default_factory=dict)
    # Columns where case and leading or trailing spaces are insignificant.
    name_columns: tuple[str, ...] = ()
    # Referenced tables. Each foreign key has the same name as the parent's primary key.
    parents: tuple[Entity, ...] = ()
    # Date column used to partition the stored table by month.
    dated_by: str | None = None
    # Whether the table is large enough that rescanning it is cheaper than shuffling it.
    bulky: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def foreign_keys(self) -> list[str]:
        return [parent.key for parent in self.parents]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _change_feed(name: str, timestamp_column: str, entity: Entity) -> Input:
    metadata_fields = [
        StructField("update_id", LongType()),
        StructField(timestamp_column, TimestampType()),
    ]
    return Input(name, StructType([*metadata_fields, *entity.schema]))


COMPANIES = Entity(
    name="companies_raw",
    clean_name="clean_companies",
    schema=_build_schema(
        company_id=TEXT,
        company_name=TEXT,
        industry=TEXT,
        company_size=TEXT,
        kyb_approval_date=DATE,
        account_manager=TEXT,
        plan=TEXT,
    ),
    name_columns=("company_name",),
)

CARDS = Entity(
    name="cards_raw",
    clean_name="clean_cards",
    schema=_build_schema(
        card_id=TEXT,
        company_id=TEXT,
        cardholder_name=TEXT,
        card_type=TEXT,
        issued_date=DATE,
        activation_date=TEXT,
        status=TEXT,
        card_limit=DecimalType(10, 0),
    ),
    conversions={"activation_date": DATE},
    parents=(COMPANIES,),
)

TRANSACTIONS = Entity(
    name="transactions_raw",
    clean_name="clean_transactions",
    schema=_build_schema(
        transaction_id=TEXT,
        card_id=TEXT,
        company_id=TEXT,
        transaction_date=DATE,
        amount=TEXT,
        currency=TEXT,
        merchant_name=TEXT,
        category=TEXT,
        transaction_type=TEXT,
        status=TEXT,
    ),
    conversions={"amount": DecimalType(15, 2), "merchant_name": TEXT},
    parents=(COMPANIES, CARDS),
    dated_by="transaction_date",
    bulky=True,
)

TICKETS = Entity(
    name="support_tickets_raw",
    clean_name="clean_tickets",
    schema=_build_schema(
        ticket_id=TEXT,
        company_id=TEXT,
        ticket_type=TEXT,
        priority=TEXT,
        status=TEXT,
        created_date=DATE,
        resolved_date=TEXT,
        agent=TEXT,
        satisfaction_score=TEXT,
    ),
    conversions={"resolved_date": DATE, "satisfaction_score": DecimalType(3, 1)},
    parents=(COMPANIES,),
)

# In dependency order: parents come before the tables that reference them.
ENTITIES = (COMPANIES, CARDS, TRANSACTIONS, TICKETS)

# Each change feed row is the full updated record for its key; a higher update_id is more recent.
TRANSACTION_UPDATES = _change_feed("transaction_updates", "received_at", TRANSACTIONS)
TICKET_UPDATES = _change_feed("ticket_updates", "changed_at", TICKETS)

# CSV files awaiting ingestion, one row per line; ``target`` is the destination raw table.
EXPORT_LINES = Input(
    "export_lines",
    _build_schema(
        line_id=LongType(),
        target=TEXT,
        file_name=TEXT,
        line_no=IntegerType(),
        line=TEXT,
    ),
)
