"""Run the streaming jobs on a landing directory. For other sources, pass streams to the jobs directly."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import (
    COMPANIES,
    TICKET_UPDATES,
    TICKETS,
    TRANSACTIONS,
    Input,
)
from cardtide.streaming import activity, ingest, lifecycle
from cardtide.streaming.runtime import LiveTable, read_stream


@dataclass(frozen=True)
class LandingZone:
    """A landing directory (``folder``) with a subdirectory per table for Parquet files, and ``csv`` for CSV files.

    Static tables are read from ``data_dir``.
    """

    spark: SparkSession
    folder: str
    data_dir: str
    out_dir: str
    rules: Rules = DEFAULT_RULES
    every: str | None = None

    def load_transactions(self) -> LiveTable:
        return ingest.load_csv_files(
            self.spark, f"{self.folder}/csv", self.out_dir, every=self.every
        )

    def clean_transactions(self) -> LiveTable:
        return ingest.clean_rows(
            self._arriving(TRANSACTIONS), self.out_dir, every=self.every
        )

    def upsert_tickets(self) -> LiveTable:
        updates = self._arriving(TICKET_UPDATES)
        return ingest.apply_updates(
            self._static(TICKETS), updates, self.out_dir, TICKETS, self.every
        )

    def company_month_activity(self) -> LiveTable:
        return self._start(
            activity.company_month_activity,
            self._arriving(TRANSACTIONS),
            self._static(COMPANIES),
        )

    def tickets_after_declines(self) -> LiveTable:
        return self._start(
            activity.tickets_after_declines,
            self._arriving(TICKETS),
            self._arriving(TRANSACTIONS),
        )

    def company_lifecycle(self) -> LiveTable:
        return self._start(lifecycle.company_lifecycle, self._arriving(TRANSACTIONS))

    def risk_alerts(self) -> LiveTable:
        return self._start(
            lifecycle.risk_alerts, self._arriving(TRANSACTIONS), self._static(COMPANIES)
        )

    def _arriving(self, table: Input) -> DataFrame:
        return read_stream(self.spark, f"{self.folder}/{table.name}", table)

    def _static(self, table: Input) -> DataFrame:
        return Inputs(self.spark, self.data_dir).read(table)

    def _start(self, job: Callable[..., LiveTable], *inputs: DataFrame) -> LiveTable:
        return job(*inputs, self.out_dir, self.rules, self.every)


STREAMS: dict[str, Callable[[LandingZone], LiveTable]] = {
    "load_transactions": LandingZone.load_transactions,
    "clean_transactions": LandingZone.clean_transactions,
    "upsert_tickets": LandingZone.upsert_tickets,
    "company_month_activity": LandingZone.company_month_activity,
    "tickets_after_declines": LandingZone.tickets_after_declines,
    "company_lifecycle": LandingZone.company_lifecycle,
    "risk_alerts": LandingZone.risk_alerts,
}
