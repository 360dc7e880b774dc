"""Base DataFrames shared by most jobs, built lazily from the raw tables or the stored clean tables."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardtide.operators import activity, cleaning, engagement, features, risk, support
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.sources.inputs import Inputs
from cardtide.sources.schemas import COMPANIES, TICKETS, TRANSACTIONS, Entity
from cardtide.sources.workspace import materialize, stage


class Portfolio:
    """The customer portfolio, derived from the raw tables in a data directory.

    If the directory is the output of a full refresh, its clean tables are read directly and cleaning is skipped.
    By default the reporting period ends with the last closed month, matching the reports. With ``open_month`` it
    ends at the latest transaction, and with ``until`` it ends on that date.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: Rules = DEFAULT_RULES,
        open_month: bool = False,
        until: date | None = None,
    ) -> None:
        self.inputs = Inputs(spark, data_dir)
        self.rules = rules
        self._to_newest = open_month and not until
        self._until = until
        self._is_clean = self.inputs.is_refresh_output()

    def source(self, entity: Entity) -> DataFrame:
        """Read the table as stored, raw or clean, for queries whose result does not depend on cleaning."""
        return (
            self.inputs.stored(entity.clean_name).read()
            if self._is_clean
            else self.inputs.read(entity)
        )

    def _clean(
        self,
        df: DataFrame,
        entity: Entity,
        columns: Sequence[str] | None = None,
        one_pass: bool = False,
    ) -> DataFrame:
        return (
            df.select(*columns or df.columns)
            if self._is_clean
            else cleaning.clean(df, entity, columns, one_pass)
        )

    def cleaned(
        self,
        entity: Entity,
        columns: Sequence[str] | None = None,
        one_pass: bool = False,
    ) -> DataFrame:
        return self._clean(self.source(entity), entity, columns, one_pass)

    @cached_property
    def as_of(self) -> date | None:
        """The reporting date: ``until`` if set, otherwise the period's latest transaction date, regardless of status."""
        txns = self.source(TRANSACTIONS)
        return (
            activity.get_latest_date(txns)
            if self._to_newest
            else self._until or activity.get_last_closed_date(txns)
        )

    @cached_property
    def _covered(self) -> DataFrame:
        if self._to_newest:
            return self.source(TRANSACTIONS)
        if self._is_clean and self.as_of:
            return self.inputs.stored(TRANSACTIONS.clean_name).read_dates(
                TRANSACTIONS.dated_by, last=self.as_of
            )
        return activity.filter_as_of(self.source(TRANSACTIONS), self.as_of)

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned transactions in the reporting period."""
        return self._clean(self._covered, TRANSACTIONS)

    @cached_property
    def spending(self) -> DataFrame:
        """Company, card, date and amount of each qualifying transaction in the reporting period."""
        return self.spending_with()

    def spending_with(self, *extra_columns: str) -> DataFrame:
        """Return ``spending`` with additional transaction columns."""
        columns = [
            "company_id",
            "card_id",
            "transaction_date",
            "amount",
            *extra_columns,
        ]
        filter_qualifying = (
            activity.qualifying if self._is_clean else activity.qualifying_raw
        )
        return self._clean(
            filter_qualifying(self._covered, self.rules),
            TRANSACTIONS,
            columns,
            one_pass=True,
        )

    def share_spending(self) -> None:
        """Eagerly stage ``spending`` so deduplication runs only once when a job derives several DataFrames from it."""
        if not self._is_clean:
            self.spending = stage(self.spending)

    @cached_property
    def companies(self) -> DataFrame:
        """One row per registered company."""
        return cleaning.deduplicate_by_key(self.cleaned(COMPANIES), COMPANIES)

    @cached_property
    def days(self) -> DataFrame:
        return activity.aggregate_company_days(self.spending)

    @cached_property
    def months(self) -> DataFrame:
        return activity.aggregate_company_months(self.spending)

    @cached_property
    def standings(self) -> DataFrame:
        return features.standings(self.companies, self.spending, self.as_of, self.rules)

    @cached_property
    def features(self) -> DataFrame:
        return features.features(self.companies, self.days, self.as_of, self.rules)

    @cached_property
    def dashboard_features(self) -> DataFrame:
        return materialize(features.dashboard_view(self.features, self.rules))

    @cached_property
    def risks(self) -> DataFrame:
        return risk.early_stage_risk(self.dashboard_features, self.rules)

    @cached_property
    def engagement(self) -> DataFrame:
        return engagement.engagement(self.spending, self.companies, self.rules)

    @cached_property
    def frozen_tickets(self) -> DataFrame:
        """The ticket snapshot for reporting."""
        return support.snapshot(self.cleaned(TICKETS), self.rules.ticket_cutoff)
