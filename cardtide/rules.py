"""Business rules and thresholds that define all labels and time windows."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Definitions of spending, churn, engagement and risk, passed to every job that applies a business rule."""

    # A transaction qualifies as spending with this status, one of these types and a positive amount.
    # Statuses and types must be lowercase here; they are matched against the data case-insensitively.
    qualifying_status: str = "success"
    qualifying_types: tuple[str, ...] = ("purchase", "cash_withdrawal")

    # Window lengths in days after KYB approval (end exclusive) and after the first transaction (end inclusive).
    approval_window_days: int = 30
    activation_windows: tuple[int, ...] = (14, 30, 45, 60)

    # A company that has been inactive for more than this many days has churned.
    churn_days: int = 30

    # Monthly engagement thresholds: card utilization, and transaction count relative to the average.
    high_utilization_pct: int = 70
    low_utilization_pct: int = 40
    low_activity_pct: int = 50

    # Early-stage risk thresholds: days of inactivity, and transaction count relative to retained companies.
    healthy_idle_days: int = 7
    healthy_benchmark_pct: int = 80
    risky_idle_days: int = 14
    risky_benchmark_pct: int = 60

    # Support reporting.
    ticket_cutoff: date = date(2024, 6, 30)
    recent_tickets_after: date = date(2024, 3, 31)
    finished_statuses: tuple[str, ...] = ("solved", "archived")
    unfinished_statuses: tuple[str, ...] = ("new", "working", "waiting")
    slow_ticket_days: int = 7
    ticket_window_days: int = 30

    # A ticket is linked to a declined payment if it is created at most this many days later.
    declined_status: str = "declined"
    decline_lookback_days: int = 3

    def __post_init__(self) -> None:
        windows = list(self.activation_windows)
        if not windows or windows[0] < 0 or windows != sorted(set(windows)):
            raise ValueError(
                f"activation_windows must be rising numbers of days, got {windows}"
            )

    @property
    def early_days(self) -> int:
        """Length of the early stage in days, equal to the longest activation window."""
        return self.activation_windows[-1]

    @property
    def window_columns(self) -> dict[int, str]:
        """Transaction count column name for each activation window."""
        return {days: f"activation_{days}d_txns" for days in self.activation_windows}

    @property
    def early_txns_column(self) -> str:
        """Transaction count column name for the full early stage."""
        return self.window_columns[self.early_days]

    @property
    def early_volume_column(self) -> str:
        """Volume column name for the full early stage."""
        return f"activation_{self.early_days}d_volume"

    @property
    def approval_txns_column(self) -> str:
        """Transaction count column name for the post-approval window."""
        return f"kyb_{self.approval_window_days}d_txns"


DEFAULT_RULES = Rules()
