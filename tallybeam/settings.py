"""Configurable run parameters and business rules.

Jobs use ``Settings.as_of`` as the current date instead of the system clock, so runs are reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

TARGETS = ("test", "prod")


@dataclass(frozen=True)
class RevenueRules:
    """Thresholds for treating a job as complete or flagging it for review."""

    # Short jobs are treated as complete this many days after their planned completion.
    short_job_types: tuple[str, ...] = ("01", "02", "05", "06", "08", "10")
    short_job_grace_days: int = 14
    # Any job is treated as complete after the longer grace period, once this fraction of its cost is spent.
    # Rebuild jobs get an event on that day to trigger a revenue recalculation.
    rebuild_job_type: str = "04"
    rebuild_grace_days: int = 21
    nearly_done_share: float = 0.85
    # A job overruns when its cost exceeds this multiple of the estimate.
    overrun_factor: Decimal = Decimal("1.25")
    # A job is due to be closed when it stays in this completion range with no activity.
    stalled_share_range: tuple[float, float] = (0.65, 0.99)
    stalled_after_days: int = 60
    excluded_jobs: tuple[str, ...] = ()


@dataclass(frozen=True)
class CostRateRules:
    """Rules for selecting the mapping sheet that provides a job's expected cost rate."""

    # Rates are looked up by division for jobs up to this two-digit year, and by type and size for later ones.
    last_division_year: int = 23
    general_companies: tuple[str, ...] = ("ALDER", "BIRCH")
    # This company has its own mapping sheets and a flat rate for its older jobs.
    own_sheet_company: str = "CEDAR"
    own_sheet_flat_rate: Decimal = Decimal("0.4")


@dataclass(frozen=True)
class Settings:
    """Parameters of a run.

    Tables are written under ``<output_dir>/<target>``. Without an ``output_dir``, each call writes
    to a new directory under ``spark.checkpoint.dir``, which is useful for trial runs.
    """

    as_of: date = date(2025, 10, 15)
    output_dir: str | None = None
    target: str = "test"

    # Month-end date of the last reported period. Defaults to the end of the month before ``as_of``.
    close: date | None = None

    # Job history replays start on the first Sunday on or after this date.
    history_start: date = date(2020, 1, 1)

    # The company whose general ledger is reported, and the base accounts with special handling.
    ledger_company: str = "ALDER"
    watched_account: str = "5055.00"
    accrual_account: str = "4400.00"
    revenue_accounts: tuple[str, ...] = ("4100.00", "4125.00")

    # The small company with its own accounting system, and the division it is reported under.
    books_company: str = "ELM"
    books_division: str = "99-83"

    # Projects are still sent to payroll for this many days after deactivation.
    inactive_project_days: int = 60

    # Maximum days between a job-cost posting and its matching ledger line, within the same month.
    matching_tolerance_days: int = 14

    traced_job: str = "20-99-50000"

    revenue: RevenueRules = RevenueRules()
    cost_rates: CostRateRules = CostRateRules()

    def __post_init__(self) -> None:
        if self.target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}, not {self.target!r}")
        if self.close and (self.close + timedelta(days=1)).day != 1:
            raise ValueError(f"close must be the last day of a month, not {self.close}")

    @property
    def last_close(self) -> date:
        return self.close or self.as_of.replace(day=1) - timedelta(days=1)


DEFAULTS = Settings()
