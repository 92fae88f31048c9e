"""Business rules that can be configured per run."""

from dataclasses import dataclass
from datetime import date

LAST_CLOSE_DAY = 28


@dataclass(frozen=True)
class Settings:
    """Dates and thresholds shared by all jobs.

    Attributes:
        run_date: Logical date of the run, which determines the months still open. Jobs never read
            the system clock: the default is pinned, and the CLI passes today's date.
        first_year: Earliest year of outages and energy history to report.
        first_live_year: Earliest year for which meter readings count as delivered energy.
        close_day: Day of the following month on which a month's readings count as complete.
        carried_months: Months to forward-fill the power series from the last closed month.
        short_outage_minutes: Outages up to and including this duration add no counted energy.
    """

    run_date: date = date(2026, 1, 4)
    first_year: int = 2020
    first_live_year: int = 2025
    close_day: int = 5
    carried_months: int = 2
    short_outage_minutes: float = 3

    def __post_init__(self) -> None:
        if not 1 <= self.close_day <= LAST_CLOSE_DAY:
            raise ValueError(
                f"close_day must exist in every month, got {self.close_day}"
            )
        if self.carried_months < 0:
            raise ValueError(
                f"carried_months must not be negative, got {self.carried_months}"
            )


DEFAULTS = Settings()
