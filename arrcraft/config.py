"""Build parameters for the ARR pipeline.

One frozen object carries every date and constant the pipeline depends on, so a
run is fully described by its sources and its ``ArrConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class ArrConfig:
    """Dates and constants of one ARR build.

    history_start: first day of the calendar; balances before it are unknown (0).
    reporting_start: movements are published from this date on.
    reporting_end: last day of the calendar; an unfinished month has no month-end.
    policy_date: paused subscriptions stop counting from this date on.
    currency: the only currency that counts as ARR.
    tolerance: largest absolute difference a reconciliation accepts.
    require_opening_balance: reject a config whose history does not start
        before the reporting start (movements would have no opening balance).
    """

    history_start: dt.date = dt.date(2020, 1, 1)
    reporting_start: dt.date = dt.date(2021, 1, 1)
    reporting_end: dt.date = dt.date(2026, 12, 31)
    policy_date: dt.date = dt.date(2025, 4, 1)
    currency: str = "EUR"
    tolerance: Decimal = Decimal("0.01")
    require_opening_balance: bool = True

    def __post_init__(self) -> None:
        if self.history_start > self.reporting_end:
            raise ValueError("history_start must not be after reporting_end")
        if self.reporting_start > self.reporting_end:
            raise ValueError("reporting_start must not be after reporting_end")

    def validate_for_movements(self) -> None:
        """Raise when movements would lack an opening balance."""
        if self.require_opening_balance and not self.history_start < self.reporting_start:
            raise ValueError(
                "history_start must be before reporting_start so that the first "
                "reported month has an opening balance"
            )

    def with_(self, **changes) -> "ArrConfig":
        return replace(self, **changes)

    # Month-end bounds of the calendar -----------------------------------
    @property
    def first_month_end(self) -> dt.date:
        return last_day(self.history_start)

    @property
    def last_month_end(self) -> dt.date:
        end = self.reporting_end
        if last_day(end) == end:
            return end
        return end.replace(day=1) - dt.timedelta(days=1)

    @property
    def first_reported_month_end(self) -> dt.date:
        return last_day(self.reporting_start)

    def month_ends(self) -> list[dt.date]:
        """Every month-end of the calendar, in order (at most 12 per year)."""
        out = []
        d = self.first_month_end
        while d <= self.last_month_end:
            out.append(d)
            d = last_day(d + dt.timedelta(days=1))
        return out


def last_day(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


DEFAULT_CONFIG = ArrConfig()
