"""Run date helpers and the label and history periods defined by a pivot date."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.dates import subtract_weeks, in_date_range


def as_date(value: date | str | None, name: str = "date") -> date:
    """Return ``value`` as a date. Raise ``ValueError`` unless it is a date or a valid ``yyyy-MM-dd`` string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    error = ValueError(f"{name} must be a real yyyy-MM-dd date, got {value!r}")
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise error
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise error from None


def date_range(first: date | str, last: date | str) -> list[date]:
    """Every date from ``first`` to ``last`` inclusive; a range that ends before it starts is rejected."""
    first, last = as_date(first, "first date"), as_date(last, "last date")
    if last < first:
        raise ValueError(f"the range ends on {last}, before it starts on {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


@dataclass(frozen=True)
class Periods:
    """Two half-open periods before a pivot date, which together form the *lookback* window.

    ::

        history_start               label_start        pivot
             [--------- history ---------)[--- label ---)
    """

    pivot: date
    label_weeks: int = 1
    history_weeks: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(self, "pivot", as_date(self.pivot, "pivot date"))
        if self.label_weeks < 1 or self.history_weeks < 1:
            raise ValueError(
                "the label and history periods must each last at least one week"
            )

    @property
    def label_start(self) -> date:
        return self.pivot - timedelta(weeks=self.label_weeks)

    @property
    def history_start(self) -> date:
        return self.label_start - timedelta(weeks=self.history_weeks)

    @property
    def label_days(self) -> list[date]:
        return date_range(self.label_start, self.pivot - timedelta(days=1))

    def previous(self) -> Periods:
        """Return the periods ending at ``label_start``, the latest a model can train on without label leakage."""
        return replace(self, pivot=self.label_start)

    def in_label(self, date_column: str = "day") -> Column:
        return in_weeks_before(self.pivot, self.label_weeks, date_column)

    def in_history(self, date_column: str = "day") -> Column:
        return in_weeks_before(self.label_start, self.history_weeks, date_column)

    def in_lookback(self, date_column: str = "day") -> Column:
        """Return a predicate matching dates in the history or label period."""
        return in_weeks_before(
            self.pivot, self.label_weeks + self.history_weeks, date_column
        )


def in_weeks_before(end: date, weeks: int, date_column: str = "day") -> Column:
    """Match dates in the ``weeks`` weeks before ``end``. The bounds are constant-folded, allowing predicate pushdown."""
    return in_date_range(F.col(date_column), subtract_weeks(F.lit(end), weeks), end)
