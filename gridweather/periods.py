"""Validated job parameters: dates, inclusive date ranges and load timestamps."""

import calendar
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from gridweather.errors import InvalidArgument

# Number of published days a daily run reprocesses to pick up late-arriving and corrected rows.
LOOKBACK_DAYS = 14


def parse_date(value: date | str | None, name: str = "day") -> date:
    """Return ``value`` as a date; strings must be valid dates in YYYY-MM-DD format."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise InvalidArgument(
            f"{name} must be a date written YYYY-MM-DD, not {value!r}"
        )
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise InvalidArgument(f"{name} is not a real date: {value!r}") from error


def resolve_load_time(value: datetime | str | None) -> datetime:
    """Return a run's load timestamp, defaulting to now. Naive values are treated as UTC."""
    if value is None:
        return datetime.now(UTC)
    try:
        timestamp = datetime.fromisoformat(value) if isinstance(value, str) else value
    except ValueError as error:
        raise InvalidArgument(
            f"load time must be in ISO 8601 form, not {value!r}"
        ) from error
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. Bounds may be given as strings."""

    start: date
    end: date

    def __post_init__(self):
        object.__setattr__(self, "start", parse_date(self.start, "start"))
        object.__setattr__(self, "end", parse_date(self.end, "end"))
        if self.start > self.end:
            raise InvalidArgument(f"start {self.start} is after end {self.end}")

    @classmethod
    def day(cls, day: date | str) -> Self:
        return cls(day, day)

    @classmethod
    def month(cls, year: int, month: int) -> Self:
        month_start = parse_date(f"{year:04d}-{month:02d}-01", "month")
        return cls(
            month_start, month_start.replace(day=calendar.monthrange(year, month)[1])
        )

    @classmethod
    def lookback(
        cls, run_date: date | str, lag_days: int, num_days: int = LOOKBACK_DAYS
    ) -> Self:
        """Return a window of ``num_days`` days ending on the last day published by ``run_date``."""
        end = parse_date(run_date, "run date") - timedelta(days=lag_days)
        return cls(end - timedelta(days=num_days - 1), end)

    def days(self) -> set[date]:
        return {
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        }

    def months(self) -> list[tuple[int, int]]:
        """Return the (year, month) pairs that overlap the range."""
        start_index, end_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            (index // 12, index % 12 + 1) for index in range(start_index, end_index + 1)
        ]
