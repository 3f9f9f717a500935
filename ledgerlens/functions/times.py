"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def local_time(moment: datetime) -> Column:
    """Return the wall-clock time of ``moment`` as a ``timestamp_ntz`` literal."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))


def to_epoch_micros(column: str) -> Column:
    """Convert wall-clock time to epoch microseconds, unaffected by daylight-saving gaps."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def floor_div(column: str, divisor: int) -> Column:
    """Divide an integer column by ``divisor``, rounding towards negative infinity."""
    return F.expr(f"({column} - pmod({column}, {divisor})) DIV {divisor}")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.col(column).cast("date"), "month")


@dataclass(frozen=True)
class TimeWindow:
    """The range of lags (bank time minus ledger time, in microseconds) in which rows can match.

    Both bounds are inclusive.
    """

    min_lag: int
    max_lag: int

    @classmethod
    def whole_days(cls, days: int) -> "TimeWindow":
        """Build a window where ledger minus bank time, floored to days, is within +/- ``days``.

        Flooring makes the window asymmetric: with two days, a bank row 71 hours before the
        ledger entry is inside the window, but one 49 hours after it is not.
        """
        return cls(-(days + 1) * DAY + 1, days * DAY)

    @classmethod
    def hours_apart(cls, max_hours: int) -> "TimeWindow":
        return cls(-max_hours * HOUR, max_hours * HOUR)

    @property
    def width(self) -> int:
        return self.max_lag - self.min_lag + 1

    def contains(self, lag: Column) -> Column:
        return lag.between(self.min_lag, self.max_lag)
