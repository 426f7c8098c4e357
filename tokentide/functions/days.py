"""UTC date helpers. Calculations use epoch seconds, so results do not depend on the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Allowed lateness: a day accepts trades published up to an hour after it ends.
GRACE_SECONDS = SECONDS_PER_HOUR

ONE_DAY = timedelta(days=1)

# Sentinel date earlier than any trade.
MIN_DATE = date(1600, 1, 1)


def utc_day(timestamp_col: str, minus_seconds: int = 0) -> Column:
    """Return the UTC date of a timestamp after subtracting `minus_seconds`. Midnight belongs to the day it starts."""
    return expr(
        f"date_from_unix_date(int(floor((unix_seconds({timestamp_col}) - {minus_seconds}) / {SECONDS_PER_DAY})))"
    )


def utc_hour(timestamp_col: str) -> Column:
    return expr(
        f"int(pmod(unix_seconds({timestamp_col}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def day_start(day: date) -> Column:
    """Return midnight UTC at the start of `day` as a literal, allowing predicate pushdown."""
    return expr(f"TIMESTAMP '{day.isoformat()} 00:00:00Z'")


def days_between(first_day: date, last_day: date) -> list[date]:
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} holds no days.")
    return [
        first_day + offset * ONE_DAY
        for offset in range((last_day - first_day).days + 1)
    ]


def is_late(grace_seconds: int = GRACE_SECONDS) -> Column:
    """Return whether a trade was published after its day's grace period ended."""
    return utc_day("indexed_at", grace_seconds) > col("day")


def is_in_days(date_col: str, days: Iterable[date]) -> Column:
    """Return whether `date_col` is in `days`. Enables partition pruning when used on a partition column."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"{date_col} IN ({literals})") if literals else lit(False)
