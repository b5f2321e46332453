"""Calendar helpers for ``mmdd`` date stamps and their day numbers within the season."""

from collections.abc import Mapping

# Days elapsed in the season before each month starts; 1 May is day 1.
DAYS_BEFORE_MONTH = {5: 0, 6: 31, 7: 61, 8: 92, 9: 123, 10: 153, 11: 184}

# The day of the month is not validated, so it ranges from 0 to 99.
FIRST_MONTH = min(DAYS_BEFORE_MONTH)
LAST_MONTH = max(DAYS_BEFORE_MONTH)
FIRST_STAMP = FIRST_MONTH * 100
LAST_STAMP = LAST_MONTH * 100 + 99
FIRST_DAY = 0
LAST_DAY = DAYS_BEFORE_MONTH[LAST_MONTH] + 99

MONTH_ENDS = tuple(day for day in DAYS_BEFORE_MONTH.values() if day)


def in_season(mmdd: str) -> str:
    """Return a predicate matching date stamps within the season."""
    return f"{mmdd} BETWEEN {FIRST_STAMP} AND {LAST_STAMP}"


def extract_month(mmdd: str) -> str:
    """Return SQL for the month of a date stamp."""
    return f"CAST({mmdd} DIV 100 AS INT)"


def day_of_season(
    mmdd: str, month_offsets: Mapping[int, int] = DAYS_BEFORE_MONTH
) -> str:
    """Return SQL for the day number, null outside the season. 631 and 701 both map to day 62."""
    when_clauses = " ".join(
        f"WHEN {month} THEN {days}" for month, days in month_offsets.items()
    )
    return f"CAST(CASE {mmdd} DIV 100 {when_clauses} END + {mmdd} % 100 AS INT)"


def is_after_day(mmdd: str, day: int) -> str:
    """Return a predicate matching date stamps whose day number exceeds ``day``.

    It uses range filters on the raw column so that predicate pushdown can skip older data.
    """
    ranges = [
        f"{mmdd} BETWEEN {month * 100 + max(0, day - offset + 1)} AND {month * 100 + 99}"
        for month, offset in DAYS_BEFORE_MONTH.items()
        if offset + 99 > day
    ]
    return f"({' OR '.join(ranges)})" if ranges else "false"
