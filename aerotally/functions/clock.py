"""Date and time expressions for flight records.

All records share one time reference, without time zones. Jobs do their arithmetic in whole epoch
minutes and convert to ``timestamp_ntz`` last, so the session time zone never affects a result.
Invalid dates and times return null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

_LEAP_YEAR_SQL = "year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0)"
_DAYS_IN_MONTH_SQL = f"""
    CASE WHEN month = 2 THEN IF({_LEAP_YEAR_SQL}, 29, 28)
         WHEN month IN (4, 6, 9, 11) THEN 30
         ELSE 31 END"""
VALID_DATE_SQL = f"""
    year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND {_DAYS_IN_MONTH_SQL}"""


def is_valid_date() -> Column:
    """Check that ``year``, ``month`` and ``day`` form a valid date in the years 1 to 9999."""
    return F.expr(VALID_DATE_SQL)


def flight_date() -> Column:
    """Return the scheduled departure date."""
    return F.expr(f"IF({VALID_DATE_SQL}, make_date(year, month, day), NULL)")


def valid_hhmm_sql(hhmm: str) -> str:
    """Build a SQL predicate that validates an hhmm time; 2400 means end-of-day midnight."""
    return f"{hhmm} BETWEEN 0 AND 2400 AND {hhmm} % 100 < 60"


def minute_of_day(hhmm: str = "scheduled_departure") -> Column:
    """Convert an hhmm time to minutes since midnight, from 0 to 1440."""
    return F.expr(
        f"IF({valid_hhmm_sql(hhmm)}, {hhmm} DIV 100 * 60 + {hhmm} % 100, NULL)"
    )


def has_valid_schedule() -> Column:
    """Check that the scheduled departure date and time are both valid."""
    return F.expr(f"{VALID_DATE_SQL} AND {valid_hhmm_sql('scheduled_departure')}")


def scheduled_epoch_minute() -> Column:
    """Return the scheduled departure in minutes since the Unix epoch."""
    return F.unix_date(flight_date()).cast("long") * MINUTES_PER_DAY + minute_of_day()


def minute_to_timestamp(epoch_minute: str) -> Column:
    """Convert epoch minutes, given as a column name or SQL expression, to ``timestamp_ntz``."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MINUTE * ({epoch_minute})"
    )


def timestamp_to_minute(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch minutes; the inverse of :func:`minute_to_timestamp`."""
    return F.expr(
        f"({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MINUTE"
    )


def year_month_columns(timestamp: str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a ``timestamp_ntz``, for use with ``withColumns``."""
    return {part: F.expr(f"{part}(date({timestamp}))") for part in ("year", "month")}
