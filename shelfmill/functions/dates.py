"""Release date parsing, and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, as store pages spell them.
MONTHS = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

_MONTH = "(?:" + "|".join([*MONTHS, *(name[:3] for name in MONTHS)]) + ")"
_DAY = "[0-9]{1,2}"
_YEAR_PREFIX_PATTERNS = {
    "day": f"(?:{_MONTH} {_DAY}|{_DAY} {_MONTH}), ",
    "month": f"{_MONTH} ",
    "quarter": "q[1-4] ",
    "year": "",
}
_MAX_EPOCH_SECONDS = 253_402_300_799


def detect_date_grain(text: Column) -> Column:
    """Return the grain of a date string (``day``, ``month``, ``quarter`` or ``year``), or null if unrecognized."""
    return F.coalesce(
        *(
            F.when(text.rlike(rf"(?i)\A{prefix}(?:19|20)[0-9]{{2}}\z"), grain)
            for grain, prefix in _YEAR_PREFIX_PATTERNS.items()
        )
    )


def parse_release_date(text: Column) -> Column:
    """Parse a release date to the first day of its period; null for unrecognized formats and invalid dates."""
    month_abbr = F.lower(F.regexp_substr(text, F.lit("[A-Za-z]{3}")))
    month_from_name = F.nullifzero(
        F.array_position(F.lit([name[:3] for name in MONTHS]), month_abbr)
    )
    quarter = F.regexp_extract(text, "[Qq]([1-4])", 1).try_cast("int")
    month = F.coalesce(month_from_name, quarter * 3 - 2, F.lit(1))
    day = F.coalesce(F.regexp_substr(text, F.lit(rf"\b{_DAY}\b")), F.lit("1"))
    date_string = F.concat_ws("-", F.right(text, F.lit(4)), month.cast("string"), day)
    return F.when(detect_date_grain(text).isNotNull(), date_string.try_cast("date"))


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp column to its calendar date."""
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its hour."""
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp_col),
        truncate_to_day(timestamp_col).cast("timestamp_ntz"),
    )


def month_index(date: Column | str) -> Column:
    """Return a sequential month number that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``. Assumes ``end >= start``."""
    return (end - start).cast("bigint")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert non-negative Unix epoch seconds to a UTC ``timestamp_ntz``; null beyond the year 9999."""
    return F.timestamp_add(
        "SECOND", F.when(seconds <= _MAX_EPOCH_SECONDS, seconds), _epoch()
    )


def to_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp_ltz``)."""
    return F.timestamp_seconds((timestamp_ntz - _epoch()).cast("decimal(20, 6)"))


def from_instant(instant: Column) -> Column:
    """Convert an instant (``timestamp_ltz``) to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
