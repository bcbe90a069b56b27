"""Date parsing and reporting periods. Everything is in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Require a four-digit year: Spark also accepts signed or longer years, and parses a bare time as "today".
_YEAR_PREFIX_PATTERN = r"^\s*\d{4}(-|\s*$)"
_TIMEZONE_SUFFIX_PATTERN = r":\d+:\d+(\.\d*)?\s*[^\d\s.]"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and time zone (default UTC). Return null for invalid input."""
    session_ts = F.try_to_timestamp(text)
    utc_ts = F.try_to_timestamp(
        F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    )
    # The session time zone is a constant, so in a UTC session the optimizer drops the second branch.
    is_timezone_resolved = F.current_timezone().isin("UTC", "Etc/UTC") | text.rlike(
        _TIMEZONE_SUFFIX_PATTERN
    )
    return F.when(
        _starts_with_year(text),
        F.when(is_timezone_resolved, session_ts).otherwise(utc_ts),
    )


def parse_date(text: Column) -> Column:
    """Parse an ISO date, ignoring any time component. Return null for invalid input."""
    return F.when(_starts_with_year(text), F.try_to_date(text))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def month_label(date: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(
        (F.col(date) if isinstance(date, str) else date).cast("string"), "-", 2
    )


def month_number(date: Column | str) -> Column:
    """Return the number of calendar months since year 0. Consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_number_label(month_index: Column | str) -> Column:
    """Format a `month_number` as `yyyy-MM`."""
    return month_label(
        F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), month_index)
    )


def _starts_with_year(text: Column) -> Column:
    # This fast path avoids the regex for nearly every value; Spark's parser rejects any false positives.
    has_standard_format = (F.substring(text, 5, 1) == "-") & (text >= "0")
    return has_standard_format | text.rlike(_YEAR_PREFIX_PATTERN)
