"""Parse date strings into UTC timestamps and perform ``timestamp_ntz`` arithmetic."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from openslip.functions.columns import ColumnOrName, to_column

OK, MISSING, BAD = "ok", "missing", "bad"

# English month and weekday abbreviations used in e-mail headers.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_YEAR = r"(?!0000)\d{4}"
_OFFSET_HOURS = r"[+-](?:[01]\d|2[0-3])"
_ISO_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_ISO = rf"^{_YEAR}-\d\d-\d\d(?:{_ISO_TIME}(?:Z|{_OFFSET_HOURS}:[0-5]\d)?)?\z"
_MONTH_FIRST = rf"^\d\d?/\d\d?/{_YEAR}(?: \d\d?:\d\d(?::\d\d)?)?\z"
_RFC2822 = (
    rf"^(?:(?:{'|'.join(WEEKDAYS)}), )?\d\d? (?:{'|'.join(MONTHS)}) {_YEAR}"
    rf" \d\d:\d\d:\d\d {_OFFSET_HOURS}[0-5]\d\z"
)


def parse_timestamp(date_text: ColumnOrName) -> Column:
    """Parse a string into a UTC timestamp, or return null if it is missing, malformed or out of range.

    After trimming spaces, three formats are supported: ISO (``2024-01-05T09:30:00.25-03:30``), month-first
    (``1/5/2024 9:30``) and RFC 2822 (``Fri, 5 Jan 2024 09:30:00 +0100``). Times with an offset are converted
    to UTC, other times are left unchanged, and date-only values default to midnight.
    """
    text = F.trim(date_text)
    return (
        F.when(text.rlike(_ISO), _parse_iso(text))
        .when(text.rlike(_MONTH_FIRST), _parse_month_first(text))
        .when(text.rlike(_RFC2822), _parse_rfc2822(text))
    )


def _parse_iso(text: Column) -> Column:
    has_offset = (F.octet_length(text) > len("yyyy-mm-dd")) & F.substring(
        text, -6, 1
    ).isin("+", "-")
    local_time = _to_timestamp_ntz(
        F.substring(text, 1, F.octet_length(text) - len("+hh:mm"))
    )
    return F.when(
        has_offset, local_time - parse_utc_offset(F.substring(text, -6, 6))
    ).otherwise(_to_timestamp_ntz(F.substring_index(text, "Z", 1)))


def _parse_month_first(text: Column) -> Column:
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_and_time = F.substring_index(text, "/", -1)
    return _to_timestamp_ntz(
        F.overlay(
            year_and_time, F.concat(F.lit("-"), month_and_day), len("yyyy") + 1, 0
        )
    )


def _parse_rfc2822(text: Column) -> Column:
    # Only the day is variable-width, so the other fields are at fixed offsets from the end.
    day = F.substring_index(F.substring_index(text, " ", -5), " ", 1)
    month = F.find_in_set(F.substring(text, -23, 3), F.lit(",".join(MONTHS)))
    year = F.substring(text, -19, 4)
    time = F.substring(text, -15, 9)
    dash = F.lit("-")
    return _to_timestamp_ntz(
        F.concat(year, dash, month, dash, day, time)
    ) - parse_utc_offset(F.substring(text, -5, 5))


def timestamp_status(date_text: ColumnOrName, parsed: ColumnOrName) -> Column:
    """Return ``ok`` if the text was parsed, ``missing`` if it is null or blank, and ``bad`` otherwise."""
    return (
        F.when(to_column(parsed).isNotNull(), OK)
        .when(F.trim(date_text) != "", BAD)
        .otherwise(MISSING)
    )


def parse_utc_offset(offset_text: Column) -> Column:
    """Parse a ``+hh:mm`` or ``+hhmm`` UTC offset into an interval."""
    hhmm = F.replace(offset_text, F.lit(":")).try_cast("int")
    return F.make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)


def _to_timestamp_ntz(iso_text: Column) -> Column:
    return iso_text.try_cast("timestamp_ntz")


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Create an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def seconds_interval(seconds: int) -> Column:
    """Create an interval of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed number of seconds from ``start`` to ``end`` as a decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def since_epoch(ts: ColumnOrName) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return to_column(ts) - F.expr("TIMESTAMP_NTZ '1970-01-01'")


def time_bucket(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    # Integer division truncates towards zero, so use an origin earlier than any date.
    return F.call_function(
        "div",
        since_epoch(ts) + F.expr("INTERVAL 4000000 DAYS"),
        seconds_interval(bucket_seconds),
    )


def start_of_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return day_of(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def day_of(ts: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(ts).cast("date")


def month_of(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(ts), "month")
