"""Infer each source file's date formats from its values and parse its dates accordingly.

The time of day is unambiguous and is extracted first. The remaining date has three fields with arbitrary
separators, and their order can be ambiguous: ``03/04/05`` could be in March or April. Field order is inferred
per file and layout, by choosing the order that parses the most values as valid dates and places them
closest to the file's unambiguous dates, since each file covers a short period.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openslip.functions.columns import with_pushdown_barrier
from openslip.functions.timestamps import (
    hours_interval,
    since_epoch,
    timestamp_status,
    parse_utc_offset,
)
from openslip.operators.joins import salted_join
from openslip.workspace import Scratch

# Candidate field orders, in order of preference when a file gives no evidence. Dotted dates default to day first.
_FIELD_ORDERS = ("Mdy", "dMy", "yMd")

# English names, also accepted as three-letter abbreviations.
_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

_MONTH_NAME_PATTERN = "|".join(f"{name}|{name[:3]}" for name in _MONTHS) + "|Sept"
_WEEKDAY_NAME_PATTERN = "|".join(f"{name}|{name[:3]}" for name in _WEEKDAYS)
_FIELD_PATTERNS = {
    "y": r"\d{4}|\d\d",
    "M": rf"\d\d?|{_MONTH_NAME_PATTERN}",
    "d": r"\d\d?",
}
_THREE_FIELDS_PATTERN = r"^(?:\d{8}|(?:(?:\d++|[A-Za-z]++)[\W_]{0,3}){3})\z"
# Regex replacements that normalise a compact or dot-separated time after a date to colon-separated form.
_TIME_REWRITE_RULES = {
    r"^(\d{8})[T_ ]?(\d\d)(\d\d)(\d\d)(?!\d)": "$1 $2:$3:$4",
    r"^(\d{8})[T_ ]?(\d\d)(\d\d)(?!\d)": "$1 $2:$3",
    r"(\d,?[T ]\d\d?)\.(\d\d)\.(\d\d)(?!\d)": "$1:$2:$3",
    r"(\d,?[T ]\d\d?)\.(\d\d)(?![\d.])": "$1:$2",
}
_COLON_TIME_PATTERN = r"(?<![\d+-])\d\d?:\d\d"
_TIME_PATTERN = (
    r"(?i)(?:T|\b)(\d\d?):(\d\d(?::\d\d(?:[.,]\d{1,9})?)?) ?([AP]M)? ?(?:Z|UTC|GMT)?"
    r"([+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?"
)
_PLAIN_TIME_PATTERN = r"^T?[\d:.]++Z?\z"
_FILLER_PATTERN = rf"(?i)\b(?:{_WEEKDAY_NAME_PATTERN}|at|of)\b|(?<=\d)(?:st|nd|rd|th)\b"
_EPOCH_PATTERN = r"^\d{10}(?:\d{3}|\.\d{1,9})?\z"
_EPOCH_MILLIS_PATTERN = r"^(\d{10})(\d{3})"

# Cap on the distance from the median date. A value that an order cannot parse is penalised slightly more.
_MAX_DISTANCE_DAYS = 3650
_TWO_DIGIT_YEAR_START = 1969


def parse_dates_by_file(
    raw_df: DataFrame, file_keys: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Return each record's ``date_text``, inferred ``date_format``, parsed UTC ``date`` and parse ``status``."""
    validated_df = validate_dates_by_file(
        raw_df.select(*file_keys, "index", "date"),
        file_keys,
        Scratch(raw_df.sparkSession, "dates"),
    )
    return validated_df.selectExpr(
        *file_keys,
        "index",
        "date AS date_text",
        "date_format",
        "parsed_date AS date",
        "date_status AS status",
    )


def validate_dates_by_file(
    df: DataFrame, file_keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Parse the ``date`` strings and add ``parsed_date``, ``date_status`` and the inferred ``date_format``.

    A value that does not match its file's field order is marked ``bad``, even if another order could parse it.
    """
    split_df = scratch.keep(
        _split_date_and_time(df.withColumn("_file", F.xxhash64(*file_keys)))
    )
    counts_df = scratch.keep(
        split_df.where(~F.col("day_text").rlike(_EPOCH_PATTERN))
        .groupBy("_file", "day_text")
        .count()
    )
    candidates_df = salted_join(
        counts_df,
        _parse_date_candidates(counts_df.select("day_text").distinct()),
        ["day_text"],
        ["_file"],
    )
    dates_df = _select_best_candidates(candidates_df, ["_file"])
    text = F.trim("date")
    epoch_seconds = F.when(
        text.rlike(_EPOCH_PATTERN),
        F.regexp_replace(text, _EPOCH_MILLIS_PATTERN, "$1.$2").try_cast(
            "decimal(16,6)"
        ),
    )
    epoch_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=epoch_seconds
    )
    return (
        salted_join(
            split_df, dates_df, ["_file", "day_text"], spread_by=["index"], how="left"
        )
        .select(
            *df.columns,
            F.when(epoch_seconds.isNotNull(), "epoch")
            .otherwise(F.col("date_format"))
            .alias("date_format"),
            F.coalesce(
                F.col("day").cast("timestamp_ntz") + F.col("time"), epoch_timestamp
            ).alias("parsed_date"),
        )
        .withColumn("date_status", timestamp_status("date", "parsed_date"))
    )


def _split_date_and_time(raw_df: DataFrame) -> DataFrame:
    """Add the date part as ``day_text`` and the interval since midnight UTC on that date as ``time``."""
    text, time_text = F.trim("date"), F.col("clock")
    normalised_text = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule),
        _TIME_REWRITE_RULES.items(),
        text,
    )
    time = (
        F.when(time_text == "", hours_interval(0))
        .when(
            time_text.rlike(_PLAIN_TIME_PATTERN),
            _time_since_midnight(F.btrim(time_text, F.lit("TZ"))),
        )
        .otherwise(_time_in_utc("clock"))
    )
    return (
        raw_df.withColumn(
            "text",
            with_pushdown_barrier(
                F.when(text.rlike(_COLON_TIME_PATTERN), text).otherwise(normalised_text)
            ),
        )
        .withColumn(
            "clock", with_pushdown_barrier(F.regexp_extract("text", _TIME_PATTERN, 0))
        )
        .withColumns({"day_text": F.replace("text", "clock"), "time": time})
        .drop("text", "clock")
    )


def _time_since_midnight(time_text: Column) -> Column:
    return since_epoch(
        F.concat(F.lit("1970-01-01 "), time_text).try_cast("timestamp_ntz")
    )


def _time_in_utc(time_col: str) -> Column:
    hour, minutes_seconds, am_pm, offset = (
        F.regexp_extract(time_col, _TIME_PATTERN, group) for group in range(1, 5)
    )
    hour = hour.try_cast("int")
    hour_of_day = F.when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + 12 * am_pm.rlike("[Pp]").cast("int")
    )
    local_time = _time_since_midnight(
        F.concat(
            hour_of_day, F.lit(":"), F.replace(minutes_seconds, F.lit(","), F.lit("."))
        )
    )
    return local_time - parse_utc_offset(
        F.rpad(F.replace(offset, F.lit(":")), len("+hhmm"), "0")
    )


def _parse_date_candidates(day_texts_df: DataFrame) -> DataFrame:
    """Parse three-field dates in every order, adding the ``layout``, candidate ``readings`` and whether they agree."""
    stripped_text = F.btrim(
        F.regexp_replace("day_text", _FILLER_PATTERN, ""), F.lit(" ,.:-_")
    )
    layout = F.regexp_replace(
        F.regexp_replace("fields", "[A-Za-z]+", "a"), r"\d\d?", "0"
    )
    return (
        day_texts_df.withColumn(
            "fields",
            with_pushdown_barrier(
                F.regexp_extract(stripped_text, _THREE_FIELDS_PATTERN, 0)
            ),
        )
        .where("fields != ''")
        .withColumn("layout", layout)
        .withColumn(
            "readings",
            with_pushdown_barrier(F.array(*map(_parse_in_field_order, _FIELD_ORDERS))),
        )
        .withColumn(
            "is_sure", F.size(F.array_distinct(F.array_compact("readings.day"))) == 1
        )
    )


def _select_best_candidates(
    candidates_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Select the dates parsed with the lowest-cost field order for each file and layout.

    The windows run over a file's distinct date strings rather than its records, so they stay small for large files.
    """
    exploded_df = candidates_df.select(
        "*", F.posexplode("readings").alias("order", "reading")
    )
    epoch_day = F.unix_date("reading.day")
    file_window = Window.partitionBy(*file_keys)
    layout_window = Window.partitionBy(*file_keys, "layout")
    order_window = Window.partitionBy(*file_keys, "layout", "order")
    median_day = F.coalesce(
        F.percentile(F.when(F.col("is_sure"), epoch_day), 0.5, F.col("count")).over(
            file_window
        ),
        F.percentile(epoch_day, 0.5, F.col("count")).over(order_window),
    )
    penalty = F.log1p(
        F.least(F.abs(epoch_day - median_day), F.lit(_MAX_DISTANCE_DAYS))
    ) + epoch_day.isNull().cast("int")
    is_dotted_month_first = F.col("layout").startswith("0.") & (
        F.col("order") == _FIELD_ORDERS.index("Mdy")
    )
    return (
        exploded_df.withColumn("surprise", F.floor(1000 * penalty) * F.col("count"))
        .withColumn(
            "cost",
            F.struct(
                F.sum("surprise").over(order_window), is_dotted_month_first, "order"
            ),
        )
        .withColumn("best", F.min_by("order", "cost").over(layout_window))
        .where("order = best")
        .select(*file_keys, "day_text", "reading.*")
    )


def _parse_in_field_order(order: str) -> Column:
    """Parse ``fields`` in the given order and return a struct of ``day`` and ``date_format``."""
    pattern = (
        "(?i)^"
        + r"([\W_]*)".join(f"({_FIELD_PATTERNS[field]})" for field in order)
        + r"\z"
    )
    first, first_sep, second, second_sep, third = (
        F.regexp_extract("fields", pattern, group) for group in range(1, 6)
    )
    parts = dict(zip(order, (first, second, third), strict=True))

    raw_year = parts["y"].try_cast("int")
    is_two_digit_year = F.length(parts["y"]) == 2
    expanded_year = _TWO_DIGIT_YEAR_START + F.pmod(
        raw_year - _TWO_DIGIT_YEAR_START, 100
    )
    year = F.when(is_two_digit_year, expanded_year).otherwise(raw_year)
    month = F.coalesce(parts["M"].try_cast("int"), _parse_month_name(parts["M"]))
    symbols = {
        "y": F.when(is_two_digit_year, "yy").otherwise("yyyy"),
        "M": F.when(F.length(parts["M"]) < 3, "M").otherwise("MMM"),
        "d": F.lit("d"),
    }
    date_format = F.concat(
        symbols[order[0]], first_sep, symbols[order[1]], second_sep, symbols[order[2]]
    )
    return F.struct(
        F.concat(year, F.lit("-"), month, F.lit("-"), parts["d"])
        .try_cast("date")
        .alias("day"),
        F.when(first != "", date_format).alias("date_format"),
    )


def _parse_month_name(name: Column) -> Column:
    abbreviation = F.translate(
        F.substring(name, 1, 3), ascii_uppercase, ascii_lowercase
    )
    return F.find_in_set(
        abbreviation, F.lit(",".join(month[:3].lower() for month in _MONTHS))
    )
