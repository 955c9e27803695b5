"""Read settings from the Spark configuration or environment variables instead of hardcoding them."""

import os
from datetime import datetime

from pyspark.sql import SparkSession

from openslip.errors import SettingsError

PREFIX = "spark.openslip."


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Look up a setting, e.g. ``jdbc.url`` as ``spark.openslip.jdbc.url``, falling back to ``OPENSLIP_JDBC_URL``."""
    return (
        spark.conf.get(PREFIX + name, None)
        or os.environ.get(_env_var_name(name))
        or None
    )


def get_required_setting(spark: SparkSession, name: str) -> str:
    """Look up a setting with ``get_setting``, raising ``SettingsError`` if it is missing."""
    value = get_setting(spark, name)
    if value is None:
        raise SettingsError(
            f"No {name} is given. Pass it, or set {PREFIX}{name} or {_env_var_name(name)}."
        )
    return value


def get_int_setting(
    spark: SparkSession, name: str, default: int, at_least: int = 1
) -> int:
    """Return an integer setting, which must be greater than or equal to ``at_least``."""
    value = get_setting(spark, name) or str(default)
    if not value.isdecimal() or int(value) < at_least:
        raise SettingsError(
            f"{PREFIX}{name} must be a whole number from {at_least} up, not {value!r}."
        )
    return int(value)


def get_bool_setting(spark: SparkSession, name: str) -> bool:
    """Return a boolean setting, defaulting to false."""
    value = (get_setting(spark, name) or "false").lower()
    if value not in ("true", "false"):
        raise SettingsError(f"{PREFIX}{name} must be true or false, not {value!r}.")
    return value == "true"


def get_datetime_setting(spark: SparkSession, name: str, default: datetime) -> datetime:
    """Parse a setting as an ISO 8601 date or timestamp."""
    value = get_setting(spark, name)
    try:
        return datetime.fromisoformat(value) if value else default
    except ValueError:
        raise SettingsError(
            f"{PREFIX}{name} must be a time such as 2024-06-15T08:00, not {value!r}."
        ) from None


def _env_var_name(name: str) -> str:
    return "OPENSLIP_" + name.upper().replace(".", "_")
