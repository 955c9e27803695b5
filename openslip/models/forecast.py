"""Forecast each brand's daily opens from its recent weekly level and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openslip.analytics.timing import daily_brand_opens
from openslip.functions.columns import total
from openslip.workspace import Scratch

_HALF_LIFE_WEEKS = 4
# Pseudo-count of opens used to smooth a brand's weekday distribution towards that of all brands.
_POOLED_OPENS = 500


def forecast_daily_opens(
    receipts: DataFrame, opens: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` opens from ``start`` onwards, for each brand with earlier opens.

    The level is an exponentially weighted mean of weekly opens since the brand's first open, counting
    weeks without opens as 0. Forecasts only use data dated before ``start``.
    """
    daily_df = Scratch(receipts.sparkSession, "daily").keep(
        daily_brand_opens(receipts.dropna(subset="brand_id"), opens)
    )
    history_df = daily_df.where(F.col("day") < start)

    decay = 0.5 ** (1 / _HALF_LIFE_WEEKS)
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    weekday_counts = [
        total(F.when(F.weekday("day") == weekday, F.col("opens")))
        for weekday in range(7)
    ]
    pooled_shares = history_df.agg(
        F.array(*[F.try_divide(count, F.sum("opens")) for count in weekday_counts])
    ).scalar()
    brand_stats_df = history_df.groupBy("brand_id").agg(
        (F.sum(F.col("opens") * F.pow(decay, weeks_ago)) / total_weight).alias(
            "weekly_level"
        ),
        F.array(*weekday_counts).alias("by_weekday"),
        F.sum("opens").alias("past_opens"),
    )

    weekday = F.weekday("day")
    smoothed_opens = F.get("by_weekday", weekday) + _POOLED_OPENS * F.get(
        pooled_shares, weekday
    )
    forecast = (
        F.col("weekly_level") * smoothed_opens / (F.col("past_opens") + _POOLED_OPENS)
    )
    return (
        brand_stats_df.withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(start), F.date_add(F.lit(start), horizon_days - 1))
            ),
        )
        .join(daily_df, ["brand_id", "day"], "left")
        .select(
            "brand_id",
            "day",
            F.zeroifnull("opens").alias("actual"),
            forecast.alias("forecast"),
        )
    )
