"""Engagement by transaction amount, and amount outliers per brand."""

from pyspark.sql import DataFrame, SparkSession

from openslip.analytics import amounts
from openslip.plans.sql_fragments import ACTIVITY
from openslip.sources.tables import read_table, read_stored_events


def open_rate_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate for each exact decile of transaction amount.

    Equal amounts always fall in the same decile, so a very common amount can leave subsequent deciles empty.
    """
    return amounts.open_rate_by_amount_decile(*read_stored_events(spark, data_dir))


OPEN_RATE_BY_AMOUNT_DECILE_SQL = f"""
    SELECT decile, min(trans_amt) AS min_amount, max(trans_amt) AS max_amount, count(*) AS receipts,
           count(*) FILTER (is_opened) AS opened, avg(is_opened::INT) AS open_rate
    FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY trans_amt) - 1) // count(*) OVER ())::INT AS decile
          FROM {ACTIVITY} WHERE trans_amt IS NOT NULL)
    GROUP BY decile"""


def amount_gap_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare opened and unopened receipt amounts per brand with a Mann-Whitney U test.

    ``opened_is_larger`` is 0.5 if the amount has no effect. Unlike a difference in means, it is
    robust to outliers.
    """
    return amounts.compare_amounts_by_brand(*read_stored_events(spark, data_dir))


AMOUNT_GAP_BY_BRAND_SQL = f"""
    WITH compared AS (
        SELECT brand_id, is_opened, count(*) OVER (PARTITION BY brand_id, trans_amt) AS ties,
               count(*) FILTER (NOT is_opened) OVER (PARTITION BY brand_id ORDER BY trans_amt)
               - count(*) FILTER (NOT is_opened) OVER (PARTITION BY brand_id, trans_amt) / 2 AS beaten
        FROM {ACTIVITY} WHERE trans_amt IS NOT NULL),
    totals AS (
        SELECT brand_id, count(*) AS n, count(*) FILTER (is_opened) AS opened, n - opened AS unopened,
               nullif(opened * unopened, 0) AS pairs, sum(beaten) FILTER (is_opened) AS wins,
               n + 1 - sum(ties * ties - 1) / nullif(n * (n - 1), 0) AS spread
        FROM compared GROUP BY brand_id)
    SELECT brand_id, opened, unopened, wins / pairs AS opened_is_larger,
           (wins - pairs / 2) / nullif(sqrt(pairs * spread / 12), 0) AS z_score
    FROM totals"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with outlier amounts high enough to distort their brand's mean.

    ``fence`` is the brand's upper Tukey fence, Q3 + 1.5 * IQR, computed on a log scale.
    """
    return amounts.find_amount_outliers(read_table(spark, data_dir, "receipt_events"))


AMOUNT_OUTLIERS_SQL = """
    SELECT id, brand_id, trans_amt, q[2] AS brand_median,
           exp(ln(1 + q[3]) + 1.5 * (ln(1 + q[3]) - ln(1 + q[1]))) - 1 AS fence
    FROM receipt_events
    JOIN (SELECT brand_id, quantile_cont(trans_amt, [0.25, 0.5, 0.75]) AS q FROM receipt_events GROUP BY ALL)
         USING (brand_id)
    WHERE trans_amt > greatest(fence, q[3])"""
