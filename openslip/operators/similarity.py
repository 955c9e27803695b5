"""An exact edit-distance join that uses signatures as blocking keys.

Strings within two edits can be reduced to the same string by deleting at most two characters from each.
The number of deletion variants is quadratic in length, so long strings use the pigeonhole principle:
two edits leave one of three segments intact, shifted by at most two positions. When many strings share
a segment, as a provider's subdomains do, it is removed and signatures are generated from the remainder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.operators.frames import union_by_name
from openslip.operators.joins import salted_join
from openslip.workspace import Scratch

SHORT_TEXT_LENGTH = 80
# A segment shared by more strings than this is not selective enough to be a blocking key.
CROWD = 32

_MAX_EDIT_DISTANCE = 2


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, condition: Column
) -> DataFrame:
    """Return all row pairs that satisfy ``condition`` and have a Levenshtein ``distance`` of at most 2.

    Each side must be deduplicated, and the two sides must not share any column names.
    """
    return (
        generate_candidate_pairs(left, left_col, right, right_col)
        .where(condition)
        .withColumn("distance", F.levenshtein(left_col, right_col, _MAX_EDIT_DISTANCE))
        .where("distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return row pairs with a matching signature, once per shared signature."""
    scratch = Scratch(left.sparkSession, "thirds")
    length = F.length("_rest")
    candidates = []
    left = left.withColumns(
        {"_rest": F.col(left_col), "_signature": F.lit(0).cast("long")}
    )
    right = right.withColumns(
        {"_rest": F.col(right_col), "_signature": F.lit(0).cast("long")}
    )
    while True:
        # Force a sort-merge join: Spark cannot estimate the signatures per row and might broadcast them.
        short_signatures = _with_deletion_signatures(
            right.where(length <= SHORT_TEXT_LENGTH)
        ).hint("merge")
        candidates.append(
            _with_deletion_signatures(
                left.where(length <= SHORT_TEXT_LENGTH + _MAX_EDIT_DISTANCE)
            ).join(short_signatures, "_signature")
        )
        if right.where(length > SHORT_TEXT_LENGTH).isEmpty():
            return union_by_name(*candidates).drop("_signature")

        right = _with_segment_signatures(
            right.where(length > SHORT_TEXT_LENGTH), slack=0
        )
        segments = right.groupBy("_signature").agg(
            (F.count("*") > CROWD).alias("_is_crowded")
        )
        left, right = (
            scratch.keep(
                salted_join(side, segments, ["_signature"], ["_rest"]).distinct()
            )
            for side in (
                _with_segment_signatures(
                    left.where(length > SHORT_TEXT_LENGTH - _MAX_EDIT_DISTANCE),
                    slack=_MAX_EDIT_DISTANCE,
                ),
                right,
            )
        )
        selective_right = right.where("NOT _is_crowded").drop("_is_crowded", "_rest")
        candidates.append(
            salted_join(left, selective_right, ["_signature"], ["_rest"]).drop(
                "_is_crowded", "_rest"
            )
        )
        left, right = (
            side.where("_is_crowded").drop("_is_crowded") for side in (left, right)
        )


def _with_deletion_signatures(rows: DataFrame) -> DataFrame:
    # Deleting just past the end is a no-op, which yields the variants with fewer than two deletions.
    end = F.length("_rest") + 1
    return (
        rows.withColumn("_first", F.explode(F.sequence(F.lit(1), end)))
        .withColumn("_shortened", F.overlay("_rest", F.lit(""), "_first", 1))
        .withColumn("_second", F.explode(F.sequence("_first", end)))
        .withColumn(
            "_signature",
            F.xxhash64("_signature", F.overlay("_shortened", F.lit(""), "_second", 1)),
        )
        .drop("_rest", "_first", "_shortened", "_second")
    )


def _with_segment_signatures(rows: DataFrame, slack: int) -> DataFrame:
    """Hash and remove each substring that could be a segment of a string up to ``slack`` characters longer or shorter."""
    offsets = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    target_length = F.length("_rest") + F.col("_growth")
    segment_length = F.floor(target_length / (_MAX_EDIT_DISTANCE + 1)).cast("int")
    start = F.col("_third") * segment_length + F.col("_shift") + 1
    signature = F.xxhash64(
        "_signature", target_length, "_third", F.substr("_rest", start, segment_length)
    )
    return (
        rows.withColumn("_growth", offsets)
        .withColumn("_shift", offsets)
        .withColumn(
            "_third", F.explode(F.sequence(F.lit(0), F.lit(_MAX_EDIT_DISTANCE)))
        )
        .where(
            (start > 0)
            & (F.abs("_shift") + F.abs(F.col("_shift") + F.col("_growth")) <= slack)
        )
        .withColumns(
            {
                "_signature": signature,
                "_rest": F.overlay("_rest", F.lit(""), start, segment_length),
            }
        )
        .drop("_growth", "_shift", "_third")
    )
