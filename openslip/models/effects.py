"""Estimate brand and domain open rates, each adjusted for the mix of the other.

The model is a ridge regression, ``opened = mean + brand effect + domain effect``. Given the brand effects,
each domain effect has a closed form. Substituting it leaves one equation per brand, regardless of the number
of receipts and domains. The system is solved by conjugate gradients, with one Spark pass over the domains per
iteration. Only vectors with one value per brand are collected to the driver, and brand pairs are never materialised.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openslip.analytics.activity import with_open_metrics, with_recipient
from openslip.errors import ConvergenceError
from openslip.operators.frames import union_with_label
from openslip.operators.joins import salted_join
from openslip.operators.skew import find_hot_keys
from openslip.workspace import Scratch

_TOLERANCE = 1e-10
# Tolerance relative to the initial residual. For very large sums, floating-point precision allows no smaller error.
_ROUNDING_TOLERANCE = 1e-13
_MAX_ITERATIONS = 1000


def estimate_brand_domain_effects(
    receipts: DataFrame, opens: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return one row per brand and per domain, with its receipt count, opened count and ``adjusted_rate``."""
    scratch = Scratch(receipts.sparkSession, "effects")
    cells_df = scratch.keep(
        with_recipient(with_open_metrics(receipts, opens))
        .dropna(subset=["brand_id", "recipient"])
        .groupBy("brand_id", "domain")
        .agg(F.count("*").alias("receipts"), F.count_if("opened").alias("opened"))
    )
    system = _BrandNormalEquations(cells_df, penalty)
    fitted_df = system.cells_with(system.solve(), "brand_id")
    effects = {
        "brand": ("brand_id", F.max("effect")),
        "domain": ("domain", system.domain_effect("effect")),
    }
    rates_by_kind = {
        kind: fitted_df.groupBy(F.col(key).cast("string").alias("item")).agg(
            F.sum("receipts").alias("receipts"),
            F.sum("opened").alias("opened"),
            (system.mean + effect).alias("adjusted_rate"),
        )
        for kind, (key, effect) in effects.items()
    }
    return union_with_label("kind", rates_by_kind)


class _BrandNormalEquations:
    """The normal equations with the domain effects eliminated, over a table of brand-domain cells."""

    def __init__(self, cells_df: DataFrame, penalty: float):
        mean, cell_count = cells_df.agg(
            F.sum("opened") / F.sum("receipts"), F.count("*")
        ).first()
        self.mean = mean or 0.0
        self._penalty = penalty
        self._cells = cells_df.withColumn(
            "excess", F.col("opened") - self.mean * F.col("receipts")
        )
        self._hot = {
            key: find_hot_keys(cells_df, [key], at_most=cell_count)
            for key in ("brand_id", "domain")
        }

    def cells_with(self, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return salted_join(
            self._cells,
            lookup_df,
            [join_key],
            spread_by=["brand_id", "domain"],
            hot=self._hot[join_key],
        )

    def domain_effect(self, brand_effect_col: str) -> Column:
        """Return an aggregate expression for a domain's optimal effect, given a column of brand effects."""
        return (
            F.sum(F.col("excess") - F.col("receipts") * F.col(brand_effect_col))
            / self._damped_receipts()
        )

    def solve(self) -> DataFrame:
        spark = self._cells.sparkSession
        equations = self._rows().toArrow()
        brand_ids = equations["brand_id"].combine_chunks()
        rhs = equations["target"].to_numpy()
        diagonal = equations["diagonal"].to_numpy()
        brand_counts = F.collect_list(F.struct("brand_id", "receipts")).alias("own")
        with Scratch(spark, "domains") as scratch:
            domains = scratch.keep(
                self._cells.groupBy("domain").agg(
                    brand_counts, self._damped_receipts().alias("damped")
                )
            )
            effects, direction, residual, rho = (
                np.zeros(len(brand_ids)),
                np.zeros(len(brand_ids)),
                rhs,
                np.inf,
            )
            for _ in range(_MAX_ITERATIONS):
                # The penalty is a lower bound on the eigenvalues, so this bounds the error of every effect.
                if np.linalg.norm(residual) <= max(
                    _TOLERANCE * self._penalty,
                    _ROUNDING_TOLERANCE * np.linalg.norm(rhs),
                ):
                    return spark.createDataFrame(
                        pa.table({"brand_id": brand_ids, "effect": effects})
                    )
                previous_rho, rho = rho, residual @ (residual / diagonal)
                direction = residual / diagonal + rho / previous_rho * direction
                matvec = diagonal * direction - _project_through_domains(
                    domains, brand_ids, direction
                )
                step_size = rho / (direction @ matvec)
                effects, residual = (
                    effects + step_size * direction,
                    residual - step_size * matvec,
                )
        raise ConvergenceError(
            f"The brand effects did not settle in {_MAX_ITERATIONS} passes."
        )

    def _rows(self) -> DataFrame:
        """Return each brand's right-hand side, and its diagonal coefficient before domains are eliminated."""
        baseline_df = self._cells.groupBy("domain").agg(
            (F.sum("excess") / self._damped_receipts()).alias("alone")
        )
        rhs = F.sum(F.col("excess") - F.col("receipts") * F.col("alone"))
        by_brand = self.cells_with(baseline_df, "domain").groupBy("brand_id")
        return by_brand.agg(
            rhs.alias("target"), self._damped_receipts().alias("diagonal")
        )

    def _damped_receipts(self) -> Column:
        return F.sum("receipts") + self._penalty


def _project_through_domains(
    domains: DataFrame, brand_ids: pa.Array, values: np.ndarray
) -> np.ndarray:
    """Compute each domain's regularised mean of the brand values, then sum per brand, weighting both by receipts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(brand_ids))
        for batch in batches:
            batch_brand_ids, receipts = batch["own"].flatten().flatten()
            brand_indices = pc.index_in(batch_brand_ids, brand_ids).to_numpy()
            receipts = receipts.to_numpy()
            domain_indices = pc.list_parent_indices(batch["own"]).to_numpy()
            domain_means = (
                np.bincount(domain_indices, receipts * values[brand_indices])
                / batch["damped"].to_numpy()
            )
            sums += np.bincount(
                brand_indices, receipts * domain_means[domain_indices], len(brand_ids)
            )
        yield pa.record_batch({"place": np.arange(len(brand_ids)), "part": sums})

    partial_sums_df = domains.select("own", "damped").mapInArrow(
        sum_partition, "place long, part double"
    )
    return (
        partial_sums_df.groupBy("place")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("place")["sum"]
        .to_numpy()
    )
