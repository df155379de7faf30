"""Raking (Deming and Stephan, 1940): scale weights to match two sets of known marginal totals.

One margin has a level per unit and grows with the data; the other has a few strata. Given the
stratum factors, each unit's factor has a closed form, so only the stratum factors are iterated.
Each iteration is one aggregation over the units, with no join or lineage growth. Newton's method
converges in a few iterations, whereas iterative proportional fitting can take hundreds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.errors import NotConverged
from primerlake.functions.measures import total
from primerlake.session import materialize


class Raking(NamedTuple):
    """The result of `rake`. `factors` has one row per unit and stratum with its weight `factor`."""

    factors: DataFrame
    iterations: int
    error: float


def rake(
    cells_df: DataFrame,
    unit_col: str,
    stratum_col: str,
    strata: Sequence[str],
    weight_col: str,
    population_col: str,
    tolerance: float = 1e-9,
    max_iterations: int = 50,
) -> Raking:
    """Compute factors that scale the weights to the population total of each unit and stratum.

    `cells_df` must have one row per unit and stratum, with positive weight and population. Raises
    `NotConverged` if any stratum's relative error exceeds `tolerance` after `max_iterations`.
    """

    def sum_by_stratum(column: str):
        sums = [
            total(F.when(F.col(stratum_col) == level, F.col(column)))
            for level in strata
        ]
        return F.array(*sums).cast("array<double>")

    units_df = materialize(
        cells_df.groupBy(unit_col).agg(
            sum_by_stratum(weight_col).alias("weights"),
            sum_by_stratum(population_col).alias("wanted"),
            F.sum(population_col).alias("size"),
        )
    )
    log_factors, error = np.zeros(len(strata)), np.inf
    for iteration in range(1, max_iterations + 1):
        fitted_df = _fit_units(units_df, np.exp(log_factors))
        target, actual, overlap = _compute_margins(fitted_df, len(strata))
        error = float(np.max(np.abs(actual - target) / np.where(target > 0, target, 1)))
        if error <= tolerance:
            return Raking(
                _compute_cell_factors(fitted_df, unit_col, stratum_col, strata),
                iteration,
                error,
            )
        log_factors += _damped_newton_step(np.diag(actual) - overlap, target - actual)
    raise NotConverged(
        f"Raking is still off by {error:.3g} after {max_iterations} iterations."
    )


def _fit_units(units_df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add `fitted`: each unit's size, allocated to strata in proportion to its scaled weights."""
    scaled = [
        F.col("weights")[index] * float(factor) for index, factor in enumerate(factors)
    ]
    unit_factor = F.col("size") / sum(scaled[1:], scaled[0])
    return units_df.withColumn(
        "fitted", F.array(*[weight * unit_factor for weight in scaled])
    )


def _compute_margins(units_df: DataFrame, num_strata: int) -> list[np.ndarray]:
    """Return target and fitted totals per stratum, and the pairwise overlap for the Jacobian."""
    fitted = [F.col("fitted")[index] for index in range(num_strata)]
    margins_df = units_df.agg(
        F.array(*[total(F.col("wanted")[index]) for index in range(num_strata)]),
        F.array(*[total(value) for value in fitted]),
        F.array(
            *[F.array(*[total(a * b / F.col("size")) for b in fitted]) for a in fitted]
        ),
    )
    return [np.array(values) for values in margins_df.first()]


def _damped_newton_step(jacobian: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Compute a Newton step with logarithmic damping to prevent overshooting.

    Scaling all strata by the same factor has no effect, so the system is singular by construction.
    """
    step = np.linalg.lstsq(jacobian, residual, rcond=1e-10)[0]
    step -= step.mean()
    step_size = np.ptp(step)
    return step * np.log1p(step_size) / step_size if step_size else step


def _compute_cell_factors(
    units_df: DataFrame, unit_col: str, stratum_col: str, strata: Sequence[str]
) -> DataFrame:
    cells = F.arrays_zip(F.lit(list(strata)).alias(stratum_col), "weights", "fitted")
    return (
        units_df.select(unit_col, F.inline(cells))
        .filter("weights > 0")
        .select(unit_col, stratum_col, F.expr("fitted / weights").alias("factor"))
    )
