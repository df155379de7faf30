"""Aggregates and rate calculations for the indicator.

A rate is represented as two additive sums, `soma_pesos` and `soma_pesos_alfabetizados`, which are
divided only in the final step. This allows map-side aggregation, state-level rollups and
incremental streaming updates without averaging rates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT_SUMS = ("soma_pesos", "soma_pesos_alfabetizados")


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator for counts, or null when the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def weight_sums(
    is_literate: Column, weight: Column | str = "peso_aluno"
) -> list[Column]:
    """Return the weight sums for all students and literate students, ignoring null weights."""
    weight = F.col(weight) if isinstance(weight, str) else weight
    total_col, literate_col = WEIGHT_SUMS
    return [
        total(weight).alias(total_col),
        total(F.when(is_literate, weight)).alias(literate_col),
    ]


def rate_from_sums() -> Column:
    """Compute the rate from the `weight_sums` columns, or null when the total weight is 0."""
    total_col, literate_col = WEIGHT_SUMS
    return F.try_divide(literate_col, total_col) * 100


def weighted_rate(is_literate: Column, weight: Column) -> Column:
    """Aggregate directly to a weighted rate, for results that need no further rollup."""
    return F.try_divide(total(F.when(is_literate, weight)), F.sum(weight)) * 100


def wilson_interval(
    proportion: Column, sample_size: Column, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds (Wilson, 1927), clamped to [0, 1]."""
    z2_over_n = z * z / sample_size
    centre = (proportion + z2_over_n / 2) / (1 + z2_over_n)
    margin = F.sqrt(z2_over_n * (proportion * (1 - proportion) + z2_over_n / 4)) / (
        1 + z2_over_n
    )
    return clamp(centre - margin, 0.0, 1.0), clamp(centre + margin, 0.0, 1.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
