"""Null-safe predicates. A null comparison would drop a row from both a filter and its negation."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_flag_set(flag_col: str) -> Column:
    """Return true where `flag_col` is exactly '1' and false otherwise, including for null."""
    return F.col(flag_col).eqNullSafe("1")


def meets_threshold(value_col: str, threshold: Column | float) -> Column:
    """Return true where `value_col` is at least `threshold`. Nulls evaluate to false."""
    return F.coalesce(F.col(value_col) >= threshold, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where any condition is true and false otherwise, including for empty input."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)
