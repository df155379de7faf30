"""Ordered, named validation rules that quarantine invalid rows instead of dropping them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each rejection reason to the condition that triggers it, as a Column or SQL expression.
Rules = Mapping[str, Column | str]


class ValidationResult(NamedTuple):
    """Approved and rejected rows. Each input row appears in exactly one of the two."""

    approved: DataFrame
    rejected: DataFrame


def first_matching_rule(rules: Rules) -> Column:
    """Return the name of the first rule whose condition is true, or null if none match."""
    reasons = [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, name)
        for name, condition in rules.items()
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def screen(rows: DataFrame, rules: Rules, reason_column: str) -> ValidationResult:
    """Split `rows` into approved and rejected, adding `reason_column` to rejected rows only."""
    reason = first_matching_rule(rules)
    return ValidationResult(
        approved=rows.filter(reason.isNull()),
        rejected=rows.filter(reason.isNotNull()).withColumn(reason_column, reason),
    )
