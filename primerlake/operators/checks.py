"""Data quality checks and assertions.

Checks return a small report and never raise. Pass a report to `require_checks_passed` to fail
the job on a failed check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.errors import CheckFailed
from primerlake.functions.measures import total

MAX_FAILURE_EXAMPLES = 20


class Expectation(NamedTuple):
    """A row-level rule: `applies` selects the rows to check and `broken` flags violations."""

    applies: Column
    broken: Column


def require_none(offenders: DataFrame, problem: str) -> None:
    """Raise `CheckFailed` with `problem` and example rows if `offenders` is not empty."""
    examples = offenders.take(MAX_FAILURE_EXAMPLES)
    if examples:
        raise CheckFailed(f"{problem}: {[row.asDict() for row in examples]}")


def require_checks_passed(
    report_df: DataFrame, condition: Column | None = None
) -> None:
    """Raise `CheckFailed` unless every row meets `condition` (default: the `passed` column)."""
    condition = F.col("passed") if condition is None else condition
    require_none(report_df.filter(~condition.eqNullSafe(True)), "Failed checks")


def require_row_count_match(
    subject: str, input_count: int, *output_counts: int
) -> None:
    """Raise `CheckFailed` unless `output_counts` sum to `input_count`."""
    if sum(output_counts) != input_count:
        raise CheckFailed(
            f"{subject}: {input_count} rows went in but {sum(output_counts)} came out."
        )


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in `copies`."""
    return rows.groupBy(*keys).agg(F.count("*").alias("copies")).filter("copies > 1")


def require_unique(rows: DataFrame, keys: Sequence[str], subject: str) -> None:
    """Raise `CheckFailed` if any key is duplicated."""
    require_none(
        find_duplicate_keys(rows, keys), f"{subject} repeats {', '.join(keys)}"
    )


def require_many_to_one(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], subject: str
) -> None:
    """Raise `CheckFailed` if joining `lookup` would fan out `rows`.

    Unmatched duplicate keys are allowed. `rows` is only scanned if `lookup` has duplicate keys.
    """
    duplicates_df = find_duplicate_keys(lookup, keys)
    if not duplicates_df.isEmpty():
        keys_df = rows.select(*keys).distinct()
        require_none(
            duplicates_df.join(keys_df, list(keys), "left_semi"),
            f"{subject} multiplies rows",
        )


def cardinality_report(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report how a left join would change the row count, using per-key counts.

    The row-level join is never run, so the cost does not depend on its fan-out.
    """
    left_df = rows.groupBy(*keys).agg(F.count("*").alias("row_count"))
    right_df = (
        lookup.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("matches"))
    )
    return (
        left_df.join(right_df, list(keys), "full")
        .agg(
            total("row_count").alias("rows_before"),
            total(F.expr("row_count * coalesce(matches, 1)")).alias("rows_after"),
            F.count_if(F.col("matches") > 1).alias("repeated_keys"),
        )
        .withColumn("passed", F.expr("rows_after = rows_before"))
    )


def orphan_report(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count child keys and rows with no matching parent. Null keys are not counted as orphans."""
    parent_keys_df = parent_df.select(key).distinct().withColumn("known", F.lit(True))
    is_orphan = F.col(key).isNotNull() & F.col("known").isNull()
    row_count = F.col("count")
    return (
        child_df.groupBy(key)
        .count()
        .join(parent_keys_df, key, "left")
        .agg(
            F.count(key).alias("distinct_keys"),
            F.count_if(is_orphan).alias("orphan_keys"),
            total(F.when(is_orphan, row_count)).alias("orphan_rows"),
            total(F.when(F.col(key).isNull(), row_count)).alias("null_key_rows"),
        )
    )


def expectation_report(
    rows: DataFrame, expectations: Mapping[str, Expectation]
) -> DataFrame:
    """Count checked rows and violations for each expectation in a single scan."""
    results = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(applies).alias("checked_rows"),
            F.count_if(applies & is_violation).alias("violations"),
        )
        for name, (applies, is_violation) in expectations.items()
    ]
    report_df = rows.agg(F.array(*results).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return report_df.withColumn("passed", F.col("violations") == 0)
