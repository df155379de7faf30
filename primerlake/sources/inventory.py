"""Storage usage reports and row count reconciliation between pipeline stages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.errors import CheckFailed
from primerlake.functions.measures import total, sum_columns
from primerlake.operators.reshape import union_with_label, union_all
from primerlake.session import create_local_df
from primerlake.sources.discovery import find_tables
from primerlake.sources.files import group_by_base_path
from primerlake.sources.lake import Lake
from primerlake.sources.layout import BRONZE, Area
from primerlake.sources.snapshots import DIVERGED, RECONCILED

MISSING = "MISSING"
TOTAL = "total"
COMPACTED_DAY_LABEL = "compacted"
USAGE_COLUMNS = ("row_count", "file_count", "size_bytes")


class InventoryMismatch(CheckFailed):
    """Raised when the listed `tables` are missing or have unexpected row counts."""

    def __init__(self, mismatches: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name} {reason}" for name, reason in mismatches.items())
        )
        self.tables = list(mismatches)


def inventory_report(
    lake: Lake, expected_rows: Mapping[str, int], area: Area = BRONZE
) -> DataFrame:
    """Compare the row count of each named table's latest snapshot with its expected count."""

    def count_stored_rows(name: str) -> DataFrame:
        table = lake.table(area, name)
        if not table.exists():
            return create_local_df(lake.spark, [(None,)], "stored_rows bigint")
        return table.read().agg(F.count("*").alias("stored_rows"))

    counts = {
        name: count_stored_rows(name).select(
            F.lit(row_count).cast("bigint").alias("expected_rows"), "*"
        )
        for name, row_count in expected_rows.items()
    }
    status = (
        F.when(F.col("stored_rows").isNull(), MISSING)
        .when(F.expr("stored_rows = expected_rows"), RECONCILED)
        .otherwise(DIVERGED)
    )
    return union_with_label("table_name", counts).withColumn("status", status)


def require_inventory(report: DataFrame) -> None:
    """Raise `InventoryMismatch` if an `inventory_report` has missing or mismatched tables."""
    mismatches = {
        row.table_name: f"{row.status}: {row.stored_rows or 0} of {row.expected_rows} rows stored"
        for row in sorted(report.filter(F.col("status") != RECONCILED).collect())
    }
    if mismatches:
        raise InventoryMismatch(mismatches)


def storage_report(lake: Lake, area: Area = BRONZE) -> DataFrame:
    """Report rows, data files and bytes per table and day in `area`, with table and grand totals.

    Tables and days are discovered from the directory structure; incomplete writes are excluded.
    Compacted log files span multiple days and are listed under "compacted".
    """
    schema = "table_name string, load_day string, " + ", ".join(
        f"{c} bigint" for c in USAGE_COLUMNS
    )
    usage_dfs = [create_local_df(lake.spark, [], schema)]
    for table in find_tables(lake, area):
        for base_path, folders in group_by_base_path(table.folders).items():
            usage_df = _usage_by_day(lake, base_path, folders, table.day_column)
            usage_dfs.append(usage_df.withColumn("table_name", F.lit(table.name)))
    report = (
        union_all(usage_dfs)
        .rollup("table_name", "load_day")
        .agg(*sum_columns(USAGE_COLUMNS))
    )
    return report.fillna(TOTAL, ["table_name", "load_day"])


def _usage_by_day(
    lake: Lake, base_path: str, folders: list[str], day_column: str
) -> DataFrame:
    """Compute daily usage from Parquet footers and file listings, without decoding any columns."""
    day = (
        F.lit(COMPACTED_DAY_LABEL)
        if folders == [base_path]
        else F.col(day_column).cast("string")
    )
    day = day.alias("load_day")
    rows_df = (
        lake.spark.read.schema(f"{day_column} date")
        .option("basePath", base_path)
        .parquet(*folders)
    )
    files_df = (
        lake.spark.read.option("basePath", base_path).format("binaryFile").load(folders)
    )
    return union_all(
        [
            rows_df.groupBy(day).agg(F.count("*").alias("row_count")),
            files_df.groupBy(day).agg(
                F.count("*").alias("file_count"), total("length").alias("size_bytes")
            ),
        ]
    )
