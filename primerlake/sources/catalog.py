"""Expose lake tables through the SQL catalog without copying data."""

from __future__ import annotations

from primerlake.errors import LakeError
from primerlake.sources.discovery import find_tables
from primerlake.sources.files import FileSystemClient
from primerlake.sources.lake import Lake
from primerlake.sources.layout import BRONZE, CONTROL, QUARANTINE, SILVER, validate_name
from primerlake.sources.snapshots import SnapshotTable, read_folders


def publish_table(lake: Lake, table: SnapshotTable, database: str) -> str:
    """Point `<database>.<table>` at the latest snapshot and return the qualified name.

    The external table's location is updated in place, so it stays available unless a schema
    change requires dropping and recreating it. Files of older snapshots are retained.
    """
    spark = lake.spark
    fs = FileSystemClient(lake.spark)
    name = f"`{validate_name(database)}`.`{table.name}`"
    day = table.newest_day()
    snapshot = table.read(day)
    location = fs.qualified(table.folder(day))

    # Use a dedicated directory, because dropping a database deletes its directory.
    database_dir = fs.qualified(f"{lake.root}/{CONTROL.name}/catalog/{database}")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_literal(database_dir)}"
    )

    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise LakeError(
                f"{name} exists and is not an external table; it is left alone."
            )
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(location)}")
        spark.catalog.refreshTable(name)
        if spark.table(name).dtypes == snapshot.dtypes:
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, path=location, source="parquet", schema=snapshot.schema
    )
    return name


def register_views(lake: Lake) -> list[str]:
    """Register temp views for Bronze, Silver and quarantine tables and return their names.

    Each view is named `<area>_<table>` and reads the latest snapshot, or a log's committed batches.
    """
    view_names = []
    for area in (BRONZE, SILVER, QUARANTINE):
        for table in find_tables(lake, area):
            view_name = f"{area.name}_{table.name}"
            read_folders(lake.spark, table.current).createOrReplaceTempView(
                f"`{view_name}`"
            )
            view_names.append(view_name)
    return view_names


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
