"""Gold job: build the indicator table from Silver only and publish it to the catalog on success."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from primerlake.domain import (
    ESTIMATE_YEAR,
    ESTIMATED,
    OFFICIAL,
    MUNICIPALITY_YEAR_KEY,
    RESULT_YEAR,
    RESULTS,
    STUDENTS,
)
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.reporting import StageReport, stage
from primerlake.jobs.silver import (
    estimate_table_name,
    add_processing_timestamp,
    target_table_name,
)
from primerlake.operators.checks import require_row_count_match, require_many_to_one
from primerlake.operators.reshape import union_all
from primerlake.plans.indicator import build_indicator
from primerlake.plans.networks import filter_public_totals
from primerlake.plans.students import municipal_measures
from primerlake.plans.targets import current_targets
from primerlake.session import run_in_parallel
from primerlake.sources.catalog import publish_table
from primerlake.sources.inventory import inventory_report, require_inventory
from primerlake.sources.lake import Lake
from primerlake.sources.layout import SILVER
from primerlake.sources.snapshots import commit, require_tables

DATABASE = "gold"
INDICATOR = "indicador_municipio"

FURTHEST_BELOW_TARGET_SQL = """
SELECT id_municipio, nome, sigla_uf, taxa, meta_taxa, distancia_meta, percentual_participacao,
       CAST(_processing_timestamp AS DATE) AS data_processamento
FROM IDENTIFIER(:indicator)
WHERE ano = :year AND distancia_meta IS NOT NULL
ORDER BY distancia_meta, id_municipio
LIMIT :count
"""


def build_gold(
    lake: Lake,
    run_time: datetime | None = None,
    year: int = ESTIMATE_YEAR,
    database: str = DATABASE,
    expected_rows: Mapping[str, int] | None = None,
) -> StageReport:
    """Write and publish the indicator for the UTC date of `run_time`, using estimates for `year`.

    `expected_rows` maps Silver tables to row counts. If any table is missing or its count differs,
    the stage reports every mismatch and fails before computing or writing anything.
    """
    with stage("gold") as report:
        if expected_rows:
            require_inventory(inventory_report(lake, expected_rows, SILVER))
        write_gold(lake, report, to_naive_utc(run_time), year)
        report.figures["published_as"] = publish_table(
            lake, lake.gold(INDICATOR), database
        )
    return report


def write_gold(
    lake: Lake,
    report: StageReport,
    run_time: datetime,
    year: int,
    silver_date: date | None = None,
    measures_df: DataFrame | None = None,
) -> None:
    """Write the indicator from the Silver snapshots for `silver_date` (default: latest).

    The snapshot is committed only if its row count matches Silver's distinct municipality-year
    keys. Pass `measures_df` to reuse measures already computed from the same student snapshot.
    """
    table_names = [
        RESULTS,
        STUDENTS,
        estimate_table_name(year),
        target_table_name("municipio"),
    ]
    input_tables = [lake.silver(name) for name in table_names]
    require_tables(input_tables)
    reads = [
        partial(table.read, silver_date)
        for table in input_tables
        if table.name != STUDENTS
    ]
    results_df, estimates_df, targets_df = run_in_parallel(lake.spark, reads)
    if measures_df is None:
        measures_df = municipal_measures(lake.silver(STUDENTS).read(silver_date))

    key_dfs = [
        df.select(*MUNICIPALITY_YEAR_KEY)
        for df in (filter_public_totals(results_df), estimates_df)
    ]
    keys_df = union_all(key_dfs).distinct()
    require_many_to_one(
        keys_df,
        current_targets(targets_df),
        MUNICIPALITY_YEAR_KEY,
        "Joining the targets",
    )
    metrics = Observation()
    indicator_df = build_indicator(
        results_df, measures_df, estimates_df, targets_df
    ).observe(
        metrics,
        *[
            F.count_if(F.col("origem") == name).alias(name)
            for name in (OFFICIAL, ESTIMATED)
        ],
        F.count("meta_taxa").alias("with_target"),
    )
    write = partial(
        lake.gold(INDICATOR).stage,
        add_processing_timestamp(indicator_df, run_time),
        run_time.date(),
    )
    write_result, expected_count = run_in_parallel(lake.spark, [write, keys_df.count])
    report.receipts = [write_result]
    require_row_count_match("The series", expected_count, write_result.expected_rows)
    commit(report.receipts)
    report.figures.update(metrics.get)


def query_furthest_below_target(
    spark: SparkSession,
    year: int = RESULT_YEAR,
    count: int = 5,
    database: str = DATABASE,
) -> DataFrame:
    """Query the published table for the municipalities furthest below target."""
    query_params = {
        "indicator": f"`{database}`.{INDICATOR}",
        "year": year,
        "count": count,
    }
    return spark.sql(FURTHEST_BELOW_TARGET_SQL, args=query_params)
