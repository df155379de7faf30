"""Enrich the indicator with external municipal data, such as income or school infrastructure.

External sources follow the standard ingestion path: Bronze stores the raw data, and Silver
conforms it to the municipality directory's keys and quarantines invalid rows. The values are
then joined to the indicator as model features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primerlake.domain import DIRECTORY, MUNICIPALITY_YEAR_KEY
from primerlake.functions.conditions import any_of
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.gold import INDICATOR
from primerlake.jobs.reporting import StageReport, stage
from primerlake.jobs.silver import add_processing_timestamp
from primerlake.operators.reshape import nans_as_nulls, union_all
from primerlake.operators.rules import Rules, ValidationResult, screen
from primerlake.plans.students import QUARANTINE_REASON_COLUMN
from primerlake.session import run_in_parallel
from primerlake.sources.lake import Lake
from primerlake.sources.snapshots import commit, read_latest_snapshots
from primerlake.sources.tables import Source

ENRICHED_INDICATOR = "indicador_enriquecido"
MUNICIPALITY_CODE_LENGTH = 7

EXTERNAL_SOURCE_RULES: Rules = {
    "chave_ilegivel": "id_municipio IS NULL OR ano IS NULL",
    "municipio_desconhecido": "known IS NULL",
    "valor_ilegivel": "unreadable",
    "valores_conflitantes": "conflicting",
}


@dataclass(frozen=True)
class ExternalSource:
    """An external table at municipality-year grain, described by its source column names.

    `features` maps each feature name in the lake to its source column.
    `withheld` lists the sentinel values that the publisher uses for missing data.
    """

    name: str
    source: Source
    municipality: str
    year: str
    features: Mapping[str, str]
    decimal_mark: str = "."
    withheld: Sequence[float] = ()


def conform_external_source(
    raw_df: DataFrame, config: ExternalSource, directory_df: DataFrame
) -> ValidationResult:
    """Return one row of typed features per year and municipality, along with the rejected rows.

    Municipality codes are left-padded with zeros. Duplicates whose non-null values match are
    merged. Conflicting duplicates are all rejected, since the correct one cannot be determined.
    """

    def trim_to_null(column: str) -> Column:
        return F.nullif(F.trim(F.col(column).cast("string")), F.lit(""))

    def parse_number(column: str) -> Column:
        return F.replace(
            trim_to_null(column), F.lit(config.decimal_mark), F.lit(".")
        ).try_cast("double")

    def parse_feature(column: str) -> Column:
        return F.when(
            ~parse_number(column).isin(list(config.withheld)), parse_number(column)
        )

    code = trim_to_null(config.municipality)
    feature_names = list(config.features)
    is_valid_code = code.rlike(rf"^\d{{1,{MUNICIPALITY_CODE_LENGTH}}}\z")
    parse_failures = [
        trim_to_null(c).isNotNull() & parse_number(c).isNull()
        for c in config.features.values()
    ]
    typed_df = nans_as_nulls(
        raw_df.select(
            trim_to_null(config.year).try_cast("bigint").alias("ano"),
            F.when(is_valid_code, F.lpad(code, MUNICIPALITY_CODE_LENGTH, "0")).alias(
                "id_municipio"
            ),
            *[
                parse_feature(column).alias(name)
                for name, column in config.features.items()
            ],
            any_of(parse_failures).alias("unreadable"),
            F.struct("*").alias("original"),
        )
    )
    has_conflict = any_of(F.min(name) != F.max(name) for name in feature_names).alias(
        "conflicting"
    )
    conflicts_df = (
        typed_df.filter("NOT unreadable")
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(has_conflict)
    )
    known_ids_df = directory_df.select("id_municipio", F.lit(True).alias("known"))
    flagged_df = typed_df.join(conflicts_df, MUNICIPALITY_YEAR_KEY, "left").join(
        known_ids_df, "id_municipio", "left"
    )
    valid_df, rejected_df = screen(
        flagged_df, EXTERNAL_SOURCE_RULES, QUARANTINE_REASON_COLUMN
    )
    merged_df = valid_df.groupBy(*MUNICIPALITY_YEAR_KEY).agg(
        *[F.min(name).alias(name) for name in feature_names]
    )
    return ValidationResult(
        merged_df, rejected_df.select("original.*", QUARANTINE_REASON_COLUMN)
    )


def ingest_external_sources(
    lake: Lake, sources: Sequence[ExternalSource], run_time: datetime | None = None
) -> list[StageReport]:
    """Ingest `sources` into Bronze and Silver. Requires the municipality directory in Bronze."""
    run_time = to_naive_utc(run_time)
    bronze_report = ingest_bronze(
        lake, {config.name: config.source for config in sources}, run_time
    )
    with stage("conform") as report:
        table_names = [DIRECTORY, *(config.name for config in sources)]
        directory_df, *snapshots = read_latest_snapshots(
            [lake.bronze(name) for name in table_names]
        )
        write_tasks = []
        for config, raw_df in zip(sources, snapshots, strict=True):
            tables = (lake.silver(config.name), lake.quarantine(config.name))
            for table, df in zip(
                tables,
                conform_external_source(raw_df, config, directory_df),
                strict=True,
            ):
                write_tasks.append(
                    partial(
                        table.stage,
                        add_processing_timestamp(df, run_time),
                        run_time.date(),
                    )
                )
        report.receipts = run_in_parallel(lake.spark, write_tasks)
        commit(report.receipts)
    return [bronze_report, report]


def join_features_as_of(
    indicator_df: DataFrame, feature_tables: Mapping[str, DataFrame], lag: int = 1
) -> DataFrame:
    """As-of join each indicator row to each table's latest features at least `lag` years old.

    `<name>_ano` holds the year of the matched features. The lag prevents leakage of data that was
    not yet published. All tables are unioned and sorted within each municipality in a single
    shuffle. Each table must have at most one row per municipality and year.
    """
    union_inputs = [
        indicator_df.select(*MUNICIPALITY_YEAR_KEY, F.struct("*").alias("_point"))
    ]
    for name, df in feature_tables.items():
        feature_struct = F.struct(
            F.col("ano").alias(f"{name}_ano"), *df.drop(*MUNICIPALITY_YEAR_KEY).columns
        )
        effective_year = (F.col("ano") + lag).alias("ano")
        union_inputs.append(
            df.select(effective_year, "id_municipio", feature_struct.alias(name))
        )
    window = Window.partitionBy("id_municipio").orderBy("ano")
    latest_features = [
        F.last(name, ignorenulls=True).over(window).alias(name)
        for name in feature_tables
    ]
    return (
        union_all(union_inputs)
        .select("_point", *latest_features)
        .filter("_point IS NOT NULL")
        .select("_point.*", *[f"{name}.*" for name in feature_tables])
    )


def enrich(
    lake: Lake, indicator_df: DataFrame, sources: Sequence[ExternalSource]
) -> DataFrame:
    """Join `indicator_df` to the features in each source's latest Silver snapshot."""
    snapshots = read_latest_snapshots([lake.silver(config.name) for config in sources])
    feature_tables = {
        config.name: df.select(*MUNICIPALITY_YEAR_KEY, *config.features)
        for config, df in zip(sources, snapshots, strict=True)
    }
    return join_features_as_of(indicator_df, feature_tables)


def build_enriched_indicator(
    lake: Lake, sources: Sequence[ExternalSource], run_time: datetime | None = None
) -> list[StageReport]:
    """Ingest `sources`, join their features to the indicator and write a separate Gold table."""
    run_time = to_naive_utc(run_time)
    reports = ingest_external_sources(lake, sources, run_time)
    with stage("enrich") as report:
        enriched_df = add_processing_timestamp(
            enrich(lake, lake.gold(INDICATOR).read(), sources), run_time
        )
        report.receipts = [
            lake.gold(ENRICHED_INDICATOR).write(enriched_df, run_time.date())
        ]
    return [*reports, report]
