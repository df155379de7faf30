"""Queries that compare literacy results with targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MUNICIPAL_TARGETS,
    GEO_KEYS,
    RESULTS,
    STUDENTS,
    TARGET_SOURCES,
)
from primerlake.operators.reshape import union_with_label
from primerlake.plans.curated import Curated
from primerlake.plans.indicator import compare_to_targets, with_measures
from primerlake.plans.places import with_location
from primerlake.plans.targets import location_label
from primerlake.queries import blocks
from primerlake.queries.blocks import union_sql
from primerlake.queries.inputs import read_tables
from primerlake.reports import attainment, targets


def furthest_from_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten municipalities that were furthest below their target last year."""
    table_names = (RESULTS, MUNICIPAL_TARGETS, DIRECTORY, STUDENTS, DICTIONARY)
    tables = Curated.from_folder(spark, data_dir, *table_names)
    attainment_df = compare_to_targets(tables.official, tables.targets)
    enriched_df = with_location(attainment_df, tables.directory, "nome", "sigla_uf")
    return attainment.largest_gaps_with_measures(
        enriched_df, tables.students.approved
    ).select(
        "rank_no",
        "id_municipio",
        "nome",
        "sigla_uf",
        "taxa",
        "meta_taxa",
        "distancia_meta",
        "percentual_participacao",
    )


_GAPS = f"""(
    SELECT *, taxa - meta_taxa AS distancia_meta
    FROM {blocks.OFFICIAL_POINTS} JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)
    LEFT JOIN {blocks.MEASURES} USING (ano, id_municipio)
    WHERE ano = 2024 AND distancia_meta IS NOT NULL)"""

FURTHEST_FROM_TARGET_SQL = f"""
SELECT row_number() OVER (ORDER BY distancia_meta, id_municipio) AS rank_no,
       id_municipio, nome, sigla_uf, taxa, meta_taxa, distancia_meta, percentual_participacao
FROM {_GAPS} LEFT JOIN diretorio_municipio USING (id_municipio)
QUALIFY rank_no <= 10"""


def gap_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify municipalities below target as having a learning or a measurement problem."""
    tables = Curated.from_folder(
        spark, data_dir, RESULTS, MUNICIPAL_TARGETS, STUDENTS, DICTIONARY
    )
    attainment_df = with_measures(
        compare_to_targets(tables.official, tables.targets), tables.measures
    )
    return attainment.gap_triage(attainment_df)


GAP_TRIAGE_SQL = f"""
SELECT id_municipio, taxa, distancia_meta, percentual_participacao, taxa_ajustada,
       round(taxa - taxa_ajustada, 6) AS uncertainty,
       CASE WHEN percentual_participacao IS NULL THEN 'unknown'
            WHEN percentual_participacao < 80 THEN 'measurement' ELSE 'learning' END AS problem
FROM {_GAPS} WHERE distancia_meta < 0"""


def attainment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipalities with a target per year, and how many met or missed it."""
    tables = Curated.from_folder(spark, data_dir, RESULTS, MUNICIPAL_TARGETS)
    return attainment.attainment_summary(
        compare_to_targets(tables.official, tables.targets)
    )


ATTAINMENT_SUMMARY_SQL = f"""
SELECT ano, count(*) AS municipalities, count(meta_taxa) AS with_target,
       count(*) FILTER (taxa >= meta_taxa) AS met, with_target - met AS missed,
       100 * with_target / municipalities AS coverage_pct,
       100 * met / nullif(with_target, 0) AS met_pct
FROM {blocks.OFFICIAL_POINTS} LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)
GROUP BY ano"""


def verdict_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count time series points by year, source and attainment flag, including null flags."""
    tables = Curated.from_folder(
        spark, data_dir, RESULTS, MUNICIPAL_TARGETS, EVENTS, DICTIONARY
    )
    return attainment.verdict_breakdown(
        compare_to_targets(tables.series, tables.targets)
    )


VERDICT_BREAKDOWN_SQL = f"""
SELECT ano, origem,
       CASE WHEN origem = 'oficial_inep' AND meta_taxa IS NOT NULL
            THEN coalesce(taxa >= meta_taxa, false) END AS atingiu_meta,
       count(*) AS row_count, count(meta_taxa) AS with_target
FROM {blocks.SERIES} LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio) GROUP BY ALL"""


def vintage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current target vintage and its coverage at each geographic grain."""
    tables = Curated.from_folder(spark, data_dir, *TARGET_SOURCES.values())
    summaries = {
        grain: targets.vintage_summary(tables.targets_of(grain), geo_keys)
        for grain, geo_keys in GEO_KEYS.items()
    }
    return union_with_label("grain", summaries)


VINTAGE_SUMMARY_SQL = union_sql(
    f"""SELECT '{grain}' AS grain, ano_referencia AS vintage, count(DISTINCT place) AS places,
               count(*) AS target_rows, count(meta_taxa) AS filled_targets,
               min(ano_meta) AS first_target_year, max(ano_meta) AS last_target_year
        FROM {relation} WHERE in_force GROUP BY ano_referencia"""
    for grain, relation in blocks.TARGETS_BY_GRAIN.items()
)


def missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities with a result but no target, labelled as dropped or never agreed."""
    tables = Curated.from_folder(spark, data_dir, RESULTS, MUNICIPAL_TARGETS, DIRECTORY)
    return targets.missing_targets(tables.official, tables.targets, tables.directory)


MISSING_TARGETS_SQL = f"""
SELECT id_municipio, nome, sigla_uf, taxa AS taxa_alfabetizacao,
       if(id_municipio IN (SELECT id_municipio FROM meta_alfabetizacao_municipio),
          'dropped', 'never_agreed') AS cause
FROM {blocks.OFFICIAL_POINTS} LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)
LEFT JOIN diretorio_municipio USING (id_municipio)
WHERE ano = 2024 AND meta_taxa IS NULL"""


def missing_target_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight states with the most municipalities that have a result but no target."""
    return targets.top_states_by_municipality_count(missing_targets(spark, data_dir))


STATES_MISSING_TARGETS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, sigla_uf) AS rank_no, sigla_uf,
       count(*) AS municipalities
FROM ({MISSING_TARGETS_SQL}) WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf QUALIFY rank_no <= 8"""


def target_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to municipal targets between the two latest vintages."""
    return targets.target_revisions(
        Curated.from_folder(spark, data_dir, MUNICIPAL_TARGETS).targets
    )


TARGET_REVISIONS_SQL = f"""
WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY ano_referencia DESC) AS age
    FROM {blocks.TARGETS_BY_GRAIN["municipio"]})
SELECT place AS id_municipio, ano_meta, a.meta_taxa AS old_target, b.meta_taxa AS new_target,
       CASE WHEN old_target IS NULL THEN 'added' WHEN new_target IS NULL THEN 'removed'
            WHEN new_target > old_target THEN 'raised' ELSE 'lowered' END AS revision,
       new_target - old_target AS change_points
FROM (FROM aged WHERE age = 2) a FULL JOIN (FROM aged WHERE age = 1) b USING (place, ano_meta)
WHERE old_target IS DISTINCT FROM new_target AND EXISTS (FROM aged WHERE age = 2)"""


def state_national_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed state and national rates with the current targets for each year."""
    grains = ("uf", "pais")
    tables = read_tables(spark, data_dir, *(TARGET_SOURCES[grain] for grain in grains))
    attainment_by_grain = {}
    for grain in grains:
        geo_keys = GEO_KEYS[grain]
        df = attainment.compare_observed_to_targets(
            tables[TARGET_SOURCES[grain]], geo_keys
        )
        attainment_by_grain[grain] = df.select(
            location_label(grain, geo_keys), *df.drop(*geo_keys).columns
        )
    return union_with_label("grain", attainment_by_grain)


STATE_AND_NATIONAL_ATTAINMENT_SQL = union_sql(
    f"""SELECT '{grain}' AS grain, {location_expr} AS place, ano,
               {blocks.number_sql("taxa_alfabetizacao")} AS taxa,
               {blocks.number_sql("percentual_participacao")} AS percentual_participacao,
               meta_taxa, taxa - meta_taxa AS distancia_meta,
               CASE WHEN meta_taxa IS NOT NULL
                    THEN coalesce(taxa >= meta_taxa, false) END AS atingiu_meta
        FROM meta_alfabetizacao_{grain} LEFT JOIN {blocks.TARGETS_BY_GRAIN[grain]} t
            ON t.place = {location_expr} AND ano_meta = ano AND in_force"""
    for grain, location_expr in [("uf", "sigla_uf"), ("pais", "'pais'")]
)


def on_track_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each estimate is on track, for municipalities with a target and enough events."""
    tables = Curated.from_folder(
        spark, data_dir, EVENTS, DICTIONARY, MUNICIPAL_TARGETS, DIRECTORY
    )
    return attainment.on_track(tables.described_estimates)


ON_TRACK_SQL = f"""
SELECT id_municipio, nome, sigla_uf, alunos_no_fluxo, taxa_estimada, meta_taxa,
       coalesce(taxa_estimada >= meta_taxa, false) AS no_rumo
FROM {blocks.ESTIMATES} JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)
LEFT JOIN diretorio_municipio USING (id_municipio)
WHERE alunos_no_fluxo >= 20 AND meta_taxa IS NOT NULL"""


def on_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the estimates eligible for comparison with a target, and how many are on track."""
    return attainment.on_track_summary(on_track_estimates(spark, data_dir))


ON_TRACK_SUMMARY_SQL = f"""
SELECT count(*) AS qualifying, count(*) FILTER (no_rumo) AS on_track,
       100 * on_track / nullif(qualifying, 0) AS on_track_pct
FROM ({ON_TRACK_SQL})"""
