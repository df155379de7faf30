"""Data quality checks for keys, joins, codes, nulls and published rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MUNICIPAL_TARGETS,
    RESULTS,
    STATE_RESULTS,
    STUDENTS,
)
from primerlake.operators.checks import cardinality_report, orphan_report
from primerlake.operators.profiling import group_counts
from primerlake.operators.reshape import union_with_label
from primerlake.operators.revisions import filter_latest_version
from primerlake.operators.rules import first_matching_rule
from primerlake.plans.curated import Curated
from primerlake.plans.students import (
    QUALITY_RULES,
    QUARANTINE_REASON_COLUMN,
    flag_presence,
)
from primerlake.queries import blocks
from primerlake.queries.blocks import union_sql
from primerlake.queries.inputs import read_table, read_tables, build_silver_lake
from primerlake.reports import audits, reconciliation
from primerlake.reports.stored import run_report

# Maps each table to the parent table referenced by its `id_municipio` foreign key.
PARENT_TABLES = {
    RESULTS: DIRECTORY,
    STUDENTS: DIRECTORY,
    EVENTS: DIRECTORY,
    MUNICIPAL_TARGETS: RESULTS,
}

CODED_COLUMNS = {
    STUDENTS: ("serie", "rede", "presenca", "preenchimento_caderno", "alfabetizado"),
    STATE_RESULTS: ("rede",),
    RESULTS: ("rede",),
    EVENTS: ("rede",),
}


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lookup join between the sources for row fan-out."""
    table_names = (RESULTS, STUDENTS, EVENTS, DIRECTORY, DICTIONARY, MUNICIPAL_TARGETS)
    tables = read_tables(spark, data_dir, *table_names)
    results, students, events, directory, dictionary, targets = tables.values()
    networks = dictionary.filter(f"id_tabela = '{STUDENTS}' AND nome_coluna = 'rede'")
    municipality_key = ["id_municipio"]
    lookups = {
        "results_directory": (results, directory, municipality_key),
        "events_directory": (events, directory, municipality_key),
        "results_all_vintages": (results, targets, municipality_key),
        "results_current_vintage": (
            results,
            filter_latest_version(targets, "ano"),
            municipality_key,
        ),
        "students_dictionary": (
            students,
            networks.selectExpr("chave AS rede"),
            ["rede"],
        ),
    }
    return union_with_label(
        "lookup_name",
        {name: cardinality_report(*join) for name, join in lookups.items()},
    )


_LATEST_VINTAGE = "(FROM meta_alfabetizacao_municipio QUALIFY ano = max(ano) OVER ())"
_NETWORK_ENTRIES = """(
    SELECT chave AS rede FROM dicionario WHERE id_tabela = 'alunos' AND nome_coluna = 'rede')"""

JOIN_CARDINALITY_SQL = union_sql(
    f"""SELECT *, rows_after = rows_before AS passed FROM (
        SELECT '{name}' AS lookup_name, (SELECT count(*) FROM {table}) AS rows_before,
               (SELECT count(*) FROM {table} LEFT JOIN {lookup} USING ({key})) AS rows_after,
               (SELECT count({key}) FROM (
                    SELECT {key} FROM {lookup} GROUP BY {key} HAVING count(*) > 1)
               ) AS repeated_keys)"""
    for name, table, lookup, key in [
        ("results_directory", "municipio", "diretorio_municipio", "id_municipio"),
        (
            "events_directory",
            "eventos_resultado_aluno",
            "diretorio_municipio",
            "id_municipio",
        ),
        (
            "results_all_vintages",
            "municipio",
            "meta_alfabetizacao_municipio",
            "id_municipio",
        ),
        ("results_current_vintage", "municipio", _LATEST_VINTAGE, "id_municipio"),
        ("students_dictionary", "alunos", _NETWORK_ENTRIES, "rede"),
    ]
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the municipality codes in each table that are missing from its parent table."""
    tables = read_tables(spark, data_dir, *PARENT_TABLES, DIRECTORY)
    reports = {
        child: orphan_report(tables[child], tables[parent], "id_municipio").selectExpr(
            f"'{parent}' AS parent_table", "*"
        )
        for child, parent in PARENT_TABLES.items()
    }
    return union_with_label("child_table", reports)


ORPHAN_KEYS_SQL = union_sql(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table,
               count(DISTINCT id_municipio) AS distinct_keys,
               count(DISTINCT id_municipio) FILTER (NOT known) AS orphan_keys,
               count(id_municipio) FILTER (NOT known) AS orphan_rows,
               count(*) - count(id_municipio) AS null_key_rows
        FROM (SELECT id_municipio,
                     EXISTS (FROM {parent} p WHERE p.id_municipio = c.id_municipio) AS known
              FROM {child} c)""" for child, parent in PARENT_TABLES.items()
)


def repeated_student_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student keys within a year, distinguishing exact duplicates from conflicts."""
    return audits.repeated_students(read_table(spark, data_dir, STUDENTS))


REPEATED_STUDENTS_SQL = f"""
SELECT ano, id_aluno, count(*) AS row_count, count(DISTINCT s) AS versions,
       versions > 1 AS conflicting, min(proficiencia) AS min_score, max(proficiencia) AS max_score
FROM {blocks.ALL_STUDENTS} s GROUP BY ano, id_aluno HAVING count(*) > 1"""


def code_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per code in each coded column and flag whether the code has a dictionary label."""
    tables = read_tables(spark, data_dir, *CODED_COLUMNS, DICTIONARY)
    return audits.code_labels(tables, CODED_COLUMNS, tables[DICTIONARY])


CODE_LABELS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS code,
               valor AS label, count(*) AS row_count, valor IS NOT NULL AS translated
        FROM {table} LEFT JOIN (SELECT DISTINCT * FROM dicionario)
            ON chave = {column} AND nome_coluna = '{column}'
            AND id_tabela = if('{table}' IN ('uf', 'municipio'), 'uf', 'alunos')
        GROUP BY {column}, valor"""
    for table, columns in CODED_COLUMNS.items()
    for column in columns
)


def presence_score_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate attendance against null scores and count score/weight null mismatches."""
    return audits.presence_against_score(read_table(spark, data_dir, STUDENTS))


PRESENCE_AGAINST_SCORE_SQL = f"""
SELECT count(*) FILTER (presente AND proficiencia IS NOT NULL) AS present_scored,
       count(*) FILTER (presente AND proficiencia IS NULL) AS present_unscored,
       count(*) FILTER (NOT presente AND proficiencia IS NOT NULL) AS absent_scored,
       count(*) FILTER (NOT presente AND proficiencia IS NULL) AS absent_unscored,
       count(*) FILTER ((proficiencia IS NULL) != (peso_aluno IS NULL)) AS weight_score_mismatch
FROM {blocks.ALL_STUDENTS}"""


def screening_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students by year, attendance and quarantine reason (null for valid records)."""
    students = flag_presence(read_table(spark, data_dir, STUDENTS))
    students_with_reason = students.withColumn(
        QUARANTINE_REASON_COLUMN, first_matching_rule(QUALITY_RULES)
    )
    return group_counts(
        students_with_reason, "ano", "presente", QUARANTINE_REASON_COLUMN
    )


SCREENING_COUNTS_SQL = f"""
SELECT ano, presente,
       CASE WHEN presente != (proficiencia IS NOT NULL)
            THEN if(presente, 'presente_sem_nota', 'ausente_com_nota') END AS motivo_quarentena,
       count(*) AS row_count
FROM {blocks.ALL_STUDENTS} GROUP BY ALL"""


def anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students present without a score: overall, by year and network, and by outcome."""
    curated = Curated.from_folder(spark, data_dir, STUDENTS, DICTIONARY)
    anomaly_condition = QUALITY_RULES["presente_sem_nota"]
    return audits.anomaly_profile(
        curated.raw[STUDENTS], curated.networks, anomaly_condition
    )


ANOMALY_PROFILE_SQL = f"""
SELECT CASE WHEN grouping(ano) = 0 THEN 'year_network'
            WHEN grouping(alfabetizado) = 0 THEN 'outcome' ELSE 'total' END AS breakdown,
       ano, rede_nome, alfabetizado, count(*) AS row_count,
       100 * count(*) / (SELECT nullif(count(*), 0) FROM alunos) AS share_pct,
       count(DISTINCT id_municipio) AS municipalities
FROM {blocks.ALL_STUDENTS} LEFT JOIN {blocks.labels_sql("alunos")} USING (rede)
WHERE presente AND proficiencia IS NULL
GROUP BY GROUPING SETS ((), (ano, rede_nome), (alfabetizado))"""


def explained_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver's expected nulls by cause, plus any targets set where a null is expected."""
    lake = build_silver_lake(spark, data_dir, "students", "results", "estimates")
    return run_report(lake, "explained_nulls")


_WITHOUT_TARGET = f"""
    ANTI JOIN (FROM {blocks.CURRENT_TARGETS} WHERE meta_taxa IS NOT NULL)
    USING (ano, id_municipio)"""

EXPLAINED_NULLS_SQL = union_sql(
    f"SELECT '{cause}' AS cause, count(*) AS row_count FROM {source_sql}"
    for cause, source_sql in {
        "absent_student": f"{blocks.VALID_STUDENTS} WHERE NOT presente",
        "before_targets": f"{blocks.OFFICIAL_POINTS} WHERE ano < 2024",
        "not_in_vintage": f"{blocks.OFFICIAL_POINTS} {_WITHOUT_TARGET} WHERE ano >= 2024",
        "outside_public": "municipio WHERE rede != '5'",
        "estimate_without_target": f"{blocks.ESTIMATES} {_WITHOUT_TARGET}",
        "leaked_target": "municipio WHERE false",
    }.items()
)


def threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the source's literacy outcome is consistent with the cut-off score."""
    return audits.threshold_audit(read_table(spark, data_dir, STUDENTS))


THRESHOLD_AUDIT_SQL = f"""
SELECT alfabetizado, count(*) AS row_count, min(proficiencia) AS min_score,
       max(proficiencia) AS max_score, count(*) FILTER (proficiencia < 743) AS below_cut,
       count(*) FILTER (proficiencia >= 743) AS at_or_above_cut,
       if(alfabetizado = '1', below_cut = 0, at_or_above_cut = 0) AS consistent
FROM {blocks.ALL_STUDENTS} GROUP BY alfabetizado"""


def range_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null or out-of-range published rates and incomplete proficiency level shares."""
    tables = read_tables(spark, data_dir, RESULTS, STATE_RESULTS)
    reports = {name: audits.range_and_completeness(df) for name, df in tables.items()}
    return union_with_label("table_name", reports)


_RATE = blocks.number_sql("taxa_alfabetizacao")
_ANY_LEVEL_MISSING = " OR ".join(
    f"{blocks.number_sql(f'proporcao_aluno_nivel_{level}')} IS NULL"
    for level in range(9)
)

RANGE_AND_COMPLETENESS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER ({violation_condition}) AS violations, violations = 0 AS passed
        FROM {table} WHERE {row_filter}"""
    for table in ("municipio", "uf")
    for rule, row_filter, violation_condition in [
        ("rate_present", "true", f"{_RATE} IS NULL"),
        ("rate_in_range", f"{_RATE} IS NOT NULL", f"{_RATE} < 0 OR {_RATE} > 100"),
        ("levels_complete", "ano >= 2024", _ANY_LEVEL_MISSING),
    ]
)


def rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often rates computed from valid microdata match official public-network rates."""
    curated = Curated.from_folder(spark, data_dir, RESULTS, STUDENTS, DICTIONARY)
    rate_comparison = reconciliation.compare_rates(curated.official, curated.measures)
    return reconciliation.reconciliation_summary(rate_comparison)


RATE_RECONCILIATION_SQL = f"""
SELECT count(*) AS official_rows, count(*) - count(taxa_oficial_calculada) AS blind_rows,
       count(taxa_oficial_calculada) AS comparable_rows,
       count(*) FILTER (abs(taxa - taxa_oficial_calculada) <= 0.05) AS reproduced_rows,
       100 * reproduced_rows / nullif(comparable_rows, 0) AS reproduced_pct
FROM {blocks.OFFICIAL_POINTS} LEFT JOIN {blocks.MEASURES} USING (ano, id_municipio)"""


def worst_rate_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three official rates that differ most from those computed from the microdata."""
    curated = Curated.from_folder(
        spark, data_dir, RESULTS, STUDENTS, DICTIONARY, DIRECTORY
    )
    rate_comparison = reconciliation.compare_rates(curated.official, curated.measures)
    return reconciliation.worst_discrepancies(rate_comparison, curated.directory)


WORST_DISCREPANCIES_SQL = f"""
SELECT row_number() OVER (ORDER BY diferenca DESC, ano, id_municipio) AS rank_no, *
FROM (
    SELECT ano, id_municipio, nome, sigla_uf, taxa AS taxa_alfabetizacao, taxa_oficial_calculada,
           abs(taxa - taxa_oficial_calculada) AS diferenca
    FROM {blocks.OFFICIAL_POINTS} JOIN {blocks.MEASURES} USING (ano, id_municipio)
    LEFT JOIN diretorio_municipio USING (id_municipio))
WHERE diferenca IS NOT NULL QUALIFY rank_no <= 3"""


def reconciliation_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published results against aggregated raw microdata, by year and network."""
    tables = read_tables(spark, data_dir, RESULTS, STUDENTS)
    return reconciliation.reconciliation_by_network(tables[RESULTS], tables[STUDENTS])


RECONCILIATION_BY_NETWORK_SQL = f"""
SELECT ano, rede, count(*) AS official_rows, count(*) - count(sampled) AS without_microdata,
       count({_RATE} - recalculated) AS compared_rows,
       avg(abs({_RATE} - recalculated)) AS mean_difference,
       count(*) FILTER (abs({_RATE} - recalculated) <= 0.05) AS matching_rows
FROM municipio
LEFT JOIN (SELECT DISTINCT ano, id_municipio, true AS sampled FROM alunos) USING (ano, id_municipio)
LEFT JOIN (SELECT ano, id_municipio, rede, {blocks.STUDENT_RATE} AS recalculated
           FROM {blocks.ALL_STUDENTS} GROUP BY ALL) USING (ano, id_municipio, rede)
WHERE rede IN ('1', '2', '3', '4') GROUP BY ano, rede"""
