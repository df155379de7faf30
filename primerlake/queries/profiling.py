"""Data profiling queries for exploring the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.domain import (
    BATCH_SOURCES,
    DICTIONARY,
    EVENTS,
    RESULT_YEAR,
    RESULTS,
    STUDENTS,
)
from primerlake.operators import profiling
from primerlake.operators.ranking import with_row_number
from primerlake.operators.reshape import union_with_label
from primerlake.operators.sampling import sample_exact
from primerlake.plans.students import scored_students
from primerlake.queries import blocks
from primerlake.queries.blocks import union_sql
from primerlake.queries.inputs import read_table, read_tables
from primerlake.sources.files import FileSystemClient
from primerlake.sources.tables import parquet_source

YEARLY_SOURCES = [table for table, key in BATCH_SOURCES.items() if "ano" in key]


def _stored_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    return FileSystemClient(spark).data_bytes(parquet_source(data_dir, table).location)


def source_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, year range and key uniqueness of each batch source."""
    sources = read_tables(spark, data_dir, *BATCH_SOURCES)
    return profiling.key_profiles(sources, keys=BATCH_SOURCES, period="ano")


KEY_PROFILES_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM (DESCRIBE {table})) AS column_count,
               min({year_expr})::BIGINT AS first_year, max({year_expr})::BIGINT AS last_year,
               count(DISTINCT row({", ".join(key)})) AS distinct_keys,
               row_count - distinct_keys AS surplus_rows, surplus_rows = 0 AS key_is_unique
        FROM {table}"""
    for table, key in BATCH_SOURCES.items()
    for year_expr in ["ano" if table in YEARLY_SOURCES else "NULL"]
)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and size in bytes of each batch source, largest first."""
    sizes = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.lit(_stored_bytes(spark, data_dir, name))
            .cast("bigint")
            .alias("size_bytes"),
        )
        for name, df in read_tables(spark, data_dir, *BATCH_SOURCES).items()
    }
    return union_with_label("table_name", sizes).orderBy(
        F.desc("size_bytes"), "table_name"
    )


def compression_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Parquet compression ratio relative to CSV for each large table."""
    ratios = {
        name: profiling.compression_ratio(df, _stored_bytes(spark, data_dir, name))
        for name, df in read_tables(spark, data_dir, STUDENTS, RESULTS, EVENTS).items()
    }
    return union_with_label("table_name", ratios)


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the batch sources with its data type and description."""
    return profiling.schema_catalog(spark, read_tables(spark, data_dir, *BATCH_SOURCES))


SCHEMA_CATALOG_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid::BIGINT + 1 AS ordinal,
               replace(lower(type), 'varchar', 'string') AS data_type, '' AS description
        FROM pragma_table_info('{table}')""" for table in BATCH_SOURCES
)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year for each yearly source."""
    tables = read_tables(spark, data_dir, *YEARLY_SOURCES)
    yearly_counts = {
        name: profiling.group_counts(df, "ano") for name, df in tables.items()
    }
    return union_with_label("table_name", yearly_counts)


PERIOD_COVERAGE_SQL = union_sql(
    f"SELECT '{table}' AS table_name, ano, count(*) AS row_count FROM {table} GROUP BY ano"
    for table in YEARLY_SOURCES
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, min and max of each measure in the results and the microdata."""
    tables = read_tables(spark, data_dir, RESULTS, STUDENTS)
    profiles = {name: profiling.column_profile(df) for name, df in tables.items()}
    return union_with_label("table_name", profiles)


COLUMN_PROFILE_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(x) AS null_count, min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {blocks.number_sql(column)} AS x FROM {table})"""
    for table, column in [
        ("municipio", "taxa_alfabetizacao"),
        ("municipio", "media_portugues"),
        *[("municipio", f"proporcao_aluno_nivel_{level}") for level in range(9)],
        ("alunos", "proficiencia"),
        ("alunos", "peso_aluno"),
    ]
)


def outcome_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null scores by year and literacy outcome."""
    students = read_table(spark, data_dir, STUDENTS)
    return profiling.null_profile(
        students, ["ano", "alfabetizado"], "proficiencia", "null_scores"
    )


MISSING_SCORES_SQL = f"""
SELECT ano, alfabetizado, count(*) AS row_count, count(*) - count(proficiencia) AS null_scores
FROM {blocks.ALL_STUDENTS} GROUP BY ano, alfabetizado"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of municipalities, schools and students per year."""
    id_columns = {
        "municipalities": "id_municipio",
        "schools": "id_escola",
        "students": "id_aluno",
    }
    return profiling.approx_distinct(
        read_table(spark, data_dir, STUDENTS), ["ano"], id_columns
    )


def dictionary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all code dictionary entries, numbered in table, column and code order."""
    dictionary = read_table(spark, data_dir, DICTIONARY)
    entries = dictionary.select("id_tabela", "nome_coluna", "chave", "valor")
    return with_row_number(
        entries, "line_no", bucket=F.struct("id_tabela", "nome_coluna")
    )


DICTIONARY_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY id_tabela, nome_coluna, chave) AS line_no,
       id_tabela, nome_coluna, chave, valor
FROM dicionario"""


def table_preview(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a few rows of the microdata to confirm that it is readable."""
    return read_table(spark, data_dir, STUDENTS).limit(size)


def student_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 7
) -> DataFrame:
    """Return a reproducible uniform sample of students with a score in `RESULT_YEAR`."""
    population = scored_students(read_table(spark, data_dir, STUDENTS), RESULT_YEAR)
    return sample_exact(population, size, seed)
