"""Shared SQL fragments for the DuckDB reference queries.

Each constant is a relation or an expression over views named after the source tables. Rules and
thresholds are intentionally duplicated here so the SQL validates the library independently.
"""

from __future__ import annotations

from collections.abc import Iterable


def union_sql(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def number_sql(column: str) -> str:
    """Build a SQL expression that converts NaN to null in a floating-point column."""
    return f"if(isnan({column}), NULL, {column})"


def rate_sql(condition: str) -> str:
    """Build a SQL aggregate for the `peso_aluno`-weighted percentage of rows matching `condition`."""
    numerator = f"coalesce(sum(peso_aluno) FILTER ({condition}), 0)"
    return f"100 * ({numerator} / nullif(sum(peso_aluno), 0))"


def labels_sql(table: str) -> str:
    """Build a subquery that selects the network labels for `table` from the dictionary."""
    return f"""(
        SELECT DISTINCT chave AS rede, valor AS rede_nome FROM dicionario
        WHERE id_tabela = '{table}' AND nome_coluna = 'rede')"""


def long_targets_sql(table: str, location_expr: str) -> str:
    """Build a subquery that unpivots targets by year and flags the latest vintage as `in_force`."""
    return f"""(
        SELECT {location_expr} AS place, ano AS ano_referencia, rede, right(name, 4)::BIGINT AS ano_meta,
               {number_sql("target")} AS meta_taxa, ano = (SELECT max(ano) FROM {table}) AS in_force
        FROM {table}
        UNPIVOT INCLUDE NULLS (target FOR name IN (COLUMNS('^meta_alfabetizacao_2'))))"""


STUDENT_RATE = rate_sql("alfabetizado = '1'")
EVENT_RATE = rate_sql("proficiencia >= 743")
IS_PUBLIC_NETWORK = f"""rede IN (
    SELECT rede FROM {labels_sql("alunos")} WHERE rede_nome IN ('Estadual', 'Municipal'))"""
SCORE_AND_WEIGHT = f"{number_sql('proficiencia')} AS proficiencia, {number_sql('peso_aluno')} AS peso_aluno"

ALL_STUDENTS = f"""(
    SELECT * REPLACE ({SCORE_AND_WEIGHT}), coalesce(presenca = '1', false) AS presente
    FROM alunos)"""

VALID_STUDENTS = f"(FROM {ALL_STUDENTS} WHERE presente = (proficiencia IS NOT NULL))"

PUBLIC_STUDENTS = (
    f"(FROM {VALID_STUDENTS} WHERE {IS_PUBLIC_NETWORK} AND id_municipio IS NOT NULL)"
)


def measures_sql(students: str) -> str:
    """Build a subquery that aggregates `students` into measures per year and municipality."""
    return f"""(
        SELECT ano, id_municipio, count(*) AS alunos_total,
               count(*) FILTER (presente) AS alunos_presentes,
               coalesce(sum(peso_aluno), 0) AS soma_pesos,
               coalesce(sum(peso_aluno) FILTER (alfabetizado = '1'), 0) AS soma_pesos_alfabetizados,
               100 * alunos_presentes / alunos_total AS percentual_participacao,
               {STUDENT_RATE} AS taxa_oficial_calculada,
               taxa_oficial_calculada * percentual_participacao / 100 AS taxa_ajustada
        FROM {students} GROUP BY ano, id_municipio)"""


MEASURES = measures_sql(PUBLIC_STUDENTS)

ALL_EVENTS = f"(SELECT * REPLACE ({SCORE_AND_WEIGHT}) FROM eventos_resultado_aluno)"

PUBLIC_EVENTS = f"(FROM {ALL_EVENTS} WHERE {IS_PUBLIC_NETWORK})"


def estimates_sql(events: str) -> str:
    """Build a subquery that computes provisional municipal estimates from `events`."""
    return f"""(
        SELECT 2025::BIGINT AS ano, id_municipio, count(*) AS alunos_no_fluxo,
               coalesce(sum(peso_aluno), 0) AS soma_pesos, {EVENT_RATE} AS taxa_estimada
        FROM {events} WHERE {IS_PUBLIC_NETWORK} AND id_municipio IS NOT NULL GROUP BY id_municipio)"""


ESTIMATES = estimates_sql(ALL_EVENTS)

RUNNING_ESTIMATES = f"""(
    SELECT id_municipio, _processing_timestamp AS processed_at, count(*) OVER run AS new_events,
           count(*) OVER so_far AS alunos_no_fluxo,
           100 * (coalesce(sum(peso_aluno) FILTER (proficiencia >= 743) OVER so_far, 0)
                  / nullif(sum(peso_aluno) OVER so_far, 0)) AS taxa_estimada
    FROM {PUBLIC_EVENTS} WHERE id_municipio IS NOT NULL
    WINDOW run AS (PARTITION BY id_municipio, _processing_timestamp),
           so_far AS (PARTITION BY id_municipio ORDER BY _processing_timestamp)
    QUALIFY row_number() OVER run = 1)"""

OFFICIAL_POINTS = f"""(
    SELECT ano, id_municipio, {number_sql("taxa_alfabetizacao")} AS taxa, 'oficial_inep' AS origem
    FROM municipio WHERE rede = '5')"""

TARGETS_BY_GRAIN = {
    "pais": long_targets_sql("meta_alfabetizacao_pais", "'pais'"),
    "uf": long_targets_sql("meta_alfabetizacao_uf", "sigla_uf"),
    "municipio": long_targets_sql("meta_alfabetizacao_municipio", "id_municipio"),
}

CURRENT_TARGETS = f"""(
    SELECT place AS id_municipio, ano_meta AS ano, meta_taxa
    FROM {TARGETS_BY_GRAIN["municipio"]} WHERE in_force)"""


def series_sql(official: str, estimates: str) -> str:
    """Build a subquery that unions official results with estimates that have no official match."""
    return f"""(
        FROM {official}
        UNION ALL BY NAME
        SELECT ano, id_municipio, taxa_estimada AS taxa, 'estimativa_streaming' AS origem,
               alunos_no_fluxo
        FROM {estimates} ANTI JOIN {official} USING (ano, id_municipio))"""


SERIES = series_sql(OFFICIAL_POINTS, ESTIMATES)


def daily_indicator_sql(days: str, results: str, event_counts_on_day: str) -> str:
    """Build the indicator query for `days`, skipping days with unknown municipalities in `results`."""
    return f"""
    WITH days AS (
        SELECT day FROM {days}
        EXCEPT SELECT day FROM {results} ANTI JOIN diretorio_municipio USING (id_municipio)),
    official AS (
        SELECT day, ano, id_municipio, {number_sql("taxa_alfabetizacao")} AS taxa,
               'oficial_inep' AS origem, percentual_participacao, taxa_ajustada, alunos_presentes
        FROM {results} JOIN days USING (day) LEFT JOIN {MEASURES} USING (ano, id_municipio)
        WHERE rede = '5'),
    estimated AS (
        SELECT day, 2025::BIGINT AS ano, id_municipio, {EVENT_RATE} AS taxa,
               'estimativa_streaming' AS origem, count(*) AS alunos_no_fluxo
        FROM {PUBLIC_EVENTS} JOIN days ON {event_counts_on_day}
        WHERE id_municipio IS NOT NULL GROUP BY day, id_municipio)
    SELECT day AS data_processamento, ano, id_municipio, nome, sigla_uf, taxa,
           percentual_participacao, taxa_ajustada, alunos_presentes, origem, alunos_no_fluxo,
           meta_taxa, taxa - meta_taxa AS distancia_meta,
           CASE WHEN origem = 'oficial_inep' AND meta_taxa IS NOT NULL
                THEN coalesce(taxa >= meta_taxa, false) END AS atingiu_meta
    FROM (FROM official UNION ALL BY NAME
          FROM estimated ANTI JOIN official USING (day, ano, id_municipio))
    LEFT JOIN diretorio_municipio USING (id_municipio)
    LEFT JOIN {CURRENT_TARGETS} USING (ano, id_municipio)"""


DAILY_SNAPSHOTS = """(
    SELECT *, _ingestion_timestamp::DATE AS data_ingestao FROM municipio_cargas
    QUALIFY _ingestion_timestamp = max(_ingestion_timestamp) OVER (PARTITION BY data_ingestao))"""

LATEST_LOAD = """(
    FROM municipio_cargas
    WHERE _ingestion_timestamp = (SELECT max(_ingestion_timestamp) FROM municipio_cargas))"""

# DuckDB's JSON parser accepts NaN, infinity and trailing commas, so reject them outside strings.
VALIDATED_MESSAGES = r"""(
    WITH decoded AS (SELECT *, try(decode(payload)) AS body FROM mensagens_resultado_aluno),
    parsed AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
                            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'),
                            '(?i)nan|inf|,\s*[\]}]')
                       THEN body END AS doc
        FROM decoded),
    opened AS (
        SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
               list_filter(['event_time', 'id_aluno', 'id_evento', 'id_municipio', 'peso_aluno',
                            'proficiencia', 'rede', 'schema_version'],
                           lambda name: NOT list_contains(json_keys(doc), name)) AS absent
        FROM parsed)
    SELECT message_id, publish_time, ordering_key, payload,
           CASE WHEN json_type(doc, '$.id_evento') = 'VARCHAR'
                THEN doc ->> '$.id_evento' END AS id_evento,
           1::BIGINT AS schema_version,
           doc ->> '$.event_time' AS event_time, doc ->> '$.id_municipio' AS id_municipio,
           doc ->> '$.rede' AS rede, doc ->> '$.id_aluno' AS id_aluno,
           try_cast(doc ->> '$.proficiencia' AS DOUBLE) AS proficiencia,
           try_cast(doc ->> '$.peso_aluno' AS DOUBLE) AS peso_aluno,
           CASE WHEN doc IS NULL OR json_type(doc) = 'NULL' THEN 'JSON invalido'
                WHEN json_type(doc) != 'OBJECT' THEN 'payload nao e um objeto JSON'
                WHEN len(absent) > 0 THEN 'campos ausentes'
                WHEN json_type(doc, '$.schema_version') NOT IN numbers
                     OR try_cast(doc ->> '$.schema_version' AS DOUBLE) != 1
                    THEN 'schema_version desconhecida'
                WHEN json_type(doc, '$.proficiencia') NOT IN numbers
                    THEN 'proficiencia nao numerica'
                WHEN json_type(doc, '$.peso_aluno') NOT IN numbers THEN 'peso_aluno nao numerico'
                WHEN json_type(doc, '$.id_evento') != 'VARCHAR' THEN 'id_evento invalido'
           END AS motivo,
           CASE WHEN motivo = 'campos ausentes'
                THEN array_to_string(absent, ',') END AS missing_keys,
           CASE WHEN motivo = 'schema_version desconhecida'
                THEN (doc -> '$.schema_version')::VARCHAR END AS bad_version
    FROM opened)"""

NEW_EVENTS = f"""(
    FROM {VALIDATED_MESSAGES} ANTI JOIN eventos_resultado_aluno USING (id_evento)
    WHERE motivo IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_evento ORDER BY publish_time, message_id) = 1)"""

FINAL_EVENTS = f"(FROM {ALL_EVENTS} UNION ALL BY NAME FROM {NEW_EVENTS})"
