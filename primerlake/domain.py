"""Business rules and domain constants for the literacy indicator.

Tables, columns and stored labels keep the Portuguese names of the sources; the README has a
glossary. Every rule here is a default that callers can override through a function parameter.
"""

# Minimum score for a child to be classified as literate.
LITERACY_THRESHOLD = 743.0

# The latest year with complete official results, and the year being estimated from events.
RESULT_YEAR = 2024
ESTIMATE_YEAR = 2025

# The first years with agreed targets and with published proficiency level shares.
FIRST_TARGET_YEAR = 2024
FIRST_YEAR_WITH_LEVELS = 2024

# Minimum number of events required to compare an estimate with its target.
MIN_EVENTS = 20

# Maximum difference, in percentage points, for a recalculated rate to match the official rate.
RATE_TOLERANCE = 0.05

# School network codes (`rede`): federal, state, municipal and private, then their rollup codes.
# Targets apply to the public total; the microdata identifies its component networks by label.
NETWORKS = ("1", "2", "3", "4")
NETWORK_TOTALS = {"0": ("1", "2", "3", "4"), "5": ("2", "3"), "6": ("1", "2", "3")}
PUBLIC_TOTAL = "5"
PUBLIC_LABELS = ("Estadual", "Municipal")

# Values of `origem`, the source of each row in the indicator series.
OFFICIAL = "oficial_inep"
ESTIMATED = "estimativa_streaming"

# Source tables.
STUDENTS = "alunos"
RESULTS = "municipio"
RESULT_LOADS = "municipio_cargas"
STATE_RESULTS = "uf"
NATIONAL_TARGETS = "meta_alfabetizacao_pais"
STATE_TARGETS = "meta_alfabetizacao_uf"
MUNICIPAL_TARGETS = "meta_alfabetizacao_municipio"
DIRECTORY = "diretorio_municipio"
DICTIONARY = "dicionario"
EVENTS = "eventos_resultado_aluno"
MESSAGES = "mensagens_resultado_aluno"

# Batch sources and their expected unique keys.
BATCH_SOURCES = {
    STATE_RESULTS: ("ano", "sigla_uf", "serie", "rede"),
    RESULTS: ("ano", "id_municipio", "serie", "rede"),
    NATIONAL_TARGETS: ("ano", "rede"),
    STATE_TARGETS: ("ano", "sigla_uf", "rede"),
    MUNICIPAL_TARGETS: ("ano", "id_municipio", "rede"),
    DICTIONARY: ("id_tabela", "nome_coluna", "chave"),
    STUDENTS: ("ano", "id_aluno"),
    DIRECTORY: ("id_municipio",),
}

# The source table and geographic key columns for each of the three target grains.
TARGET_SOURCES = {
    "pais": NATIONAL_TARGETS,
    "uf": STATE_TARGETS,
    "municipio": MUNICIPAL_TARGETS,
}
GEO_KEYS = {"pais": (), "uf": ("sigla_uf",), "municipio": ("id_municipio",)}

# Unique keys of the indicator series and of the published results.
MUNICIPALITY_YEAR_KEY = ["ano", "id_municipio"]
RESULT_KEY = ["ano", "id_municipio", "rede"]

# Lineage columns.
INGESTED_AT = "_ingestion_timestamp"
PROCESSED_AT = "_processing_timestamp"
SOURCE = "_source"
