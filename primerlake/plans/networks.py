"""School network label lookups and public network filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import (
    EVENTS,
    PUBLIC_LABELS,
    PUBLIC_TOTAL,
    RESULTS,
    STATE_RESULTS,
    STUDENTS,
)
from primerlake.operators.codes import Codebook

# Maps each source table to the dictionary `id_tabela` used to look up its codes. Municipal results
# use the state table's labels because their own are incomplete; events use the microdata labels.
DICTIONARY_TABLE = {
    STUDENTS: STUDENTS,
    EVENTS: STUDENTS,
    STATE_RESULTS: STATE_RESULTS,
    RESULTS: STATE_RESULTS,
}


def get_codebook(
    dictionary_df: DataFrame, table: str, column: str = "rede"
) -> Codebook:
    """Return the code-to-label lookup for a source table column."""
    entries_df = dictionary_df.filter(
        (F.col("id_tabela") == DICTIONARY_TABLE[table])
        & (F.col("nome_coluna") == column)
    )
    return Codebook(entries_df.select("chave", "valor"))


def with_network_name(df: DataFrame, network_codebook: Codebook) -> DataFrame:
    """Add the network label as `rede_nome`, keeping the original `rede` code."""
    return network_codebook.decode(df, "rede", "rede_nome")


def filter_public_schools(df: DataFrame) -> DataFrame:
    """Filter students or events to the public network, based on `rede_nome`."""
    return df.filter(F.col("rede_nome").isin(*PUBLIC_LABELS))


def filter_public_totals(results_df: DataFrame) -> DataFrame:
    """Filter published results to the public network totals."""
    return results_df.filter(F.col("rede") == PUBLIC_TOTAL)
