"""Reconcile published rates against the microdata to validate the rate calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import NETWORKS, MUNICIPALITY_YEAR_KEY, RATE_TOLERANCE
from primerlake.functions.conditions import is_flag_set
from primerlake.functions.measures import percentage, weighted_rate
from primerlake.operators.ranking import top_k
from primerlake.operators.reshape import nans_as_nulls
from primerlake.plans.indicator import with_measures
from primerlake.plans.places import with_location


def compare_rates(official_df: DataFrame, measures: DataFrame) -> DataFrame:
    """Join official and recalculated rates, with their absolute difference in `diferenca`."""
    return with_measures(official_df, measures).select(
        *MUNICIPALITY_YEAR_KEY,
        F.col("taxa").alias("taxa_alfabetizacao"),
        "taxa_oficial_calculada",
        F.expr("abs(taxa - taxa_oficial_calculada)").alias("diferenca"),
    )


def reconciliation_summary(
    comparison_df: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Count the official rates that can be recalculated and those that match within `tolerance`."""
    return comparison_df.agg(
        F.count("*").alias("official_rows"),
        F.count_if(F.col("taxa_oficial_calculada").isNull()).alias("blind_rows"),
        F.count("taxa_oficial_calculada").alias("comparable_rows"),
        F.count_if(F.col("diferenca") <= tolerance).alias("reproduced_rows"),
    ).withColumn("reproduced_pct", percentage("reproduced_rows", "comparable_rows"))


def worst_discrepancies(
    comparison_df: DataFrame, directory: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` rows with the largest difference between official and recalculated rates."""
    discrepancies = with_location(
        comparison_df.filter("diferenca IS NOT NULL"), directory
    ).select(
        *MUNICIPALITY_YEAR_KEY,
        "nome",
        "sigla_uf",
        "taxa_alfabetizacao",
        "taxa_oficial_calculada",
        "diferenca",
    )
    return top_k(discrepancies, k, F.desc("diferenca"), *MUNICIPALITY_YEAR_KEY)


def reconciliation_by_network(
    results: DataFrame, raw_students: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Reconcile published rates against unvalidated microdata by year and individual network.

    All network rates are aggregated into one map per municipality and year, so the same scan and
    join also identify municipalities with no microdata.
    """
    network = F.col("rede")
    is_literate = is_flag_set("alfabetizado")
    rates = [
        weighted_rate(is_literate, F.when(network == code, F.col("peso_aluno")))
        for code in NETWORKS
    ]
    rates_by_network = F.map_from_arrays(F.lit(list(NETWORKS)), F.array(*rates)).alias(
        "rates"
    )
    recalculated_df = (
        nans_as_nulls(raw_students)
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .agg(rates_by_network)
    )
    difference = F.abs(F.col("rates")[network] - F.col("taxa_alfabetizacao"))
    return (
        nans_as_nulls(results)
        .filter(network.isin(*NETWORKS))
        .join(recalculated_df, MUNICIPALITY_YEAR_KEY, "left")
        .groupBy("ano", "rede")
        .agg(
            F.count("*").alias("official_rows"),
            F.count_if(F.col("rates").isNull()).alias("without_microdata"),
            F.count(difference).alias("compared_rows"),
            F.avg(difference).alias("mean_difference"),
            F.count_if(difference <= tolerance).alias("matching_rows"),
        )
    )
