"""Reliability reports for the provisional estimates: volume, history, error and bias.

Unless noted otherwise, `events` is the output of `primerlake.plans.estimates.public_events`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import (
    LITERACY_THRESHOLD,
    MIN_EVENTS,
    NETWORK_TOTALS,
    MUNICIPALITY_YEAR_KEY,
    PROCESSED_AT,
    PUBLIC_LABELS,
    PUBLIC_TOTAL,
    RESULT_YEAR,
)
from primerlake.functions.measures import (
    rate_from_sums,
    sum_columns,
    weighted_rate,
    wilson_interval,
)
from primerlake.operators.codes import Codebook
from primerlake.operators.raking import rake
from primerlake.operators.ranking import top_k
from primerlake.plans.estimates import (
    EVENT_TOTALS,
    classify_events,
    event_totals,
    municipal_totals,
    running_totals,
    with_estimate,
)
from primerlake.plans.indicator import official_rates
from primerlake.plans.networks import with_network_name
from primerlake.plans.places import filter_known_states
from primerlake.session import materialize

logger = logging.getLogger(__name__)

Z_95 = 1.96


def log_summary(
    event_log: DataFrame, networks: Codebook, threshold: float = LITERACY_THRESHOLD
) -> DataFrame:
    """Return a single row with the volume, coverage and overall rate of the unfiltered event log.

    Each distinct count is a separate scalar subquery. Combining them in one aggregation would
    replicate every event once per count before the shuffle.
    """

    def count_distinct_values(column: str):
        return event_log.agg(F.count_distinct(column)).scalar()

    is_literate = F.col("literate")
    weight = F.col("peso_aluno")
    is_public = F.col("rede_nome").isin(*PUBLIC_LABELS)
    return (
        with_network_name(classify_events(event_log, threshold), networks)
        .agg(
            F.count("*").alias("event_count"),
            weighted_rate(is_literate, weight).alias("taxa_geral"),
            F.count_if(is_public).alias("public_events"),
            weighted_rate(is_literate, F.when(is_public, weight)).alias("taxa_publica"),
        )
        .select(
            "event_count",
            (F.col("event_count") - count_distinct_values("id_evento")).alias(
                "repeated_ids"
            ),
            count_distinct_values("id_municipio").alias("municipalities"),
            count_distinct_values(PROCESSED_AT).alias("batches"),
            "taxa_geral",
            "public_events",
            "taxa_publica",
        )
    )


def top_municipalities_by_events(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the estimates of the top `k` municipalities by event count."""
    estimates = with_estimate(municipal_totals(events)).drop("soma_pesos_alfabetizados")
    return top_k(estimates, k, F.desc("alunos_no_fluxo"), "id_municipio")


def estimate_history(events: DataFrame) -> DataFrame:
    """Return each municipality's running estimate after every consumer run that updated it."""
    return with_estimate(running_totals(events)).select(
        "id_municipio", "processed_at", "new_events", "alunos_no_fluxo", "taxa_estimada"
    )


def estimate_accuracy(
    estimates: DataFrame, series: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Compute estimate error against official rates, grouped by whether `min_events` is reached."""
    error = F.expr("taxa_estimada - taxa")
    return (
        estimates.join(official_rates(series), MUNICIPALITY_YEAR_KEY)
        .filter(error.isNotNull())
        .groupBy((F.col("alunos_no_fluxo") >= min_events).alias("enough_events"))
        .agg(
            F.count("*").alias("municipalities"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.max(F.abs(error)).alias("max_abs_error"),
        )
    )


def margin_of_error(events: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute a Wilson confidence interval for each municipality's estimate.

    Unequal weights increase sampling variance, so the interval uses Kish's effective sample
    size, `effective_n`.
    """
    lower, upper = wilson_interval(
        F.col("taxa_estimada") / 100, F.col("effective_n"), z
    )
    return (
        events.filter("id_municipio IS NOT NULL AND peso_aluno > 0")
        .groupBy("id_municipio")
        .agg(*event_totals(), F.sum(F.expr("peso_aluno * peso_aluno")).alias("squares"))
        .select(
            "id_municipio",
            F.col("alunos_no_fluxo").alias("event_count"),
            rate_from_sums().alias("taxa_estimada"),
            F.expr("try_divide(soma_pesos * soma_pesos, squares)").alias("effective_n"),
        )
        .withColumns(
            {
                "lower_taxa": F.round(lower * 100, 6),
                "upper_taxa": F.round(upper * 100, 6),
            }
        )
    )


def calibrated_state_estimates(
    event_log: DataFrame,
    students: DataFrame,
    directory: DataFrame,
    enrolment_year: int = RESULT_YEAR,
    threshold: float = LITERACY_THRESHOLD,
) -> DataFrame:
    """Estimate state rates from the unfiltered log, before and after correcting reporting bias.

    Event weights are raked so that the totals for each municipality and public network match its
    student count in `enrolment_year`. Only cells with both events and students are included.
    """
    cell_keys = ["id_municipio", "rede"]
    networks = NETWORK_TOTALS[PUBLIC_TOTAL]
    is_eligible = F.col("rede").isin(*networks) & (F.col("peso_aluno") > 0)
    reported_totals = (
        classify_events(event_log, threshold)
        .filter(is_eligible)
        .groupBy(*cell_keys)
        .agg(*event_totals())
    )
    enrolment_counts = (
        students.filter(F.col("ano") == enrolment_year).groupBy(*cell_keys).count()
    )
    cells = materialize(reported_totals.join(enrolment_counts, cell_keys))

    raking = rake(cells, "id_municipio", "rede", networks, "soma_pesos", "count")
    logger.info(
        "Raking converged to %.1e in %d iterations", raking.error, raking.iterations
    )

    return (
        filter_known_states(cells.join(raking.factors, cell_keys), directory)
        .groupBy("sigla_uf")
        .agg(
            *sum_columns(EVENT_TOTALS),
            F.sum(F.expr("factor * soma_pesos")).alias("calibrated_weight"),
            F.sum(F.expr("factor * soma_pesos_alfabetizados")).alias(
                "calibrated_literate"
            ),
        )
        .select(
            "sigla_uf",
            F.col("alunos_no_fluxo").alias("event_count"),
            rate_from_sums().alias("raw_taxa"),
            F.expr("calibrated_literate / calibrated_weight * 100").alias(
                "calibrated_taxa"
            ),
            "calibrated_weight",
        )
    )
