"""Tests for model accuracy on held-out municipalities and for data leakage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from primerlake.models.cross_fit import Model, cross_fit
from primerlake.models.nowcast import nowcast_rates
from primerlake.models.profiles import build_vulnerability_profiles
from primerlake.models.target_risk import forecast_missed_targets
from primerlake.plans.curated import Curated
from primerlake.queries import blocks, learning
from primerlake.session import session_settings, create_local_df
from tests.awkward_tables import SCHEMAS
from tests.support import assert_rows_equal, run_sql

MEASURES_SCHEMA = (
    "ano bigint, id_municipio string, taxa double, percentual_participacao double, "
    "alunos_presentes bigint"
)

# For each model: the bounds of its last column, and reference SQL for the other columns.
KNOWN_COLUMNS = {
    learning.target_miss_risk: (
        (0, 1),
        f"SELECT id_municipio, ano, meta_taxa, missed FROM ({learning.RISK_FEATURES_SQL})",
    ),
    learning.illiteracy_risk_forecast: (
        (0, 1),
        f"""SELECT o.id_municipio, o.ano + 1, 1 - s.rate / 100 FROM {blocks.OFFICIAL_POINTS} o
            LEFT JOIN (SELECT ano, id_municipio, {blocks.STUDENT_RATE} AS rate
                       FROM {blocks.PUBLIC_STUDENTS} WHERE presente AND peso_aluno > 0
                       GROUP BY ALL) s ON s.id_municipio = o.id_municipio AND s.ano = o.ano + 1
            WHERE taxa IS NOT NULL""",
    ),
    learning.small_sample_nowcast: (
        (0, 100),
        f"""SELECT id_municipio, alunos_no_fluxo, taxa_estimada, a.taxa, b.taxa
            FROM {blocks.ESTIMATES}
            JOIN (FROM {blocks.OFFICIAL_POINTS} WHERE ano = 2024) a USING (id_municipio)
            LEFT JOIN (FROM {blocks.OFFICIAL_POINTS} WHERE ano = 2025) b USING (id_municipio)
            WHERE taxa_estimada IS NOT NULL AND a.taxa IS NOT NULL""",
    ),
    learning.vulnerability_profiles: (
        (1, 4),
        f"""SELECT id_municipio, taxa, percentual_participacao, alunos_presentes
            FROM {blocks.OFFICIAL_POINTS} JOIN {blocks.MEASURES} USING (ano, id_municipio)
            WHERE ano = 2024 AND taxa IS NOT NULL""",
    ),
}


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def reported(spark, large_dir):
    return {
        row[:2]: row.value for row in learning.model_quality(spark, large_dir).collect()
    }


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((predicted - actual) ** 2)))


@pytest.mark.parametrize("model", KNOWN_COLUMNS, ids=lambda model: model.__name__)
def test_every_row_is_scored_within_bounds(spark, data_dir, model):
    (low, high), sql = KNOWN_COLUMNS[model]
    rows = model(spark, data_dir).collect()
    assert_rows_equal([row[:-1] for row in rows], run_sql(data_dir, sql).fetchall())
    assert all(low <= row[-1] <= high for row in rows)


def test_risk_model_meets_auc_threshold_and_is_calibrated(spark, large_dir, reported):
    scores = learning.target_miss_risk(spark, large_dir).toPandas().dropna()
    missed = scores.missed.astype(bool)
    pair_signs = np.sign(
        np.subtract.outer(scores.risk[missed].values, scores.risk[~missed].values)
    )
    auc = (pair_signs.mean() + 1) / 2
    assert auc > 0.68
    assert scores.risk.mean() == pytest.approx(missed.mean(), abs=0.02)
    assert reported["target_miss_risk", "area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_informative_external_feature_improves_risk_auc(spark, generated_dir):
    # Add a synthetic feature that almost determines the label, and one that is always null.
    features = learning.risk_feature_table(spark, generated_dir).selectExpr(
        "*",
        "if(missed, 500, 1500) + pmod(hash(id_municipio), 1200) AS income",
        "double(NULL) AS unknown",
    )
    _, metrics = forecast_missed_targets(features, outside=["income", "unknown"])
    assert metrics["area_under_roc"] > 0.9


def test_illiteracy_forecast_beats_mean_baseline(spark, large_dir, reported):
    scores = learning.illiteracy_risk_forecast(spark, large_dir).toPandas().dropna()
    error = rmse(scores.risk, scores.observed_share)
    assert error < 0.65 * scores.observed_share.std()
    assert reported["illiteracy_risk_forecast", "rmse"] == pytest.approx(
        error, rel=1e-9
    )


def test_nowcast_beats_estimate_and_previous_year_baselines(spark, large_dir, reported):
    scores = learning.small_sample_nowcast(spark, large_dir).toPandas().dropna()
    error = rmse(scores.nowcast, scores.taxa_2025)
    assert error < 0.9 * rmse(scores.taxa_2024, scores.taxa_2025)
    assert error < 0.6 * rmse(scores.taxa_estimada, scores.taxa_2025)
    assert reported["small_sample_nowcast", "rmse"] == pytest.approx(error, rel=1e-9)


def test_nowcast_falls_back_to_estimate_without_published_rates(spark, awkward_dir):
    data = Curated.from_folder(spark, awkward_dir, *SCHEMAS)
    historical_df = data.official.where("ano < 2025")
    scores, metrics = nowcast_rates(data.estimates, historical_df, data.directory)
    assert_rows_equal(
        scores.select("taxa_estimada", "nowcast"), [(25.0, 25.0), (100.0, 100.0)]
    )
    assert metrics["held_out_rows"] == 0


def test_cross_fit_does_not_leak_labels_within_municipality(spark):
    df = spark.range(120).selectExpr(
        "string(id % 60) AS id_municipio", "id", "2 * id + 1 AS y"
    )
    model = Model("gaussian", F.col("y"), [F.col("id")], fallback=F.lit(0.0))

    def predict(df) -> dict[int, float]:
        return {row.id: row.p for row in cross_fit(df, model, "p").collect()}

    baseline = predict(df)
    perturbed = predict(df.withColumn("y", F.expr("if(id = 7, 1e6, y)")))
    assert predict(df.repartition(5)) == baseline
    assert baseline[50] == pytest.approx(101, rel=0.01)
    assert (perturbed[7], perturbed[67]) == (
        baseline[7],
        baseline[67],
    ) and perturbed != baseline


def test_cross_fit_handles_single_class_and_constant_features(spark):
    df = spark.range(30).selectExpr("string(id) AS id_municipio")
    model = Model(
        "binomial", F.lit(True), [F.lit(0.0), F.lit(3.0)], fallback=F.lit(0.5)
    )
    assert all(0.9 < row.p <= 1 for row in cross_fit(df, model, "p").collect())


def test_profile_clusters_are_compact_ordered_and_deterministic(spark, large_dir):
    members = learning.vulnerability_profiles(spark, large_dir).toPandas()
    log_size = np.log1p(members.alunos_presentes)
    points = np.column_stack([members.taxa, members.percentual_participacao, log_size])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = members.profile.values - 1
    centroids = np.array(
        [points[labels == profile].mean(axis=0) for profile in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        sq_distances[np.arange(len(labels)), labels].sum() <= 0.55 * (points**2).sum()
    )

    means = members.drop(columns="id_municipio").groupby("profile").mean()
    assert means.taxa.is_monotonic_increasing
    expected = [
        (p, int((labels == p - 1).sum()), *means.loc[p].tolist()) for p in range(1, 5)
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert_rows_equal(
            learning.vulnerability_profile_summary(spark, large_dir), expected
        )


@pytest.mark.parametrize(
    "rates",
    [{50.0: 9}, {10.0: 5, 90.0: 1}, {10.0: 300, 10.001: 1, 10.002: 1, 90.0: 1}],
    ids=str,
)
def test_profile_count_matches_distinct_points_up_to_limit(spark, rates):
    rows = [
        (2024, str(n), rate, 80.0, 10)
        for n, rate in enumerate(Counter(rates).elements())
    ]
    members, _ = build_vulnerability_profiles(
        create_local_df(spark, rows, MEASURES_SCHEMA)
    )
    expected = [
        (n, rate, count) for n, (rate, count) in enumerate(rates.items(), start=1)
    ]
    assert_rows_equal(members.groupBy("profile", "taxa").count(), expected)
