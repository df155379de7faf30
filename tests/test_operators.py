from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from primerlake import CheckFailed, NotConverged
from primerlake.operators import checks, profiling
from primerlake.operators.codes import Codebook
from primerlake.operators.copies import (
    MAX_BROADCAST_BYTES,
    deduplicate_by_key,
    filter_by_keys,
    number_duplicates,
)
from primerlake.operators.raking import rake
from primerlake.operators.ranking import exact_quantiles, with_rank
from primerlake.operators.reshape import unpivot_years
from primerlake.operators.rules import screen
from primerlake.operators.sampling import sample_exact
from primerlake.plans.targets import unpivot_targets
from primerlake.queries.trends import municipality_trajectory
from primerlake.reports.targets import target_revisions
from primerlake.reports.trends import snapshot_revisions
from primerlake.session import create_local_df
from tests.awkward_tables import A
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def numbers():
    """Return (group, value) rows with many ties, negatives, a null group and a single-row group."""
    rng = random.Random(1)
    values = [rng.choice([0.0, 2.5, rng.uniform(-9, 9)]) for _ in range(600)]
    return [
        *((rng.choice(["a", "b", None]), value) for value in values),
        ("alone", 1.0),
    ]


def test_rank_counts_smaller_values_within_group(spark, numbers):
    rows = [row for row in numbers if row[0] is not None]
    expected = [(g, v, 1 + sum(g2 == g and v2 < v for g2, v2 in rows)) for g, v in rows]
    df = create_local_df(spark, [*rows, ("a", None)], "g string, v double")
    assert_rows_equal(
        with_rank(df, ["g"], "v", "rank", 0.7), [*expected, ("a", None, None)]
    )


def test_quantiles_match_numpy(spark, numbers):
    probabilities = {"low": 0.0, "third": 1 / 3, "p90": 0.9, "high": 1.0}
    groups = {g: [v for key, v in numbers if key == g] for g, _ in numbers}
    expected = [
        (g, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for g, values in groups.items()
    ]
    df = create_local_df(spark, [*numbers, ("a", None)], "g string, v double")
    assert_rows_equal(exact_quantiles(df, ["g"], "v", probabilities, 0.7), expected)


@pytest.mark.parametrize("max_inline", [64, 1], ids=["compiled", "joined"])
def test_codebook_decodes_identically_when_inlined_or_joined(spark, max_inline):
    entries = [("1", "one"), ("1", "one"), ("2", None), ("", "blank")]
    codes = [("1",), ("1 ",), ("01",), ("2",), ("",), (None,)]
    df = create_local_df(spark, codes, "code string")

    def decode(entries):
        codebook = Codebook(
            create_local_df(spark, entries, "c string, l string"), max_inline
        )
        return codebook.decode(df, "code", "label")

    assert_rows_equal(
        decode(entries), [(code, dict(entries).get(code)) for (code,) in codes]
    )
    with pytest.raises(CheckFailed):
        decode([*entries, ("1", "uno")])


def test_screen_uses_first_matching_rule_and_ignores_null_conditions(spark):
    df = create_local_df(spark, [(1,), (5,), (9,), (None,)], "x bigint")
    valid_df, rejected_df = screen(
        df, {"huge": "x > 8", "big": F.col("x") > 4}, "reason"
    )
    assert_rows_equal(valid_df, [(1,), (None,)])
    assert_rows_equal(rejected_df, [(5, "big"), (9, "huge")])
    assert screen(df, {}, "reason").approved.count() == 4


def test_deduplicate_by_key_keeps_first_row_intact(spark):
    rows = [
        ("k", 2, 1, "late"),
        ("k", 1, 9, "second"),
        ("k", 1, 3, None),
        (None, 1, 1, "x"),
    ]
    df = create_local_df(spark, rows, "key string, time int, n int, value string")
    assert_rows_equal(deduplicate_by_key(df, ["key"], ["time", "n"]), rows[2:])


def test_filter_by_keys_is_consistent_across_broadcast_threshold(spark):
    df, keys_df = spark.range(9), spark.range(2)
    assert_rows_equal(filter_by_keys(df, keys_df, MAX_BROADCAST_BYTES), [(0,), (1,)])
    assert_rows_equal(
        filter_by_keys(df, keys_df, MAX_BROADCAST_BYTES + 1),
        filter_by_keys(df, keys_df, 0),
    )


def test_duplicates_are_numbered_across_chunks(spark):
    counts = {"hot": 25, None: 10, "rare": 1}
    df = create_local_df(
        spark, [(key,) for key in Counter(counts).elements()], "key string"
    )
    expected = [
        (key, n + 1) for key in (None, "hot", "rare") for n in range(counts[key])
    ]
    assert [
        tuple(row) for row in number_duplicates(df, "n", chunk=10).collect()
    ] == expected


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS x")
    sample = Counter(row.x for row in sample_exact(df, 300, seed=1).collect())
    shuffled_df = df.orderBy(F.rand(2)).repartition(11)
    assert (
        Counter(row.x for row in sample_exact(shuffled_df, 300, seed=1).collect())
        == sample
    )
    assert Counter(row.x for row in sample_exact(df, 300, seed=2).collect()) != sample
    assert (
        sample.total() == 300
        and 70 < sample.pop(None) < 130
        and set(sample.values()) == {1}
    )


def test_duplicate_lookup_keys_fail_only_when_matched(spark):
    lookup_df = create_local_df(
        spark, [(1,), (2,), (2,), (None,), (None,)], "id bigint"
    )
    no_fanout_df = create_local_df(spark, [(1,), (3,), (None,)], "id bigint")
    checks.require_many_to_one(no_fanout_df, lookup_df, ["id"], "The lookup")
    checks.require_checks_passed(
        checks.cardinality_report(no_fanout_df, lookup_df, ["id"])
    )
    with pytest.raises(CheckFailed, match="The lookup multiplies rows"):
        checks.require_many_to_one(spark.range(3), lookup_df, ["id"], "The lookup")
    with pytest.raises(CheckFailed, match="'rows_after': 4"):
        checks.require_checks_passed(
            checks.cardinality_report(spark.range(3), lookup_df, ["id"])
        )


def test_check_with_null_result_fails(spark):
    with pytest.raises(CheckFailed):
        checks.require_checks_passed(
            create_local_df(spark, [(None,)], "passed boolean")
        )


def test_unpivot_years_matches_columns_by_name(spark):
    wide_df = spark.sql(
        "SELECT 'k' AS key, 1 AS t_2024, NULL AS t_2099, 3 AS t_2024_old"
    )
    long_df = unpivot_years(wide_df, ["key"], "t_", "year", "value")
    assert_rows_equal(long_df, [("k", 2024, 1.0), ("k", 2099, None)])
    with pytest.raises(CheckFailed):
        unpivot_years(wide_df, ["key"], "other_", "year", "value")


def test_raking_converges_to_both_margins_from_poor_initial_weights(spark):
    rng = random.Random(3)
    cells = [
        (unit, stratum, rng.uniform(0.1, 5) * scale, rng.randint(1, 500))
        for unit in range(40)
        for stratum, scale in {"a": 1e-3, "b": 1.0, "c": 1e3}.items()
        if rng.random() < 0.6
    ]
    df = create_local_df(
        spark, cells, "unit int, stratum string, weight double, wanted int"
    )
    args = (df, "unit", "stratum", ["a", "b", "c", "unused"], "weight", "wanted")
    result = rake(*args)
    factors = {(row.unit, row.stratum): row.factor for row in result.factors.collect()}
    for margin in (0, 1):
        target_totals = Counter()
        actual_totals = Counter()
        for cell in cells:
            target_totals[cell[margin]] += cell[3]
            actual_totals[cell[margin]] += cell[2] * factors[cell[:2]]
        assert actual_totals == pytest.approx(target_totals, rel=1e-8)
    assert result.iterations < 20
    with pytest.raises(NotConverged, match="after 2 iterations"):
        rake(*args, max_iterations=2)


def test_schema_catalog_truncates_long_comments(spark):
    df = spark.range(1).withMetadata("id", {"comment": "x" * 200})
    assert_rows_equal(
        profiling.schema_catalog(spark, {"t": df}), [("t", "id", 1, "bigint", "x" * 90)]
    )


def test_single_vintage_has_no_revisions(spark):
    wide_df = spark.sql(
        "SELECT 2024L ano, 'm' id_municipio, '5' rede, 70D meta_alfabetizacao_2024"
    )
    assert target_revisions(unpivot_targets(wide_df)).isEmpty()


def test_empty_snapshot_marks_all_rows_as_removed(spark, lake):
    table = lake.bronze("municipio")
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    snapshot_df = spark.sql(
        "SELECT 2024L ano, 'm' id_municipio, '5' rede, 70D taxa_alfabetizacao"
    )
    for day, df in zip(
        days, [snapshot_df, snapshot_df.limit(0), snapshot_df], strict=True
    ):
        table.write(df, day)
    changes = snapshot_revisions(table.history(), table.days())
    assert_rows_equal(
        changes.select("data_ingestao", "change_kind"),
        [(days[1], "removed"), (days[2], "added")],
    )
    assert snapshot_revisions(table.history(days[:1]), days[:1]).isEmpty()


def test_trajectory_filters_by_municipality(spark, awkward_dir):
    points = municipality_trajectory(spark, awkward_dir, [A]).select(
        "point_no", "ano", "taxa"
    )
    assert_rows_equal(points, [(1, 2023, 60.0), (2, 2024, 75.0), (3, 2025, 25.0)])
