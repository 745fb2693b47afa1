import math
import random
from itertools import accumulate

import pytest

from hearthline.operators import inequality
from hearthline.operators.ranking import BlockBoundaries
from hearthline.plans.poverty import approx_income_percentiles, approx_poverty_and_gini
from tests import brute_force
from tests.support import assert_same_rows

SCHEMA = "g int, id bigint, x double, w double"


def make_grouped_df(frame, samples):
    return frame(
        SCHEMA,
        [
            (g, row_id, *row)
            for g, sample in samples.items()
            for row_id, row in enumerate(sample)
        ],
    )


def make_skewed_sample(size):
    """Generate (income, weight) pairs: about a third of incomes are zero and a third are within 0.01 of 9000."""
    rng = random.Random(size)
    incomes = [
        rng.choice([0.0, 9000 + rng.random() / 100, rng.gauss(9000, 8000)])
        for _ in range(size)
    ]
    return [(income, rng.uniform(0.1, 30)) for income in incomes]


def test_gini_matches_worked_examples(frame):
    samples = {
        1: zip([10, 20, 30, 40], [1, 1, 1, 1]),
        2: zip([10, 20, 30, 40], [1, 2, 3, 4]),
        3: zip([10, 20, 20, 100], [1.5, 0.5, 2, 4]),
        4: zip([-10, 0, 10, 40], [1, 1, 1, 1]),
        5: zip([-5, 5], [2, 2]),
    }
    expected = [
        (1, 4, 1 / 4),
        (2, 4, 9 / 50),
        (3, 4, 551 / 1488),
        (4, 4, 1.0),
        (5, 2, None),
    ]
    assert_same_rows(
        inequality.gini(make_grouped_df(frame, samples), "x", "w", ["g"]), expected
    )


def test_gini_is_exactly_zero_for_equal_incomes(frame):
    df = make_grouped_df(frame, {0: [(1234.57, weight / 7) for weight in range(1, 50)]})
    assert inequality.gini(df, "x", "w").first().gini == 0


def test_gini_matches_pairwise_definition_and_is_scale_invariant(frame):
    sample = make_skewed_sample(1500)
    samples = {
        1: sample,
        2: [(x * 1e6, w) for x, w in sample],
        None: [(x, w / 1e6) for x, w in sample],
    }
    result_df = inequality.gini(
        make_grouped_df(frame, samples).repartition(5), "x", "w", ["g"]
    )
    assert_same_rows(
        result_df, [(g, len(sample), brute_force.gini(sample)) for g in samples]
    )


def test_skewed_value_is_split_across_blocks(frame):
    df = make_grouped_df(frame, {0: make_skewed_sample(6000)})
    boundaries = BlockBoundaries.fit(df, "x", "id")
    block_ids = [
        row.block for row in boundaries.assign(df).orderBy("x", "id").collect()
    ]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, set(block_ids))) < 3 * len(block_ids) / (
        len(boundaries.value_cuts) + 1
    )


def test_lorenz_points_match_worked_example(frame):
    points_df = inequality.lorenz_points(
        make_grouped_df(frame, {0: zip([10, 20, 30, 40], [1, 2, 3, 4])}), "x", "w", "id"
    )
    expected = [(0.05, 1 / 30), (0.2, 1 / 6), (0.45, 7 / 15), (0.8, 1.0)]
    assert_same_rows(points_df.select("pop_share", "inc_share"), expected)


def test_lorenz_points_break_ties_by_id_across_blocks(frame):
    sample = make_skewed_sample(2000) + [(-0.0, 1.0)]
    sorted_rows = sorted((x, row_id, w) for row_id, (x, w) in enumerate(sample))
    expected = zip(
        (row_id for _, row_id, _ in sorted_rows),
        accumulate(w for _, _, w in sorted_rows),
    )
    points_df = inequality.lorenz_points(
        make_grouped_df(frame, {None: sample}), "x", "w", "id", ["g"]
    )
    assert_same_rows(points_df.select("id", "cum_weight"), expected)


def test_lorenz_ordinates_interpolate_within_boundary_row(frame):
    ordinates_df = inequality.lorenz_ordinates(
        make_grouped_df(frame, {0: [(10, 1), (30, 3)]}), "x", "w", [0.1, 0.25, 0.5]
    )
    assert_same_rows(
        ordinates_df.select("pop_share", "inc_share"),
        [(0.1, 0.04), (0.25, 0.1), (0.5, 0.4)],
    )


def test_deciles_and_ratios_for_evenly_spaced_incomes(frame):
    df = make_grouped_df(frame, {0: [(10 * rank, 1) for rank in range(1, 11)]})
    limits_df = inequality.decile_limits(df, "x", "w")
    assert limits_df.first().limits == pytest.approx(range(10, 101, 9))
    deciles_df = inequality.with_deciles(df, "x", limits_df)
    assert_same_rows(
        deciles_df.select("x", "decile", "quintile"),
        [(10.0 * k, k, (k + 1) // 2) for k in range(1, 11)],
    )
    ratios_df = inequality.top_to_bottom_ratios(
        inequality.quantile_group_means(deciles_df, "x", "w")
    )
    assert_same_rows(ratios_df, [(95 / 15, 1.0)])


def test_income_on_boundary_is_assigned_to_lowest_matching_decile(spark, frame):
    limits_df = spark.sql("SELECT array(0D, 5, 5, 5, 6, 7, 8, 9, 10, 11, 12) AS limits")
    deciles_df = inequality.with_deciles(
        frame("x double", [(-1,), (0,), (5,), (5.5,), (12,), (13,), (None,)]),
        "x",
        limits_df,
    )
    assert dict(deciles_df.select("x", "decile").collect()) == {
        -1: None,
        0: 1,
        5: 1,
        5.5: 4,
        12: 10,
        13: None,
        None: None,
    }


def test_theil_components_sum_to_total(frame):
    samples = {
        g: [(x * scale, w) for x, w in make_skewed_sample(50) if x > 0]
        for g, scale in [(1, 1), (2, 3), (None, 9)]
    }
    pooled_sample = sum(samples.values(), [])
    overall_mean = brute_force.mean(pooled_sample)
    components_df = inequality.theil_decomposition(
        make_grouped_df(frame, samples), "x", "w", "g"
    )
    total_theil = brute_force.mean(
        [(x / overall_mean * math.log(x / overall_mean), w) for x, w in pooled_sample]
    )
    assert components_df.selectExpr("sum(within_part + between_part)").first()[
        0
    ] == pytest.approx(total_theil)


def test_approximate_gini_falls_back_to_exact_when_incomes_nearly_cancel(frame):
    cancelling_sample = [
        (sign * (1000 + step / 10), 1) for sign in (-1, 1) for step in range(20)
    ] + [(3, 1)]
    samples = {1: make_skewed_sample(800), 2: cancelling_sample}
    for row in inequality.approximate_gini(
        make_grouped_df(frame, samples), "x", "w", ["g"], 0.005
    ).collect():
        assert row.gini == pytest.approx(
            brute_force.gini(samples.pop(row.g)), abs=0.005
        )
    assert not samples


def assert_rank_within(sample, income, p, tolerance):
    assert brute_force.mean([(x < income, w) for x, w in sample]) <= p + tolerance
    assert brute_force.mean([(x <= income, w) for x, w in sample]) >= p - tolerance
