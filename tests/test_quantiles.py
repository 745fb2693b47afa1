import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.operators import linking, quantiles
from hearthline.operators.quantiles import (
    QuantileRule,
    weighted_median,
    weighted_quantiles,
)
from tests import brute_force

SCHEMA = "g int, x double, w double"
PROBABILITIES = [0, 0.1, 0.3, 0.5, 0.9, 1]
REFERENCE_IMPLEMENTATIONS = {
    QuantileRule.STEP: brute_force.step_quantile,
    QuantileRule.FREQUENCY: brute_force.frequency_quantile,
}

WORKED_EXAMPLES = [
    # values, weights, then the quantiles at 0.1, 0.5 and 0.9 by the frequency rule and by the step rule
    ([10, 20, 30, 40], [1, 1, 1, 1], [13, 25, 37], [10, 20, 40]),
    ([10, 20, 30, 40], [1, 2, 3, 4], [19, 30, 40], [10, 30, 40]),
    ([10, 20, 20, 100], [1.5, 0.5, 2, 4], [17, 60, 100], [10, 20, 100]),
    ([-10, 0, 10, 40], [1, 1, 1, 1], [-7, 5, 31], [-10, 0, 40]),
    ([7], [3], [7, 7, 7], [7, 7, 7]),
]


def compute_quantiles_by_group(frame, samples, probabilities, rule, **options):
    rows = frame(SCHEMA, [(g, *row) for g, sample in samples.items() for row in sample])
    found = weighted_quantiles(rows, "x", "w", probabilities, ["g"], rule, **options)
    return {row.g: row.quantiles for row in found.collect()}


def assert_matches_reference(frame, samples, rule):
    found = compute_quantiles_by_group(frame, samples, PROBABILITIES, rule)
    for group, sample in samples.items():
        assert found[group] == pytest.approx(
            [REFERENCE_IMPLEMENTATIONS[rule](sample, p) for p in PROBABILITIES],
            rel=1e-12,
            abs=1e-6,
        )


def test_worked_examples(frame):
    samples = {
        number: list(zip(values, weights))
        for number, (values, weights, _, _) in enumerate(WORKED_EXAMPLES)
    }
    frequency = compute_quantiles_by_group(
        frame, samples, [0.1, 0.5, 0.9], QuantileRule.FREQUENCY
    )
    step = compute_quantiles_by_group(
        frame, samples, [0.1, 0.5, 0.9], QuantileRule.STEP
    )
    for number, (_, _, by_frequency, by_step) in enumerate(WORKED_EXAMPLES):
        assert frequency[number] == pytest.approx(by_frequency)
        assert step[number] == by_step


values = st.sampled_from([-0.0, 0.0, 1.0, 1.0001, 1e-300]) | st.floats(-1e6, 1e6)
weights = st.sampled_from([0.1, 1.0]) | st.integers(1, 5000).map(
    lambda hundredths: hundredths / 100
)


@pytest.mark.parametrize("rule", QuantileRule)
@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    samples=st.lists(
        st.lists(st.tuples(values, weights), min_size=1, max_size=12),
        min_size=15,
        max_size=25,
    )
)
def test_any_sample_gives_the_defined_quantiles(frame, rule, samples):
    assert_matches_reference(frame, dict(enumerate(samples)), rule)


def test_a_target_met_exactly_does_not_depend_on_the_scale_of_the_weights(frame):
    samples = {
        n: [(float(x), weight) for x in range(1, 101)]
        for n, weight in enumerate([1, 0.1, 0.7, 1e-9, 3e12])
    }
    found = compute_quantiles_by_group(
        frame, samples, [0.1, 0.3, 0.5, 0.7], QuantileRule.STEP
    )
    assert list(found.values()) == [[10, 30, 50, 70]] * len(samples)


def test_crowded_cells_are_narrowed_until_they_are_small(frame, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BRACKET_ROWS", 5)
    draw = random.Random(1)
    nested = [
        (1000 + draw.random() * width, draw.randint(1, 9))
        for width in (1, 1e-5, 1e-10)
        for _ in range(200)
    ]
    samples = {1: nested, None: [(5.0, 1)] * 300 + nested[:100]}
    found = compute_quantiles_by_group(frame, samples, PROBABILITIES, QuantileRule.STEP)
    assert found == {
        g: [brute_force.step_quantile(sample, p) for p in PROBABILITIES]
        for g, sample in samples.items()
    }


def test_more_groups_than_can_be_broadcast(frame, monkeypatch):
    monkeypatch.setattr(linking, "MAX_BROADCAST_ROWS", 10)
    draw = random.Random(2)
    samples = {
        g: [(draw.randint(-5, 50) * 1.0, draw.randint(1, 9) / 4) for _ in range(9)]
        for g in [None, *range(30)]
    }
    assert_matches_reference(frame, samples, QuantileRule.FREQUENCY)


def test_whole_weights_agree_with_the_built_in_percentile(frame):
    draw = random.Random(3)
    rows = frame(
        SCHEMA,
        [(0, draw.lognormvariate(9, 1), draw.randint(1, 20)) for _ in range(500)],
    ).repartition(7)
    expected = rows.selectExpr("percentile(x, array(0.25, 0.5), bigint(w))").first()[0]
    found = weighted_quantiles(
        rows, "x", "w", [0.25, 0.5], rule=QuantileRule.FREQUENCY
    ).first()
    assert found.quantiles == pytest.approx(expected)


def test_rows_without_a_value_or_weight_do_not_count(frame):
    unusable = [(None, 9), (math.nan, 9), (50, 0), (60, None), (70, -2), (80, math.nan)]
    rows = frame(
        SCHEMA, [(1, 1, 1), (1, 3, 1), *((g, *row) for g in (1, 2) for row in unusable)]
    )
    assert weighted_median(rows, "x", "w", ["g"]).collect() == [(1, 2)]


def test_the_extremes_of_the_doubles_keep_their_order(frame):
    extremes = [-math.inf, -1e308, -5e-324, 0, 5e-324, 1e308, math.inf]
    shares = [(place + 0.5) / len(extremes) for place in range(len(extremes))]
    assert compute_quantiles_by_group(
        frame, {0: [(x, 1) for x in extremes]}, shares, QuantileRule.STEP
    ) == {0: extremes}


def test_a_rank_error_is_respected_with_heavy_rows_and_ties(frame):
    draw = random.Random(4)
    sample = [
        (draw.choice([1000.0, 1000 + draw.random() * 9]), draw.paretovariate(1.2))
        for _ in range(3000)
    ]
    probabilities = [percent / 100 for percent in range(1, 100, 7)]
    found = compute_quantiles_by_group(
        frame, {0: sample}, probabilities, QuantileRule.STEP, rank_error=0.05
    )[0]
    for p, quantile in zip(probabilities, found, strict=True):
        assert brute_force.mean([(x < quantile, w) for x, w in sample]) <= p + 0.05
        assert brute_force.mean([(x <= quantile, w) for x, w in sample]) >= p - 0.05


def test_probabilities_are_checked(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        weighted_quantiles(frame(SCHEMA, []), "x", "w", [50])
