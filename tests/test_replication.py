import random

import numpy as np
import pytest

from hearthline.operators.replication import (
    GroupJackknife,
    PoissonBootstrap,
    replicate_indicators,
)
from hearthline.plans.uncertainty import bootstrap_indicator_intervals
from tests import brute_force
from tests.support import assert_same_rows


@pytest.mark.parametrize("scheme", [GroupJackknife(7), PoissonBootstrap(12, seed=3)])
def test_replicate_indicators_match_reweighted_samples(frame, scheme):
    rng = random.Random(5)

    def make_household(row_id):
        return (
            row_id,
            rng.choice([0, 6000, 10000, rng.randint(-900, 40000)]),
            rng.randint(1, 40) / 4,
        )

    groups = {
        g: list(map(make_household, ids))
        for g, ids in {1: range(-50, 350), 2: range(3), None: [9]}.items()
    }
    expected = []
    for group, rows in groups.items():
        counts = scheme.counts(
            np.array([row[0] for row in rows]), np.arange(1, scheme.n_replicates + 1)
        )
        for replicate, draw_counts in enumerate([[1] * len(rows), *counts.tolist()]):
            if sample := [
                (x, w * n_draws)
                for (_, x, w), n_draws in zip(rows, draw_counts)
                if n_draws
            ]:
                indicators = brute_force.gini(sample), brute_force.poverty_rate(sample)
                expected.append((group, replicate, len(sample), *indicators))
    df = frame(
        "g int, id bigint, x double, w double",
        [(g, *row) for g, rows in groups.items() for row in rows],
    )
    assert_same_rows(
        replicate_indicators(df.repartition(5), "x", "w", "id", scheme, ["g"]), expected
    )


def test_bootstrap_counts_approximate_independent_poisson_draws():
    counts = (
        PoissonBootstrap(50).counts(np.arange(20_000), np.arange(1, 51)).astype(float)
    )
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(counts) - np.eye(50)).max() < 0.04


def resampled_indicators(sample, rng):
    x, w = np.array(sorted(sample)).T
    weights = rng.multinomial(len(x), np.full(len(x), 1 / len(x)), size=3000) * w
    cum_weights = weights.cumsum(axis=1)
    total_weight = weights.sum(axis=1)
    poverty_lines = 0.6 * x[(cum_weights >= total_weight[:, None] / 2).argmax(axis=1)]
    return {
        "pov": (weights * (x < poverty_lines[:, None])).sum(axis=1) / total_weight,
        "gini": (weights * x * (2 * cum_weights - weights)).sum(axis=1)
        / total_weight
        / (weights @ x)
        - 1,
    }


def test_bootstrap_is_deterministic_and_handles_degenerate_waves(spark, awkward_sample):
    rows = bootstrap_indicator_intervals(spark, awkward_sample).collect()
    assert all(row.se is None if row.estimate is None else row.se >= 0 for row in rows)
    assert_same_rows(bootstrap_indicator_intervals(spark, awkward_sample), rows)
