"""Test linearised standard errors against their definitions and the standard deviation over repeated samples."""

import math

import numpy as np
import pytest
from hearthline.operators.clusters import estimate_clustered_shares
from hearthline.operators.design import SurveyDesign
from hearthline.operators.linearisation import (
    gini_standard_error,
    poverty_rate_standard_error,
)
from hearthline.plans.uncertainty import linearised_indicator_errors
from tests.support import assert_same_rows


def poverty_influence(x, w):
    q1, median, q3 = (
        x[np.argmax(w.cumsum() >= p * w.sum() - 1e-9)] for p in (0.25, 0.5, 0.75)
    )
    is_poor = x < 0.6 * median
    bandwidth = 0.79 * (q3 - q1) * len(x) ** -0.2
    if not bandwidth:
        return np.average(is_poor, weights=w), None
    density_at_line, density_at_median = (
        w @ np.exp(-(((x - point) / bandwidth) ** 2) / 2)
        for point in (0.6 * median, median)
    )
    influence = is_poor - 0.6 * density_at_line / density_at_median * (x <= median)
    return (
        np.average(is_poor, weights=w),
        (influence - np.average(influence, weights=w)) / w.sum(),
    )


def gini_influence(x, w):
    """Return the pairwise Gini and its gradient with respect to the weights, using complex-step differentiation."""
    if w @ x == 0:
        return None, None
    weights = w + 1e-20j * np.eye(len(w))
    ginis = ((weights @ np.abs(x[:, None] - x)) * weights).sum(axis=1) / (
        2 * weights.sum(axis=1) * (weights @ x)
    )
    return ginis[0].real, ginis.imag / 1e-20


def test_standard_errors_match_standard_deviation_over_independent_samples(frame):
    rng = np.random.default_rng(3)
    ids = np.arange(60_000)
    rows = zip(
        ids % 150, ids, rng.lognormal(9, 0.6, len(ids)), rng.uniform(1, 4, len(ids))
    )
    design = SurveyDesign(frame("draw int, id bigint, x double, w double", rows), "w")
    for result_df in (
        poverty_rate_standard_error(design, "x", ["draw"]),
        gini_standard_error(design, "x", "id", ["draw"]),
    ):
        result_pdf = result_df.toPandas()
        assert result_pdf.se.mean() == pytest.approx(
            result_pdf.estimate.std(), rel=0.15
        )


def test_perfectly_correlated_cluster_members_count_as_one_observation(frame):
    df = frame(
        "stratum int, home int, y int",
        [(None, hh_id, int(hh_id < 10)) for hh_id in range(40)] * 3,
    )
    expected_se = math.sqrt(0.25 * 0.75 / 39)
    assert_same_rows(
        estimate_clustered_shares(df, "y", "2.5D", ["stratum"], "home"),
        [(120, 40, 0.25, expected_se, 119 / 39)],
    )


def test_standard_error_is_zero_when_outcome_is_constant_within_strata(frame):
    df = frame(
        "stratum int, home int, y int",
        [(hh_id % 3, hh_id, int(hh_id % 3 == 0)) for hh_id in range(31)],
    )
    assert (
        estimate_clustered_shares(df, "y", "0.7D", ["stratum"], "home").first().se == 0
    )
