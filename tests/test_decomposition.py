"""Test decompositions against worked examples and check that their components sum to the total."""

import pytest
from hearthline.operators.decomposition import (
    decompose_matched_gap,
    decompose_shift_share,
)
from hearthline.operators.inequality import concentration_indices
from hearthline.operators.periods import distribution_drift
from hearthline.plans.migration import poverty_change_by_origin
from hearthline.plans.screening import code_drift
from tests.support import assert_same_rows


def test_new_poorer_group_produces_only_shift_effect(frame):
    df = frame(
        "t int, g string, y int, w double",
        [(1, None, 0, 4.0), (3, None, 0, 3.0), (3, "new", 1, 1.0)],
    )
    effects_df = decompose_shift_share(df, "y", "w", "t", "g").select(
        "g", "prev_period", "within_effect", "shift_effect"
    )
    assert_same_rows(effects_df, [(None, 1, 0.0, 1 / 32), ("new", 1, 0.0, 7 / 32)])


def test_gap_decomposes_into_explained_unexplained_and_unmatched(frame):
    focus_rows = [
        (True, "a", 0.5, 1.0),
        (True, None, 0.2, 3.0),
        (True, "only here", 1.0, 4.0),
    ]
    reference_rows = [(False, "a", 0.4, 1.0), (False, None, 0.0, 1.0)]
    df = frame(
        "side boolean, trait string, y double, w double",
        [*focus_rows, *reference_rows, (None, "a", 9.0, 9.0)],
    )
    expected = {
        "matched_share": 0.5,
        "gap": 0.4375,
        "explained": -0.1,
        "unexplained": 0.175,
        "unmatched": 0.3625,
    }
    assert decompose_matched_gap(df, "y", "w", "side", ["trait"]).select(
        *expected
    ).first().asDict() == pytest.approx(expected)


def test_concentration_index_assigns_same_rank_to_tied_values(frame):
    rows = [
        (5.0 if n % 2 else float(n % 37), 1.0 + n % 3, float(n % 11))
        for n in range(300)
    ]
    total_weight = sum(w for _, w, _ in rows)
    pairwise_sum = sum(
        w * v * z * ((x > y) - (x < y)) for x, w, z in rows for y, v, _ in rows
    )
    result_df = concentration_indices(
        frame("x double, w double, z double", [*rows, (None, 1.0, 9.0)]),
        "x",
        "w",
        {"part": "z"},
    )
    assert_same_rows(
        result_df,
        [
            (
                300,
                sum(w * z for _, w, z in rows) / total_weight,
                pairwise_sum / total_weight**2,
            )
        ],
    )


def test_drift_counts_reappearing_code_as_new(frame):
    df = frame(
        "t int, code int", [(1, 7), (1, None), (2, None), (2, None), (5, 7), (5, 8)]
    )
    assert_same_rows(
        distribution_drift(df, "code", "t", []),
        [(2, 1, 2, 0.5, 0, 1), (5, 2, 2, 1.0, 2, 1)],
    )


def test_drift_detects_waves_where_education_was_recoded_or_dropped(
    spark, larger_sample
):
    high_drift_df = code_drift(spark, larger_sample).filter(
        "variable = 'pe040' AND distance > 0.5"
    )
    assert_same_rows(high_drift_df.select("survey_year"), [(2014,), (2022,)])
