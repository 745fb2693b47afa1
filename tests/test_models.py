import numpy as np
import pytest
from hearthline.operators.learning import evaluate_classifier
from hearthline.operators.regression import fit_least_squares
from hearthline.operators.small_area import shrink_rates
from hearthline.plans import models
from hearthline.plans.breakdowns import small_area_poverty
from hearthline.plans.uncertainty import raked_weights
from tests.support import assert_same_rows, create_data_folder

SIMPLE_FEATURES = [
    "hh_size",
    "hh_educ_sup",
    "hh_wage_full",
    "hh_self_full",
    "hh_unem",
    "hh_retired",
    "intercept",
]


@pytest.mark.parametrize(
    "predictors", [["a", "0.1 * a", "1"], ["a", "0", "1"], ["a", "1 - a", "1"]]
)
def test_rank_deficient_fit_has_no_coefficients(frame, predictors):
    df = frame(
        "a double, y double, w double", [(a / 7, a * a, 1 + a / 3) for a in range(30)]
    )
    assert fit_least_squares(df, "y", predictors, "w").coefficients is None


def area_under_curve(labels, scores):
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0]
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


def test_validation_metrics_match_brute_force_on_holdout_set(spark, awkward_sample):
    holdout_pdf = (
        models.poverty_risk_model(spark, awkward_sample)
        .toPandas()
        .query("role == 'test'")
    )
    expected = []
    for year, wave_pdf in holdout_pdf.groupby("survey_year"):
        labels = wave_pdf.label.to_numpy()
        risks = wave_pdf.risk.to_numpy()
        auc = area_under_curve(labels, risks) if len(set(labels)) == 2 else None
        expected.append(
            (
                year,
                len(wave_pdf),
                labels.mean(),
                risks.mean(),
                np.mean((risks - labels) ** 2),
                auc,
            )
        )
    assert_same_rows(
        models.poverty_risk_validation(spark, awkward_sample), expected, tolerance=1e-6
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(frame):
    df = frame(
        "g int, p double, y int",
        [(1, 0.2, 0), (1, 0.5, 0), (1, 0.5, 1), (1, 0.9, 1), (2, 0.3, 1)],
    )
    assert_same_rows(
        evaluate_classifier(df, "p", "y", ["g"]).select("g", "auc"),
        [(1, 0.875), (2, None)],
    )


@pytest.mark.parametrize(
    "hh_ids",
    [[5, 10], [1, 5]],
    ids=["nothing to learn from", "one household to learn from"],
)
def test_models_handle_empty_or_single_row_training_set(spark, tmp_path, hh_ids):
    detail = {
        "hb010": 2020,
        "hx040": 1,
        "hx240": 1.0,
        "vhrentaa": 900.0,
        "vhpobreza": 1,
    }
    data_dir = create_data_folder(
        tmp_path,
        hh_register=[(2020, hh_id, None, 1.0) for hh_id in [*hh_ids, 77]],
        hh_detail=[detail | {"hb030": hh_id} for hh_id in hh_ids],
    )
    assert [
        0 <= row.risk <= 1
        for row in models.poverty_risk_model(spark, data_dir).collect()
    ] == [True] * 3
    assert [
        np.isfinite(row.inc_final)
        for row in models.income_imputation(spark, data_dir).collect()
    ] == [True] * 3


def test_regressions_return_null_without_valid_households(spark, tmp_path):
    data_dir = create_data_folder(tmp_path, hh_register=[(2020, 1)])
    assert {row[1:] for row in models.income_regression(spark, data_dir).collect()} == {
        (None, None, 0)
    }
    assert {
        row[1:] for row in models.migrant_income_gap(spark, data_dir).collect()
    } == {(None,) * 6}


def test_shrinkage_reduces_rmse_and_intervals_cover_true_rates(frame):
    rng = np.random.default_rng(1)
    cells = np.array(
        [
            (period, area, group)
            for period in range(15)
            for area in range(15)
            for group in range(3)
        ]
    )
    logit = -1.8 + cells @ [0.02, 0.05, 0.5] + rng.normal(0, 0.25, len(cells))
    true_rates = 1 / (1 + np.exp(-logit))
    sample_sizes = rng.integers(1, 40, len(cells))
    direct_rates = rng.binomial(sample_sizes, true_rates) / sample_sizes
    schema = "period int, place int, kind int, effective_n double, direct double, truth double"
    rates_pdf = shrink_rates(
        frame(schema, zip(*cells.T, sample_sizes, direct_rates, true_rates)),
        "period",
        "place",
        "kind",
    ).toPandas()
    empirical_rmse = np.sqrt(((rates_pdf.estimate - rates_pdf.truth) ** 2).mean())
    assert empirical_rmse < 0.5 * np.sqrt(
        ((rates_pdf.direct - rates_pdf.truth) ** 2).mean()
    )
    assert np.sqrt((rates_pdf.rmse**2).mean()) == pytest.approx(
        empirical_rmse, rel=0.25
    )
    assert rates_pdf.truth.between(rates_pdf.ci_low, rates_pdf.ci_high).mean() > 0.88


def test_small_area_estimates_predict_larger_sample_better_than_direct_estimates(
    spark, small_sample, larger_sample
):
    small_pdf, large_pdf = (
        small_area_poverty(spark, data_dir).toPandas()
        for data_dir in (small_sample, larger_sample)
    )
    joined_pdf = small_pdf.merge(
        large_pdf, on=["survey_year", "region", "origin"], suffixes=("", "_full")
    )
    assert (joined_pdf.pov - joined_pdf.pov_direct_full).abs().mean() < 0.8 * (
        joined_pdf.pov_direct - joined_pdf.pov_direct_full
    ).abs().mean()
