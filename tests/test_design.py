import pytest

from hearthline.functions.student import t_critical_95
from hearthline.operators.design import SurveyDesign
from hearthline.operators.poverty import poverty_lines, with_poverty_terms
from hearthline.plans.uncertainty import quantile_standard_errors
from hearthline.reports.poverty import count_excluded_households, yearly_report
from tests import brute_force
from tests.support import assert_same_rows

SCHEMA = "survey_year int, inc_cu double, people double"


def test_poverty_measures_match_worked_example(frame):
    rows = [(2020, 4, 1), (2020, 10, 2), (2020, 20, 3), (2020, 30, 2)]
    # In 2021 an income of 12 equals the poverty line, so it doesn't count as poor.
    rows += [(2021, 6, 2), (2021, 12, 1), (2021, 20, 4), (2021, 50, 1)]
    expected = [
        (
            2020,
            18.0,
            4.358899,
            20.0,
            12.0,
            0.375,
            0.125,
            0.0625,
            0.259851,
            0.094819,
            0.059983,
        ),
        (
            2021,
            19.25,
            5.524903,
            20.0,
            12.0,
            0.25,
            0.125,
            0.0625,
            0.245495,
            0.122748,
            0.061374,
        ),
    ]
    assert_same_rows(
        yearly_report(SurveyDesign(frame(SCHEMA, rows), "people")),
        expected,
        tolerance=1e-5,
    )


def test_excluded_units_count_towards_design_sample_size(frame):
    rows = [(1, 10, 1), (1, 30, 3), (1, None, 2), (1, 99, None), (2, 99, 0)]
    design = SurveyDesign(frame(SCHEMA, rows), "people")
    means_df = design.means(
        {"mean": "inc_cu"}, ["survey_year"], where="inc_cu IS NOT NULL"
    )
    assert_same_rows(
        means_df,
        [(1, 2, 25.0, brute_force.mean_standard_error([(10, 1), (30, 3)], n_units=5))],
    )
    assert_same_rows(
        count_excluded_households(design),
        [(1, "no_income", 1), (1, "missing_weight", 1), (2, "no_weight", 1)],
    )


def test_standard_errors_are_numerically_stable_for_large_nearly_equal_values(frame):
    sample = [(1e9 + step / 4, 1.5 + step) for step in range(5)]
    rows = [(1, *row) for row in sample] + [(None, 0.1, 0.3), (None, 0.1, 0.7)]
    means_df = SurveyDesign(frame(SCHEMA, rows), "people").means(
        {"mean": "inc_cu"}, ["survey_year"]
    )
    se_by_year = dict(means_df.select("survey_year", "se_mean").collect())
    assert se_by_year == {
        1: pytest.approx(
            brute_force.mean_standard_error([(x - 1e9, w) for x, w in sample], 7)
        ),
        None: 0,
    }


def test_standard_error_is_null_for_single_unit(frame):
    assert SurveyDesign(frame(SCHEMA, [(1, 5, 2)]), "people").means(
        {"mean": "inc_cu"}
    ).collect() == [(1, 5, None)]


def test_t_critical_values_match_reference(frame):
    degrees_of_freedom = [1, 2, 3, 4, 9, 30, 100, 101, 5000]
    result_df = frame("n bigint", [(n,) for n in [0, *degrees_of_freedom]]).selectExpr(
        "n", t_critical_95("n")
    )
    assert_same_rows(
        result_df,
        [(0, None), *((n, brute_force.student_95(n)) for n in degrees_of_freedom)],
    )


def reference_woodruff_estimate(sample, p, n_units):
    estimate = brute_force.step_quantile(sample, p)
    if len(sample) == 1 or estimate == max(sample)[0]:
        return estimate, None if len(sample) == 1 else 0.0
    indicators = [(x <= estimate, w) for x, w in sample]
    t = brute_force.student_95(len(sample) - 1)
    low, high = (
        brute_force.mean(indicators)
        + sign * t * brute_force.mean_standard_error(indicators, n_units)
        for sign in (-1, 1)
    )
    if low < 0 or high > 1:
        return estimate, None
    return estimate, (
        brute_force.step_quantile(sample, high) - brute_force.step_quantile(sample, low)
    ) / (2 * t)


def test_income_accepts_sql_expression(frame):
    df = frame(
        "gross double, tax double", [(50.0, 20.0), (150.0, 50.0), (400.0, 100.0)]
    )
    terms_df = with_poverty_terms(
        df, "gross - tax", poverty_lines(df, "gross - tax", "1 + 1")
    )
    assert_same_rows(
        terms_df.select("pov_line", "pov_gap"), [(60.0, 0.5), (60.0, 0.0), (60.0, 0.0)]
    )


def test_complete_cases_excludes_rows_with_nulls_from_all_means(frame):
    design = SurveyDesign(
        frame("a double, b double, w double", [(1.0, 1.0, 1.0), (3.0, None, 1.0)]), "w"
    )
    for complete_cases, expected in ((False, (2, 2.0, 1.0)), (True, (1, 1.0, 1.0))):
        means_df = design.means({"a": "a", "b": "b"}, complete_cases=complete_cases)
        assert_same_rows(means_df.select("n_rows", "a", "b"), [expected])
