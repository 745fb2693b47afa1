"""Test harmonisation against hand-computed cases covering questionnaire changes and missing responses."""

import pytest

from hearthline.codebook import MONTH_LETTERS
from hearthline.functions.recodes import household_of
from hearthline.harmonise.families import assign_families
from hearthline.harmonise.households import household_table
from hearthline.harmonise.members import build_household_composition
from hearthline.harmonise.persons import build_adult_table
from hearthline.harmonise.regions import Regions
from hearthline.sources.tables import RecordTables
from tests.support import assert_same_rows

REGIONS = Regions({"N1": "NOR"}, ["NOR"])


@pytest.fixture(scope="module")
def records(frame):
    return lambda **tables: RecordTables(
        lambda record_type: frame(record_type.schema, tables.get(record_type.table, []))
    )


def make_monthly_columns(prefix, code):
    return {prefix + letter: code for letter in MONTH_LETTERS}


def test_household_ids_are_exact_for_any_person_id(frame):
    ids = [0, 99, 100, -1, -100, -101, 2**63 - 1, -(2**63), 900_719_925_474_099_399]
    assert_same_rows(
        frame("id bigint", zip(ids)).selectExpr("id", household_of("id")),
        [(n, n // 100) for n in ids],
    )


def test_source_columns_depend_on_survey_year(records):
    responses = {
        "pb030": 101,
        "pb210": 1,
        "pe040": 300,
        "pe040_f": -2,
        "pe041": 540,
        "pl015": None,
        "pl016": 1,
    }
    responses |= {"pl200": 20, "pl050": 10, "pl051": 40, "pl051b": 39}
    years = [2010, 2011, 2013, 2014, 2020, 2021]
    tables = records(
        adult_detail=[responses | {"pb010": year} for year in years],
        person_register=[{"rb010": year, "rb030": 101, "rb280": 3} for year in years],
    )
    expected = [
        (2010, 1, 0, 1, None),
        (2011, 1, 0, 0, None),
        (2013, 1, 0, 0, None),
        (2014, 1, 3, 0, None),
        (2020, 1, 3, 0, None),
        (2021, 0, 5, 1, 0),
    ]
    adults_df = build_adult_table(tables).select(
        "survey_year", "country_home", "educ", "white_collar", "exper"
    )
    assert_same_rows(adults_df, expected)


def test_mortgage_and_retirement_codes_depend_on_survey_year(records):
    responses = {
        "hb030": 1,
        "hb080": 101,
        "hh020": 1,
        "hh021": 3,
        "hs010_f": None,
        "hs011_f": 1,
    }
    years = [2007, 2008, 2009, 2011]
    tables = records(
        hh_register=[(year, 1) for year in years],
        hh_detail=[responses | {"hb010": year} for year in years],
        adult_detail=[
            {"pb010": year, "pb030": 101}
            | make_monthly_columns("pl210", 6)
            | make_monthly_columns("pl211", 6)
            for year in years
        ],
    )
    households_df = household_table(tables, REGIONS)
    expected = [
        (2007, None, 1.0, 0.0),
        (2008, 1, 1.0, 0.0),
        (2009, 1, 0.0, 1.0),
        (2011, 0, 0.0, 1.0),
    ]
    assert len(households_df.columns) == 68
    assert_same_rows(
        households_df.select(
            "survey_year", "hh_mortgage", "head_retired", "hh_other_inactive"
        ),
        expected,
    )


def test_head_from_another_household_populates_only_activity_columns(records):
    head_ids = {1: 101, 2: 101, 3: 101, 4: 401, 5: None}
    tables = records(
        hh_register=[(2020, hh_id, "N1" if hh_id == 1 else "n1") for hh_id in head_ids]
        * 2,
        hh_detail=[(2020, hh_id, head_id) for hh_id, head_id in head_ids.items()] * 2,
        person_register=[
            {"rb010": 2020, "rb030": person_id, "rb080": 1980}
            for person_id in (101, 401)
        ],
        adult_detail=[{"pb010": 2020, "pb030": 101} | make_monthly_columns("pl211", 5)]
        * 2,
    )
    expected = [
        ("NOR", 101, 40, 1.0),
        *[(None, 101, None, 1.0)] * 2,
        (None, 401, None, None),
        (None, None, None, None),
    ]
    assert_same_rows(
        household_table(tables, REGIONS).select(
            "hh_region", "head_id", "head_age", "head_unem"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("skip_nulls", "expected"), [(False, (None, 1, None)), (True, (1, 1, 30.0))]
)
def test_null_response_propagates_only_to_its_own_aggregate(
    records, skip_nulls, expected
):
    tables = records(
        hh_register=[(2020, 1)],
        person_register=[
            {"rb010": 2020, "rb030": 101, "rb080": 1990},
            {"rb010": 2020, "rb030": 103},
        ],
        adult_detail=[
            {"pb010": 2020, "pb030": 101, "pl015": 2, "ph010": 5},
            {"pb010": 2020, "pb030": 102, "ph010": 1},
        ],
    )
    households_df = household_table(tables, REGIONS, skip_nulls)
    assert_same_rows(
        households_df.select("hh_never_worked", "hh_bad_health", "hh_mean_age"),
        [expected],
    )


def test_member_outside_age_bands_nullifies_counts_for_their_sex(records):
    members = [(101, 1, 15), (102, 1, 16), (103, 1, 89), (104, 2, 90)]
    register = [
        {"rb010": 2020, "rb030": person_id, "rb090": sex, "rb080": 2020 - age}
        for person_id, sex, age in members
    ]
    tables = records(person_register=register)
    count_columns = ["m_age_15", "m_age_16_29", "m_age_65", "men", "f_age_15", "women"]
    assert_same_rows(
        build_household_composition(tables).select(count_columns),
        [(1, 1, 1, 3, None, None)],
    )
    assert_same_rows(
        build_household_composition(tables, {"all": (0, 120)}).select(
            "men", "women", "all"
        ),
        [(3, 1, 4)],
    )


def test_transitive_links_form_one_family_in_max_size_household(records):
    person_ids = [700 + 37 * i % 100 for i in range(100)]
    linked_rows = [
        {"rb010": 2020, "rb030": person_id, "rb240": partner_id}
        for person_id, partner_id in zip(person_ids, [*person_ids[1:], 801])
    ]
    isolated_rows = [{"rb010": 2020, "rb030": 801, "rb220": 801, "rb230": 802}]
    families_df = assign_families(
        records(person_register=linked_rows * 2 + isolated_rows)
    )
    sizes_df = families_df.groupBy("family_id", "family_size", "n_families").count()
    assert_same_rows(sizes_df, [(700, 100, 1, 100), (801, 1, 1, 1)])
