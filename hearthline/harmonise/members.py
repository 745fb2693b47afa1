"""Household-level aggregates of members. Person ids allow at most 100 members, so every group is small."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthline.codebook import AGE_BANDS, FEMALE, HOUSEHOLD_KEY, MALE
from hearthline.functions.aggregates import lenient, strict
from hearthline.functions.columns import columns, alias_expressions
from hearthline.functions.recodes import band_index
from hearthline.harmonise.activity import unpack_activity_months
from hearthline.harmonise.persons import (
    AGE,
    DEMOGRAPHICS,
    EDUCATION,
    join_person_records,
    select_register_codes,
)
from hearthline.sources.tables import RecordTables

_SEXES = {"f": FEMALE, "m": MALE}

PERSON_YEARS = {
    f"hh_{activity}": f"sum({months}) / 12"
    for activity, months in unpack_activity_months("tally").items()
}


def aggregate_by_household(
    persons: DataFrame, aggregates: Mapping[str, str]
) -> DataFrame:
    """Aggregate the output of ``join_person_records`` to one row per household.

    The join has already deduplicated the rows and spread each household across partitions, so partial
    aggregation would produce as many rows as the input, and far wider ones. Person rows are shuffled instead.
    """
    return (
        persons.repartition(*HOUSEHOLD_KEY)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(*columns(aggregates))
    )


def adult_counts(skip_nulls: bool = False) -> dict[str, str]:
    """Return expressions that count interviewed adults by indicator. Nulls propagate unless ``skip_nulls``."""
    indicators = {"n_female": DEMOGRAPHICS["female"]} | EDUCATION
    indicators |= {
        name: name for name in ("bad_health", "never_worked", "white_collar")
    }
    aggregate = lenient if skip_nulls else strict
    return {
        f"hh_{name}": aggregate("sum", expr, where="interviewed")
        for name, expr in indicators.items()
    }


def age_structure(skip_nulls: bool = False) -> dict[str, str]:
    """Return expressions for the mean age and age group counts of registered members.

    A single null age makes every result null, unless ``skip_nulls``.
    """
    measures = {
        "hh_mean_age": ("avg", AGE),
        "hh_n_lt5": ("sum", f"int({AGE} < 5)"),
        "hh_n_5_14": ("sum", f"int({AGE} BETWEEN 5 AND 14)"),
        "hh_n_ge_65": ("sum", f"int({AGE} >= 65)"),
    }
    aggregate = lenient if skip_nulls else strict
    return {
        name: aggregate(function, expr, where="registered")
        for name, (function, expr) in measures.items()
    }


def build_household_composition(
    records: RecordTables, bands: Mapping[str, tuple[int, int]] = AGE_BANDS
) -> DataFrame:
    """Count each household's members by sex and age band, and add ``men``, ``women`` and per-band totals.

    A count is null if a member of unknown sex or band might belong to it, as is any total that includes it.
    """
    sex_and_band = {
        "sex": f"IF(rb090 IN ({MALE}, {FEMALE}), rb090, NULL)",
        "band": band_index("rb010 - rb080", bands.values()),
    }
    counts = {
        f"{sex}_{band}": strict("sum", f"int(sex = {code} AND band = {index})")
        for sex, code in _SEXES.items()
        for index, band in enumerate(bands)
    }
    totals = {
        name: " + ".join(f"{sex}_{band}" for band in bands)
        for name, sex in (("men", "m"), ("women", "f"))
    }
    totals |= {band: f"f_{band} + m_{band}" for band in bands}
    return aggregate_by_household(
        join_person_records(select_register_codes(records, **sex_and_band)), counts
    ).selectExpr("*", *alias_expressions(totals))
