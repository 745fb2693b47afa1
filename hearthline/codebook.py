"""Definitions of the survey's record types, variables and codes."""

from __future__ import annotations

from dataclasses import dataclass

WAVES = range(2004, 2025)
STUDY_WAVE = 2018
# The wave whose poverty line is held fixed in real terms.
ANCHOR_WAVE = 2008

YEAR = "survey_year"
HOUSEHOLD_KEY = [YEAR, "hh_id"]
PERSON_KEY = [YEAR, "indiv_id"]

# A person id is the household id followed by a two-digit member number.
MAX_MEMBERS = 100

# Suffixes of the monthly activity variables, January to December.
MONTH_LETTERS = "abcdefghijkl"

# Values of a variable's flag column.
FLAG_PRESENT = 1
FLAG_MISSING = -1
FLAG_NOT_APPLICABLE = -2

MALE = 1
FEMALE = 2

AREA_NAMES = {1: "dense", 2: "medium", 3: "sparse"}

# Education groups and the levels in each.
EDUCATION_LEVELS = {
    "none": [0],
    "prim": [1],
    "sec_lo": [2],
    "sec_hi": [3, 4],
    "sup": [5],
}

# Age bands with inclusive lower and upper bounds.
AGE_BANDS = {
    "age_15": (0, 15),
    "age_16_29": (16, 29),
    "age_30_44": (30, 44),
    "age_45_64": (45, 64),
    "age_65": (65, 89),
}


@dataclass(frozen=True)
class RecordType:
    """One of the four record types in a survey wave.

    ``schema`` is the stored table's DDL schema, starting with its key columns: the year and the household
    or person id. ``control_total`` is the column summed to reconcile one load with another.
    """

    letter: str
    table: str
    schema: str
    control_total: str

    @property
    def column_types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def key(self) -> list[str]:
        return list(self.column_types)[:2]


HH_REGISTER = RecordType(
    letter="d",
    table="hh_register",
    schema="db010 int, db030 bigint, db040 string, db090 double, db100 int",
    control_total="db090",
)
HH_DETAIL = RecordType(
    letter="h",
    table="hh_detail",
    schema="""
        hb010 int, hb030 bigint, hb080 bigint, hy020 double, hy020_f string, hy022 double, hy022_f string,
        hy023 double, hy023_f string, hy030n double, hy030n_f int, hs010_f int, hs011_f int, hh020 int,
        hh021 int, hx040 int, hx060 int, hx240 double, vhrentaa double, vhrentaaia double, vhpobreza int,
        vhmatdep int""",
    control_total="vhrentaa",
)
PERSON_REGISTER = RecordType(
    letter="r",
    table="person_register",
    schema="""
        rb010 int, rb030 bigint, rb050 double, rb050_f int, rb080 int, rb090 int, rb200 int, rb220 bigint,
        rb220_f int, rb230 bigint, rb230_f int, rb240 bigint, rb240_f int, rb280 int, rb280_f int,
        rb290 int, rb290_f int, vrlowjob int, vreu2020 int""",
    control_total="rb050",
)
ADULT_DETAIL = RecordType(
    letter="p",
    table="adult_detail",
    schema=f"""
        pb010 int, pb030 bigint, pb040 double, pb190 int, pb190_f int, pb200 int, pb200_f int, pb210 int,
        pb210_f int, pb220a int, pb220a_f int, pe040 int, pe040_f int, pe041 int, pl015 int, pl016 int,
        pl050 int, pl051 int, pl051a int, pl051b int, pl200 int, pl200_f int,
        {", ".join(f"pl210{month} int" for month in MONTH_LETTERS)},
        {", ".join(f"pl211{month} int" for month in MONTH_LETTERS)},
        ph010 int, ph010_f int""",
    control_total="pb040",
)
RECORD_TYPES = (HH_REGISTER, HH_DETAIL, PERSON_REGISTER, ADULT_DETAIL)
