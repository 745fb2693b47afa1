"""Synthetic edge-case tables that satisfy only the real inputs' guarantees: keys are non-null and duplicates are exact."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from hearthline.codebook import (
    ADULT_DETAIL,
    HH_DETAIL,
    HH_REGISTER,
    MONTH_LETTERS,
    PERSON_REGISTER,
    RecordType,
)

# The waves before and after each questionnaire change, plus one beyond the published range.
_ORDINARY_WAVES = [2007, 2008, 2009, 2010, 2011, 2013, 2014, 2020, 2021, 2030]

# Waves of single-person households, as (income, weight) pairs.
_DEGENERATE_WAVES = {
    2003: [(700.0, 3.0)],
    2004: [(0.0, 2.5)] * 4,
    2005: [(1234.56, weight) for weight in (0.3, 1.7, 2.9)],
    2006: [(100.0, 0.125), (200.0, 0.25), (900.0, 0.0625)],
    2012: [(None, 2.0), (500.0, 0.0), (500.0, None)],
    2015: [(-900.0, 2.0), (-500.0, 3.0), (-100.0, 1.0), (300.0, 1.5)],
    2016: [(100.0 * rank, 0.1) for rank in range(1, 21)],
    2017: [(100.0 * rank, 1.0) for rank in range(1, 12)],
    2019: [(-50.0, 1.0), (0.0, 5.0), (50.0, 1.0)],
}

_RAW_FIELD_VALUES = [
    "1",
    " 2 ",
    '"3"',
    '" -2"',
    "+7",
    "2.5",
    "1e3",
    ".5",
    "5.",
    "",
    " ",
    "NA",
    '"NA"',
    "1d",
    "NaN",
    "0x1",
    "\t4",
]
_RAW_FIELD_VALUES += ['"1,5"', '"say ""no"", twice"', '""', "9" * 19, "3000000000", "é"]


def generate_edge_case_tables(wave_files: pa.Table) -> dict[str, list]:
    rng = random.Random(7)
    tables = {
        kind.table: []
        for kind in (HH_REGISTER, HH_DETAIL, PERSON_REGISTER, ADULT_DETAIL)
    }
    for year in _ORDINARY_WAVES:
        for hh_id in [*range(-2, 40), 30_000_000_007]:
            for table, row in _generate_household(rng, year, hh_id):
                tables[table] += [row] * rng.choice([0, *[1] * 12, 2, 5])
    for year, households in _DEGENERATE_WAVES.items():
        for hh_id, (income, weight) in enumerate(households, start=1):
            tables["hh_register"].append(
                {"db010": year, "db030": hh_id, "db040": "N", "db090": weight}
            )
            tables["hh_detail"].append(
                {
                    "hb010": year,
                    "hb030": hh_id,
                    "hx040": 1,
                    "hx240": 1.0,
                    "vhrentaa": income,
                }
            )
    corrections = (
        _generate_correction(rng, correction_id) for correction_id in range(200)
    )
    tables["hh_corrections"] = [
        row for row in corrections for _ in range(rng.randint(1, 2))
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    regions = [("N", "NOR", 2), ("S", "SOU", 1), ("E'", "E\\'A", 3)]
    return tables | {
        "region_codes": regions,
        "wave_lines": _generate_corrupt_lines(rng, wave_files),
    }


def _generate_household(rng: random.Random, year: int, hh_id: int):
    member_ids = [
        hh_id * 100 + member_no
        for member_no in rng.sample([0, 1, 2, 3, 4, 5, 99], rng.randint(1, 5))
    ]
    candidate_ids = [*member_ids * 4, None, 101, hh_id * 100 + 50]
    weights = [None, 0.0, -1.0, *(rng.randint(1, 4000) / 64 for _ in range(20))]
    incomes = [
        None,
        0.0,
        -500.0,
        12000.0,
        12000.0,
        *(rng.randint(1, 6_000_000) / 100 for _ in range(15)),
    ]
    flags = [
        None,
        "0",
        "0.0",
        "-1",
        "junk",
        "12087.50000",
        "41100.00000",
        "52087.50000",
        " 12087.50000",
    ]
    yield _generate_record(
        rng,
        HH_REGISTER,
        year,
        hh_id,
        db040=["N", "N", "S", "E'", "n", None],
        db090=weights,
    )
    yield _generate_record(
        rng,
        HH_DETAIL,
        year,
        hh_id,
        hb080=candidate_ids,
        hx040=[None, 0, 7, *[len(member_ids)] * 12],
        hx240=[None, 0.0, *[1.0, 1.5, 1.8, 2.0] * 4],
        hx060=[None, 0, 1, 9, 14, 15],
        **dict.fromkeys(["vhpobreza", "vhmatdep"], [None, 2, 0, 0, 1, 1]),
        **dict.fromkeys(
            ["hy020", "hy022", "hy023", "hy030n", "vhrentaa", "vhrentaaia"], incomes
        ),
        **dict.fromkeys(["hy020_f", "hy022_f", "hy023_f"], flags),
    )
    ages = [
        -1,
        0,
        4,
        5,
        13,
        14,
        15,
        16,
        17,
        18,
        24,
        25,
        29,
        30,
        44,
        45,
        59,
        60,
        64,
        65,
        86,
        87,
        89,
        90,
    ]
    for person_id in member_ids:
        yield _generate_record(
            rng,
            PERSON_REGISTER,
            year,
            person_id,
            rb050=weights,
            rb080=[None, *(year - age for age in ages)],
            rb090=[None, 3, *[1, 2] * 8],
            vrlowjob=[None, 0, 1, 2, 9],
            **dict.fromkeys(
                ["rb220", "rb230", "rb240"], [*candidate_ids, *[None] * 15]
            ),
        )
        monthly_codes = [*[rng.randint(1, 9)] * 30, *[5] * 5, None, *range(-1, 13)]
        yield _generate_record(
            rng,
            ADULT_DETAIL,
            year,
            person_id,
            pb040=weights,
            **dict.fromkeys(
                ["pe040", "pe041"],
                [None, -1, 0, 1, 2, 3, 4, 5, 6, 99, 100, 250, 344, 450, 500, 600],
            ),
            **dict.fromkeys(
                ["pl050", "pl051", "pl051a", "pl051b"], [None, 9, 10, 39, 40]
            ),
            **{
                prefix + letter: monthly_codes
                for prefix in ("pl210", "pl211")
                for letter in MONTH_LETTERS
            },
        )


def _generate_record(
    rng: random.Random, kind: RecordType, year: int, record_id: int, **choices: list
) -> tuple[str, dict]:
    default_codes = [None, -2, -1, 0, 1, 1, 1, 2, 2, 3, 4, 5]
    values = {
        name: rng.choice(choices.get(name, default_codes)) for name in kind.column_types
    }
    return kind.table, values | dict(zip(kind.key, (year, record_id)))


def _generate_correction(rng: random.Random, correction_id: int) -> dict:
    issued_at = datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        hours=rng.choice([0, 12, 23.99, 24, 48, 60])
    )
    delay = timedelta(seconds=rng.choice([-0.5, 180, 24 * 3600, 24 * 3600 + 1e-6]))
    random_key = rng.choice([2008, 2021]), rng.randint(20, 60)
    year, hh_id = rng.choice(
        [(2007, 1)] * 3 + [(2003, 1), (2040, 1)] + [random_key] * 5
    )
    # The corrections withdraw the only household in 2003 and introduce a new wave, 2040.
    overrides_by_year = {
        2003: {"withdrawn": True},
        2040: {"withdrawn": False, "db090": 2.0, "hx240": 1.0, "vhrentaa": 800.0},
    }
    return {
        "correction_id": correction_id,
        "survey_year": year,
        "hh_id": hh_id,
        "withdrawn": rng.random() < 0.25,
        "issued_at": issued_at,
        "received_at": issued_at + delay,
        "db090": rng.choice([None, 0.0, *[2.5, 11.25] * 4]),
        "hx040": rng.randint(1, 4),
        "hx240": rng.choice([0.0, *[1.0, 1.5] * 4]),
        "vhrentaa": rng.choice(
            [None, *(rng.randint(0, 40_000) * 1.0 for _ in range(8))]
        ),
    } | overrides_by_year.get(year, {})


def _generate_corrupt_lines(rng: random.Random, wave_files: pa.Table) -> list[tuple]:
    """Generate corrupt lines for most files in the manifest, and for one file that is not in it."""
    lines = [(2018, "superseded.csv.gz", "1,2,3")]
    for file in wave_files.to_pylist()[4:]:
        n_fields = file["header_line"].count(",") + 1
        line_texts = [
            ",".join(rng.choices(_RAW_FIELD_VALUES, k=count))
            for count in (n_fields, n_fields, n_fields - 2, n_fields + 1, 1)
        ]
        lines += [
            (file["survey_year"], file["filename"], text)
            for text in [*line_texts, line_texts[0], "", "  "]
        ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
