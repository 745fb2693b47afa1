"""Data quality jobs that validate the stored records against the codebook and across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.codebook import (
    ADULT_DETAIL,
    FLAG_MISSING,
    FLAG_NOT_APPLICABLE,
    FLAG_PRESENT,
    HH_DETAIL,
    HH_REGISTER,
    HOUSEHOLD_KEY,
    PERSON_REGISTER,
    RECORD_TYPES,
    YEAR,
    RecordType,
)
from hearthline.functions.aggregates import share_of_total, strict, weighted_mean
from hearthline.functions.columns import (
    columns,
    literal,
    alias_expressions,
    explode_rows,
)
from hearthline.functions.income import consumption_units
from hearthline.functions.recodes import classify, household_of, translate
from hearthline.harmonise.incomes import build_income_sample
from hearthline.harmonise.members import aggregate_by_household
from hearthline.harmonise.persons import AGE, join_person_records, select_register_codes
from hearthline.harmonise.stored import read_households
from hearthline.operators.linking import merge_duplicates, union_by_name
from hearthline.reports.poverty import with_yearly_poverty_terms
from hearthline.sources.tables import RecordTables, read_records

_RECORD_KEY = [YEAR, "record_id"]

# Inclusive (min, max) range that the codebook allows for each variable.
CODE_RANGES = {
    HH_REGISTER: {"db100": (1, 3)},
    HH_DETAIL: {
        "hh020": (1, 4),
        "hh021": (1, 5),
        "hx040": (1, 99),
        "hx060": (1, 14),
        "vhpobreza": (0, 1),
        "vhmatdep": (0, 1),
    },
    PERSON_REGISTER: {
        "rb080": ("rb010 - 86", "rb010"),
        "rb090": (1, 2),
        "rb200": (1, 2),
        "vreu2020": (0, 1),
    },
    ADULT_DETAIL: {"pb190": (1, 5), "pb200": (1, 3), "ph010": (1, 5)},
}

# Variables with a flag column that marks them as present, missing or not applicable.
FLAGGED_VARIABLES = {
    HH_DETAIL: ["hy030n"],
    PERSON_REGISTER: ["rb050", "rb220", "rb230", "rb240", "rb280", "rb290"],
    ADULT_DETAIL: ["pb190", "pb200", "pb210", "pb220a", "pe040", "pl200", "ph010"],
}

# A packed income flag concatenates the basis (one digit), the imputation method (one digit) and a percentage factor.
PACKED_INCOMES = ["hy020", "hy022", "hy023"]
_PACKED_FLAG_PATTERN = r"\A[1-4][0-9]{4}\.[0-9]{5}\z"
_INCOME_BASES = {
    -1: "missing",
    0: "no_income",
    1: "net",
    2: "gross",
    3: "both",
    4: "unknown",
}

# Allowed difference between reported and computed consumption units, since published values have limited precision.
_UNITS_TOLERANCE = 0.01


def linkage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, orphaned and mislinked records that would distort the household table or be dropped from it.

    Duplicates are counted first, leaving only a few rows per household across the four record types.
    A single window partitioned by household then evaluates every check without a join.
    """
    records = read_records(spark, data_dir)
    linkage_exprs = {
        HH_REGISTER: {"hh_id": "db030"},
        HH_DETAIL: {"hh_id": "hb030", "head_id": "hb080"},
        PERSON_REGISTER: {
            "hh_id": household_of("rb030"),
            "indiv_id": "rb030",
            "age": "rb010 - rb080",
        },
        ADULT_DETAIL: {"hh_id": household_of("pb030"), "indiv_id": "pb030"},
    }
    tagged_df = union_by_name(
        records[record_type].selectExpr(
            *alias_expressions(
                {YEAR: record_type.key[0], record_type.table: "1"}
                | linkage_exprs[record_type]
            )
        )
        for record_type in RECORD_TYPES
    )
    count_exprs = {
        record_type.table: f"count({record_type.table})" for record_type in RECORD_TYPES
    }
    household_window = "OVER (PARTITION BY survey_year, hh_id)"
    linkage_df = (
        tagged_df.groupBy(*HOUSEHOLD_KEY, "indiv_id")
        .agg(*columns(count_exprs | {"head_id": "max(head_id)", "age": "max(age)"}))
        .selectExpr(
            "*",
            f"max(hh_register) {household_window} > 0 AS has_register",
            f"max(person_register) {household_window} > 0 AS has_members",
            f"adult_detail > 0 AND indiv_id <=> max(head_id) {household_window} AS is_head",
        )
        .selectExpr("*", f"max(is_head) {household_window} AS has_head")
    )
    checks = {
        HH_REGISTER: {"no_detail": "hh_detail = 0", "no_members": "NOT has_members"},
        HH_DETAIL: {"no_register": "NOT has_register", "bad_head": "NOT has_head"},
        PERSON_REGISTER: {
            "no_register": "NOT has_register",
            "no_interview": "age >= 17 AND adult_detail = 0",
        },
        ADULT_DETAIL: {"no_person": "person_register = 0"},
    }
    findings = [
        {
            "source_table": literal(record_type.table),
            "finding": literal(check_name),
            "n_copies": record_type.table,
            "found": f"({record_type.table} > 0 AND {condition})",
        }
        for record_type in checks
        for check_name, condition in (
            {"repeated": f"{record_type.table} > 1"} | checks[record_type]
        ).items()
    ]
    return (
        linkage_df.filter(" OR ".join(finding["found"] for finding in findings))
        .selectExpr(
            YEAR, "coalesce(indiv_id, hh_id) AS record_id", explode_rows(*findings)
        )
        .filter("found")
        .select("source_table", *_RECORD_KEY, "finding", "n_copies")
    )


def code_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each value outside the codebook's range. Only the violations are shuffled."""
    records = read_records(spark, data_dir)

    def find_violations(record_type: RecordType) -> DataFrame:
        ranges = CODE_RANGES[record_type]
        invalid_exprs = {
            name: f"IF({name} BETWEEN {low} AND {high}, NULL, {name})"
            for name, (low, high) in ranges.items()
        }
        invalid_df = _select_with_record_key(
            records, record_type, invalid_exprs
        ).dropna("all", subset=list(invalid_exprs))
        return invalid_df.unpivot(
            _RECORD_KEY, list(invalid_exprs), "variable", "bad_value"
        ).dropna(subset="bad_value")

    violations_df = union_by_name(map(find_violations, CODE_RANGES))
    return violations_df.groupBy(YEAR, "variable", "bad_value").agg(
        *columns({"n_records": "count(DISTINCT record_id)"})
    )


def item_nonresponse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item nonresponse by wave and variable from the flags, and count flags that contradict their value.

    ``nonresponse`` is the share of missing answers among records to which the question applied. A contradiction
    is a non-null value flagged as absent, or a null flagged as present.
    """
    records = read_records(spark, data_dir)
    flag_codes = {
        "n_present": FLAG_PRESENT,
        "n_missing": FLAG_MISSING,
        "n_not_applicable": FLAG_NOT_APPLICABLE,
    }

    def count_response_patterns(record_type: RecordType) -> DataFrame:
        """Pre-aggregate records by their pattern of flags and nulls, then explode each pattern by variable."""
        variables = FLAGGED_VARIABLES[record_type]
        pattern_exprs = {f"{name}_f": f"{name}_f" for name in variables} | {
            name: f"{name} IS NOT NULL" for name in variables
        }
        pattern_counts_df = (
            merge_duplicates(
                _select_with_record_key(records, record_type, pattern_exprs),
                _RECORD_KEY,
            )
            .groupBy(YEAR, *pattern_exprs)
            .count()
        )
        variable_rows = [
            {"variable": literal(name), "flag": f"{name}_f", "has_value": name}
            for name in variables
        ]
        return pattern_counts_df.selectExpr(
            YEAR, "count AS n_records", explode_rows(*variable_rows)
        )

    is_known_flag = f"flag IN ({', '.join(map(str, flag_codes.values()))})"
    conditions = {name: f"flag = {flag}" for name, flag in flag_codes.items()} | {
        "n_unflagged": f"({is_known_flag}) IS NOT TRUE",
        "n_contradictions": f"{is_known_flag} AND has_value <> (flag = {FLAG_PRESENT})",
    }
    count_exprs = {
        name: f"sum(IF({condition}, n_records, 0))"
        for name, condition in conditions.items()
    }
    totals_df = (
        union_by_name(map(count_response_patterns, FLAGGED_VARIABLES))
        .groupBy(YEAR, "variable")
        .agg(*columns(count_exprs))
    )
    return totals_df.selectExpr(
        "* EXCEPT (n_contradictions)",
        "try_divide(n_missing, n_present + n_missing) AS nonresponse",
        "n_contradictions",
    )


def income_flag_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the packed income flags and count households by reporting basis (net or gross) and imputation method.

    ``mean_factor`` is the collected amount as a percentage of the recorded amount, so it shows how much of an
    income was observed rather than imputed.
    """
    decoded_exprs, variable_rows = {}, []
    for name in PACKED_INCOMES:
        flag_col = f"{name}_f"
        is_packed = f"{name}_f RLIKE r'{_PACKED_FLAG_PATTERN}'"
        fallback_basis = classify(
            {
                -1: f"coalesce({flag_col}, '-1') = '-1'",
                0: f"startswith({flag_col}, '0')",
            }
        )
        field_exprs = {
            "basis": f"IF({is_packed}, int(substring({flag_col}, 1, 1)), {fallback_basis})",
            "imputation_method": f"IF({is_packed}, int(substring({flag_col}, 2, 1)), NULL)",
            "factor": f"IF({is_packed}, double(substring({flag_col}, 3)), NULL)",
        }
        decoded_exprs |= {
            f"{name}_{field}": expression for field, expression in field_exprs.items()
        }
        variable_rows.append(
            {"variable": literal(name)}
            | {field: f"{name}_{field}" for field in field_exprs}
        )
    households_df = merge_duplicates(
        _select_with_record_key(
            read_records(spark, data_dir), HH_DETAIL, decoded_exprs
        ),
        _RECORD_KEY,
    )
    grouped = households_df.selectExpr(YEAR, explode_rows(*variable_rows)).groupBy(
        YEAR, "variable", "basis", "imputation_method"
    )
    return grouped.agg(
        *columns({"n_households": "count(*)", "mean_factor": "avg(factor)"})
    ).selectExpr(
        YEAR,
        "variable",
        f"{translate('basis', _INCOME_BASES, 'invalid')} AS basis",
        "imputation_method",
        "n_households",
        "mean_factor",
    )


def household_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose reported size or consumption units do not match the person register.

    Size scales a household's weight and the units scale its income, so an error in either affects every
    estimate. Units follow the modified OECD scale.
    """
    records = read_records(spark, data_dir)
    count_exprs = {"members": "count(*)", "older": strict("sum", f"int({AGE} >= 14)")}
    member_counts_df = aggregate_by_household(
        join_person_records(select_register_codes(records)), count_exprs
    )
    reported_df = _get_household_interviews(
        records, {"stated_size": "hx040", "stated_units": "hx240"}
    )
    comparison_df = reported_df.join(
        member_counts_df, HOUSEHOLD_KEY, "left"
    ).selectExpr(
        *HOUSEHOLD_KEY,
        "stated_size",
        "coalesce(members, 0) AS n_members",
        "stated_units",
        f"{consumption_units('members', 'older')} AS units",
    )
    units_mismatch = (
        f"coalesce(abs(stated_units - units) > {literal(_UNITS_TOLERANCE)}, true)"
    )
    return comparison_df.selectExpr(
        "*",
        "NOT (stated_size <=> n_members) AS size_differs",
        f"IF(units IS NULL, NULL, {units_mismatch}) AS units_differ",
    ).filter("size_differs OR units_differ")


def official_poverty_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the publisher's poverty flag with poverty status recomputed from the sample's poverty line.

    The publisher uses its own threshold and sources, so some mismatches are expected. The four
    confusion matrix counts explain why the two rates differ.
    """
    sample_df = build_income_sample(
        read_households(spark, data_dir),
        "IF(hh_arope IN (0, 1), hh_arope, NULL) AS official",
    )
    agg_exprs = {
        "pov_line": "max(pov_line)",
        "n_both": "count_if(pov = 1 AND official = 1)",
        "n_computed_only": "count_if(pov = 1 AND official = 0)",
        "n_official_only": "count_if(pov = 0 AND official = 1)",
        "n_neither": "count_if(pov = 0 AND official = 0)",
        "n_unflagged": "count_if(official IS NULL)",
        "rate_computed": weighted_mean("IF(official IS NULL, NULL, pov)", "people"),
        "rate_official": weighted_mean("official", "people"),
    }
    return with_yearly_poverty_terms(sample_df).groupBy(YEAR).agg(*columns(agg_exprs))


def exclusion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate people by poverty, deprivation and low work intensity, and validate the combined flag.

    The combined flag should be set when any of the three indicators is; ``n_flag_differs`` counts the
    mismatches. Only people with all three indicators known are included.
    """
    records = read_records(spark, data_dir)
    indicators = ["poor", "deprived", "low_work"]
    persons_df = join_person_records(
        select_register_codes(records, low_work="IF(vrlowjob = 9, 0, vrlowjob)").filter(
            "indiv_factor > 0"
        )
    )
    joined_df = persons_df.join(
        _get_household_interviews(
            records, {"poor": "vhpobreza", "deprived": "vhmatdep"}
        ),
        HOUSEHOLD_KEY,
    )
    agg_exprs = {
        "n_people": "count(*)",
        "people": "sum(indiv_factor)",
        "n_flag_differs": f"count_if(eu2020 <> greatest({', '.join(indicators)}))",
    }
    complete_cases_df = joined_df.filter(
        " AND ".join(f"{indicator} IN (0, 1)" for indicator in indicators)
    )
    totals_df = complete_cases_df.groupBy(YEAR, *indicators).agg(*columns(agg_exprs))
    return totals_df.selectExpr(
        "* EXCEPT (n_flag_differs)",
        f"{share_of_total('people', [YEAR])} AS people_share",
        "n_flag_differs",
    )


def _select_with_record_key(
    records: RecordTables, record_type: RecordType, exprs: dict[str, str]
) -> DataFrame:
    return records[record_type].selectExpr(
        *alias_expressions(dict(zip(_RECORD_KEY, record_type.key)) | exprs)
    )


def _get_household_interviews(
    records: RecordTables, exprs: dict[str, str]
) -> DataFrame:
    """Return one row per household interview, including households missing from the register."""
    return merge_duplicates(
        _select_with_record_key(records, HH_DETAIL, exprs), _RECORD_KEY
    ).withColumnRenamed("record_id", "hh_id")
