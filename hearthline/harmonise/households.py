"""Join register, interview, member and household head data into one row per household and wave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from hearthline.codebook import (
    ADULT_DETAIL,
    FLAG_NOT_APPLICABLE,
    HH_DETAIL,
    HH_REGISTER,
    HOUSEHOLD_KEY,
    PERSON_KEY,
    RECORD_TYPES,
    RecordType,
)
from hearthline.functions.columns import alias_expressions, add_prefix
from hearthline.functions.recodes import (
    switch_by_year,
    if_else_or_null,
    classify,
    dummy,
    household_of,
)
from hearthline.harmonise import members, persons
from hearthline.harmonise.activity import unpack_activity_months
from hearthline.harmonise.regions import Regions
from hearthline.operators.linking import (
    outer_join_deduplicated,
    semi_join_deduplicated,
    semi_join,
    union_by_name,
)
from hearthline.operators.sieve import BloomFilter
from hearthline.sources.scratch import stage
from hearthline.sources.tables import RecordTables

HOUSEHOLD_TABLE = "household_table"

_REGISTER_COLUMNS = {
    "survey_year": "db010",
    "hh_id": "db030",
    "sampled": "true",
    "hh_weight": "db090",
    "area": "db100",
}

HOUSEHOLD_TYPE = (
    "IF(type_no BETWEEN 1 AND 14, concat('HH_', lpad(string(type_no), 2, '0')), NULL)"
)

_IS_OWNER = switch_by_year("hb010", "hh020 = 1", {2011: "hh021 IN (1, 2)"})
TENURE = {
    "hh_house_own": dummy(_IS_OWNER),
    "hh_house_rent": dummy(
        switch_by_year("hb010", "hh020 IN (2, 3)", {2011: "hh021 IN (3, 4)"})
    ),
    "hh_house_free": dummy(switch_by_year("hb010", "hh020 = 4", {2011: "hh021 = 5"})),
    # Through 2010, a mortgage can only be inferred from whether the mortgage arrears question applied.
    "hh_mortgage": dummy(
        switch_by_year(
            "hb010",
            f"{_IS_OWNER} AND hs010_f <> {FLAG_NOT_APPLICABLE}",
            {
                2008: f"{_IS_OWNER} AND hs011_f <> {FLAG_NOT_APPLICABLE}",
                2011: "hh021 = 1",
            },
        )
    ),
}
TENURE_NAME = classify(
    {name: f"hh_house_{name} = 1" for name in ("own", "rent", "free")}, "unknown"
)

_HEAD_IS_MEMBER = f"{household_of('hb080')} = hb030"
_IS_HEAD = "is_head AND interviewed"
_HEAD_CODES = (
    "indiv_factor birth_year sex_code low_job eu2020 partner bad_health country nation educ never_worked exper "
    "white_collar tally"
).split()
_HEAD_TRAITS = (
    add_prefix("head_", persons.DEMOGRAPHICS)
    | add_prefix("hh_", persons.EXCLUSION)
    | add_prefix(
        "head_", persons.ORIGIN_AND_FAMILY | persons.EDUCATION | persons.WORK_HISTORY
    )
)
_HEAD_ACTIVITY_SHARES = {
    f"head_{name}": f"{months} / 12"
    for name, months in unpack_activity_months("tally").items()
}
_HEAD_COLUMNS = {"head_id": "head_id"} | _HEAD_TRAITS | _HEAD_ACTIVITY_SHARES
_ORIGIN_FLAGS = {
    origin: f"head_country_{origin}" for origin in persons.origin_conditions("country")
}
HEAD_ORIGIN = classify(
    {origin: f"{flag} = 1" for origin, flag in _ORIGIN_FLAGS.items()}, "unknown"
)

# Flag columns allowed for the "no income" check on ``hh_trp``: the default, and the subtracted amount's own flag.
TRANSFER_FLAG = "hy022_f"
OWN_TRANSFER_FLAG = "hy023_f"


def social_transfers(pre_transfer_income: str, flag_column: str = TRANSFER_FLAG) -> str:
    """Compute disposable income minus pre-transfer income; 0 if the flag is the string ``'0'`` (no income)."""
    if flag_column not in (TRANSFER_FLAG, OWN_TRANSFER_FLAG):
        raise ValueError(
            f"Transfers are guarded by {TRANSFER_FLAG} or {OWN_TRANSFER_FLAG}, not by {flag_column}"
        )
    return if_else_or_null(
        f"{flag_column} = '0'", "0D", f"hy020 - {pre_transfer_income}"
    )


_DETAIL_COLUMNS = {
    "survey_year": "hb010",
    "hh_id": "hb030",
    "head_id": "hb080",
    "hh_size": "hx040",
    "hh_cunits": "hx240",
    "type_no": "hx060",
    "hh_inc": "vhrentaa",
    "hh_inc_rent": "vhrentaaia",
    "hh_tr": social_transfers("hy022"),
    "hh_arope": "vhpobreza",
    "hh_matdep": "vhmatdep",
} | TENURE


def join_household_records(
    records: RecordTables,
    *extra_dfs: DataFrame,
    regions: Regions | None = None,
    transfer_flag: str = TRANSFER_FLAG,
) -> DataFrame:
    """Return one row per registered household with its interview columns, which are null if it has no interview.

    ``extra_dfs`` are additional household-level tables, joined in the same shuffle. If ``regions`` is given,
    the result includes ``region_no``. Unused columns are pruned from the scan.
    """
    region_exprs = {"region_no": regions.number("db040")} if regions else {}
    register_df = records[HH_REGISTER].selectExpr(
        *alias_expressions(_REGISTER_COLUMNS | region_exprs)
    )
    transfer_exprs = {"hh_trp": social_transfers("hy023", transfer_flag)}
    detail_df = records[HH_DETAIL].selectExpr(
        *alias_expressions(_DETAIL_COLUMNS | transfer_exprs)
    )
    return (
        outer_join_deduplicated([register_df, detail_df, *extra_dfs], HOUSEHOLD_KEY)
        .filter("sampled")
        .drop("sampled")
    )


def profile_columns(regions: Regions) -> dict[str, str]:
    """Return the published location, size, type, income and official flag expressions for ``join_household_records`` rows."""
    return {
        "hh_weight": "hh_weight",
        "hh_region": regions.label(),
        "hh_urb_hi": dummy("area = 1"),
        "hh_urb_lo": dummy("area = 3"),
        "hh_size": "hh_size",
        "hh_cunits": "hh_cunits",
        "hh_type": HOUSEHOLD_TYPE,
    } | {name: name for name in ("hh_inc", "hh_tr", "hh_trp", "hh_arope", "hh_matdep")}


def get_head_codes(records: RecordTables) -> DataFrame:
    """Return the head's harmonised codes for each household whose head is an interviewed member."""
    return (
        persons.build_persons(records, _flag_resident_heads(records))
        .filter(_IS_HEAD)
        .select(*HOUSEHOLD_KEY, *_HEAD_CODES)
    )


def get_head_origins(records: RecordTables) -> DataFrame:
    """Return the flags used by ``HEAD_ORIGIN`` for each household. Avoids shuffling most of the person register."""
    person_dfs = [
        persons.select_register_origins(records),
        persons.select_interview_codes(records),
        _flag_resident_heads(records),
    ]
    flag_exprs = {flag: _HEAD_TRAITS[flag] for flag in _ORIGIN_FLAGS.values()}
    return (
        persons.join_person_records(*person_dfs)
        .filter(_IS_HEAD)
        .selectExpr(*HOUSEHOLD_KEY, *alias_expressions(flag_exprs))
    )


def build_head_table(records: RecordTables) -> DataFrame:
    """Return every household with its head's attributes and share of the year spent in each activity."""
    households_df = join_household_records(
        records, get_head_codes(records), _get_external_head_activity(records)
    )
    return households_df.selectExpr(*HOUSEHOLD_KEY, *alias_expressions(_HEAD_COLUMNS))


def build_households_with_adults(records: RecordTables, regions: Regions) -> DataFrame:
    """Build only the ``household_table`` columns that need neither the head nor the person register, at half the cost."""
    adult_aggs = members.adult_counts() | members.PERSON_YEARS
    del adult_aggs["hh_n_female"]
    adult_totals_df = members.aggregate_by_household(
        persons.join_person_records(persons.select_interview_codes(records)), adult_aggs
    )
    joined_df = join_household_records(records, regions=regions).join(
        adult_totals_df, HOUSEHOLD_KEY, "left"
    )
    return joined_df.selectExpr(
        *HOUSEHOLD_KEY,
        *alias_expressions(profile_columns(regions)),
        *TENURE,
        *adult_aggs,
    )


def household_table(
    records: RecordTables,
    regions: Regions,
    skip_nulls: bool = False,
    head_activity: bool = True,
    transfer_flag: str = TRANSFER_FLAG,
) -> DataFrame:
    """Build the 68-column household table: profile, tenure, adult counts, ages, head and person-years of activity.

    Person records are shuffled once for the join and once for the aggregation, which includes the head.
    The household register and interview are shuffled once, to the same partitioning.

    If ``skip_nulls`` is true, member counts ignore nulls instead of propagating them.
    If ``head_activity`` is false, the head's seven activity columns are omitted and the lookup of heads
    living in another household is skipped. ``transfer_flag`` is the "no income" flag column for ``hh_trp``.
    """
    count_aggs = members.adult_counts(skip_nulls) | members.age_structure(skip_nulls)
    head_aggs = {code: f"max(IF({_IS_HEAD}, {code}, NULL))" for code in _HEAD_CODES}
    member_stats_df = members.aggregate_by_household(
        persons.build_persons(records, _flag_resident_heads(records)),
        count_aggs | members.PERSON_YEARS | head_aggs,
    )
    households_df = join_household_records(
        records, regions=regions, transfer_flag=transfer_flag
    )
    joined_df = households_df.join(member_stats_df, HOUSEHOLD_KEY, "left")
    if head_activity:
        external_activity_df = _get_external_head_activity(records).withColumnRenamed(
            "tally", "outside_tally"
        )
        joined_df = joined_df.join(
            external_activity_df, HOUSEHOLD_KEY, "left"
        ).withColumn("tally", coalesce("tally", "outside_tally"))
    result_df = joined_df.selectExpr(
        *HOUSEHOLD_KEY,
        *alias_expressions(profile_columns(regions)),
        *TENURE,
        *count_aggs,
        *alias_expressions(_HEAD_COLUMNS),
        *members.PERSON_YEARS,
    )
    return result_df if head_activity else result_df.drop(*_HEAD_ACTIVITY_SHARES)


def find_affected_households(
    records: RecordTables, changed_records: RecordTables
) -> DataFrame:
    """Return the keys of households affected by ``changed_records``. The result may contain duplicates.

    A household depends on its own and its members' records, and on the interview of a head who lives elsewhere.
    """
    direct_key_dfs = [
        changed_records[record_type].selectExpr(*_household_key(record_type))
        for record_type in RECORD_TYPES
    ]
    head_refs_df = _find_external_heads(records[HH_DETAIL]).join(
        changed_records[ADULT_DETAIL], ADULT_DETAIL.key, "left_semi"
    )
    return union_by_name(
        keys_df.toDF(*HOUSEHOLD_KEY)
        for keys_df in [*direct_key_dfs, head_refs_df.select("pb010", "hb030")]
    )


def filter_records_by_household(
    records: RecordTables, household_filter: BloomFilter
) -> RecordTables:
    """Return the records ``household_table`` needs to build exactly the households matching the Bloom filter."""

    def filter_table(record_type: RecordType) -> DataFrame:
        matched_df, unmatched_df = household_filter.split(
            records[record_type], _household_key(record_type)
        )
        if record_type == ADULT_DETAIL:
            matched_df = matched_df.unionByName(
                semi_join(
                    unmatched_df,
                    _find_external_heads(filtered_records[HH_DETAIL]).select(
                        *record_type.key
                    ),
                )
            )
        # Stage the interview tables because they are read several times; the registers are read only once.
        return (
            stage(matched_df)
            if record_type in (HH_DETAIL, ADULT_DETAIL)
            else matched_df
        )

    filtered_records = RecordTables(filter_table)
    return filtered_records


def _household_key(record_type: RecordType) -> list[str]:
    year_column, id_column = record_type.key
    return [
        year_column,
        (
            id_column
            if record_type in (HH_REGISTER, HH_DETAIL)
            else household_of(id_column)
        ),
    ]


def _find_external_heads(detail_df: DataFrame) -> DataFrame:
    """Return households whose head lives in another household, with the join key for that head's interview."""
    return detail_df.filter(f"NOT {_HEAD_IS_MEMBER}").selectExpr(
        "hb010 AS pb010", "hb080 AS pb030", "hb030"
    )


def _flag_resident_heads(records: RecordTables) -> DataFrame:
    """Build an input for ``join_person_records`` that sets ``is_head`` for people who head their own household."""
    resident_heads_df = records[HH_DETAIL].filter(_HEAD_IS_MEMBER)
    return resident_heads_df.selectExpr(
        "hb010 AS survey_year", "hb080 AS indiv_id", "true AS is_head"
    )


def _get_external_head_activity(records: RecordTables) -> DataFrame:
    """Return the head's activity for each household whose head lives elsewhere. Such heads supply no other attributes.

    External heads are rare, so their keys are staged once and used to pre-filter the interviews. The join
    can still be skewed if many households reference the same person. The rebalance hint gives the heads
    their own shuffle, which lets adaptive query execution split the skewed partition.
    """
    head_refs_df = records[HH_DETAIL].filter(f"NOT {_HEAD_IS_MEMBER}")
    head_refs_df = stage(
        head_refs_df.selectExpr(
            "hb010 AS survey_year", "hb030 AS hh_id", "hb080 AS indiv_id"
        ).distinct()
    )
    heads_df = semi_join_deduplicated(
        persons.select_interview_codes(records).select(*PERSON_KEY, "tally"),
        head_refs_df.select(*PERSON_KEY),
    )
    return head_refs_df.join(heads_df.hint("rebalance"), PERSON_KEY).drop("indiv_id")
