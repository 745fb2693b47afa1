from collections import Counter
from hearthline.operators.donors import sample_donors
from hearthline.plans.models import hot_deck_incomes
from tests.support import assert_same_rows, get_query_plan

SCHEMA = "id bigint, kind int, place string, x double"


def get_matching_key(household):
    tenure = next(
        (
            name
            for name in ("own", "rent", "free")
            if household[f"hh_house_{name}"] == 1
        ),
        None,
    )
    size = household["hh_size"]
    return (
        household["survey_year"],
        size and min(size, 5),
        tenure,
        household["hh_region"],
    )


def test_donor_sampling_is_uniform_and_deterministic_per_seed(frame):
    df = frame(
        SCHEMA,
        [
            (row_id, None, "a", float(row_id) if row_id < 4 else None)
            for row_id in range(2004)
        ],
    )
    sampled_rows = sample_donors(df, "x", "id", ["kind", "place"], []).collect()
    donor_counts = Counter(row.donor_id for row in sampled_rows)
    assert sorted(donor_counts) == [0, 1, 2, 3] and all(
        430 < count < 570 for count in donor_counts.values()
    )
    assert_same_rows(
        sample_donors(df.repartition(5, "id"), "x", "id", ["kind", "place"], []),
        sampled_rows,
    )
    assert sorted(
        sample_donors(df, "x", "id", ["kind", "place"], [], seed=1).collect()
    ) != sorted(sampled_rows)


def test_group_without_donors_does_not_fall_back_to_other_groups(frame):
    df = frame(
        SCHEMA,
        [
            (1, 1, "a", 5.0),
            (2, 1, "b", None),
            (3, 2, "a", None),
            (4, None, "a", 7.0),
            (5, None, "a"),
        ],
    )
    expected = [
        (1, 2, 0, 1, 1, 5.0),
        (2, 3, None, None, None, None),
        (None, 5, 1, 1, 4, 7.0),
    ]
    assert_same_rows(sample_donors(df, "x", "id", ["place"], ["kind"]), expected)


def test_null_matching_variables_are_skipped(frame):
    df = frame(
        SCHEMA,
        [
            (1, 1, "a", 5.0),
            (2, 2, "a", 5.0),
            (3, None, "b", 7.0),
            (4, None, "a"),
            (5, None, None),
        ],
    )
    sampled_df = sample_donors(df, "x", "id", ["kind", "place"], [])
    assert_same_rows(
        sampled_df.select("id", "n_shared_traits", "n_donors"), [(4, 1, 2), (5, 0, 3)]
    )


def test_skew_join_splits_recipients_of_single_donor_across_tasks(cluster):
    df = cluster.range(30_000, numPartitions=8).selectExpr(
        "id", "1 AS kind", "IF(id = 0, 5D, NULL) AS x"
    )
    sampled_df = sample_donors(df, "x", "id", ["kind"], [])
    assert {row.donor_id for row in sampled_df.collect()} == {0}
    assert "SortMergeJoin(skew=true)" in get_query_plan(sampled_df)
