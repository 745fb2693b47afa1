"""Test that deduplication returns the same rows whether candidate duplicate keys are broadcast or shuffled."""

import pytest

from hearthline.operators.versions import (
    get_latest_records,
    reconcile,
    deduplicate_by_key,
)
from tests.support import make_arrow_table, assert_same_rows, get_query_plan


@pytest.fixture(params=["spark", "cluster"])
def table(request):
    session = request.getfixturevalue(request.param)
    return lambda schema, rows: session.createDataFrame(make_arrow_table(schema, rows))


def test_reconcile_deduplicates_and_rejects_conflicts_and_null_keys(table):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 2, None),
        (1, 3, "a"),
        (1, 3, None),
        (None, 1, "a"),
        *[(2, None, "a")] * 2,
    ]
    df = table(
        "year int, id bigint, v string, line int",
        [(*row, line) for line, row in enumerate(rows)],
    )
    accepted_df, rejected_df = reconcile(df, ["year", "id"], ["line"])
    assert_same_rows(accepted_df, [(1, 1, "a"), (1, 2, None)])
    assert_same_rows(
        rejected_df.select("line", "reason"),
        enumerate(["conflicting"] * 2 + ["keyless"] * 3, start=3),
    )


def test_removes_duplicates_and_keeps_entire_latest_record(table):
    df = table(
        "id bigint, v string",
        [(1, "kept"), *[(2, "twice"), (3, None)] * 2, (None, "lost")],
    )
    assert_same_rows(
        deduplicate_by_key(df, ["id"]), [(1, "kept"), (2, "twice"), (3, None)]
    )
    updates_df = table(
        "id bigint, v string, turn int", [(3, None, 2), (3, "older", 1), (4, "new", 1)]
    )
    assert_same_rows(
        get_latest_records(updates_df, ["id"], ["turn"]), [(3, 2, None), (4, 1, "new")]
    )


def test_rows_with_unique_keys_are_not_shuffled(spark):
    accepted_df, _ = reconcile(
        spark.range(100).selectExpr("id % 90 AS id", "1 AS v"), ["id"]
    )
    assert (
        "hashpartitioning" not in get_query_plan(accepted_df)
        and accepted_df.count() == 90
    )


def test_deduplication_uses_skew_join_for_hot_key(cluster):
    df = cluster.range(200_000, numPartitions=8).selectExpr(
        "least(id, 20) AS id", "7 AS v"
    )
    deduped_df = deduplicate_by_key(df, ["id"])
    assert_same_rows(deduped_df.collect(), [(key, 7) for key in range(21)])
    assert all(
        f"SortMergeJoin(skew=true) {join_type}" in get_query_plan(deduped_df)
        for join_type in ("LeftAnti", "LeftSemi")
    )


def test_reconcile_uses_skew_join_for_many_null_keys(cluster):
    df = cluster.range(200_000, numPartitions=8).selectExpr(
        "2020 AS year", "IF(id < 20, id, NULL) AS id", "7 AS v"
    )
    accepted_df, rejected_df = reconcile(df, ["year", "id"])
    assert (len(accepted_df.collect()), rejected_df.count()) == (20, 199_980)
    assert "SortMergeJoin(skew=true) LeftAnti" in get_query_plan(accepted_df)
