"""Tests for the physical plan properties that determine behaviour at scale."""

import re

import pytest
from hearthline.codebook import HH_REGISTER
from hearthline.operators import linking
from hearthline.sources.tables import read_records
from tests.support import assert_same_rows, get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_wave_filter_is_pushed_down_to_scan(spark, small_sample):
    wave = read_records(spark, small_sample).in_waves(lambda year: year == 2024)
    assert "EqualTo(db010,2024)" in get_query_plan(wave[HH_REGISTER])


@pytest.mark.parametrize("n_groups", [10, 11])
def test_statistics_are_local_only_within_broadcast_threshold(
    spark, monkeypatch, n_groups
):
    monkeypatch.setattr(linking, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(3 * n_groups).selectExpr(f"nullif(id % {n_groups}, 0) AS g")
    counts_df = linking.materialize_statistics(df.groupBy("g").count())
    assert counts_df.isLocal() == (n_groups == 10)
    assert_same_rows(
        linking.join_group_statistics(df, counts_df, ["g"]).select("count"),
        [(3,)] * 3 * n_groups,
    )


@pytest.mark.parametrize("n_keys", [10, 11])
def test_semi_join_keys_are_broadcast_only_within_threshold(
    cluster, monkeypatch, n_keys
):
    monkeypatch.setattr(linking, "MAX_BROADCAST_ROWS", 10)
    df = cluster.range(8).selectExpr("id % 4 - 2 AS id", "nullif(id % 4, 2) AS v")
    keys_df = cluster.range(n_keys)
    for matched_df, n_copies in (
        (linking.semi_join_deduplicated(df, keys_df), 1),
        (linking.semi_join(df, keys_df), 2),
    ):
        assert ("Broadcast" in get_query_plan(matched_df)) == (n_keys == 10)
        assert_same_rows(matched_df, [(0, None), (1, 3)] * n_copies)


@pytest.mark.parametrize("small_input_bytes", [0, linking.SMALL_INPUT_BYTES])
@pytest.mark.parametrize("n_rows", [10, 11])
def test_materialize_statistics_executes_plan_once(
    spark, monkeypatch, small_input_bytes, n_rows
):
    monkeypatch.setattr(linking, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(linking, "SMALL_INPUT_BYTES", small_input_bytes)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    stats_df = linking.materialize_statistics(
        spark.range(n_rows, numPartitions=2).mapInArrow(count_rows, "id bigint")
    )
    assert (len(stats_df.collect()), stats_df.isLocal(), rows_processed.value) == (
        n_rows,
        n_rows == 10,
        n_rows,
    )
