from hearthline.operators.sieve import BloomFilter
from tests.support import get_query_plan


def test_large_bloom_filter_splits_without_shuffle_and_matches_all_inserted_and_null_keys(
    cluster,
):
    bloom_filter = BloomFilter(
        cluster.range(0, 450_000, 3).selectExpr("2020L AS year", "id")
    )
    df = cluster.range(450_000).selectExpr("2020 AS year", "nullif(id, 1) AS id")
    candidates_df, unmatched_df = bloom_filter.split(df)
    assert candidates_df.filter("id % 3 = 0 OR id IS NULL").count() == 150_001
    assert 450_000 - unmatched_df.count() == candidates_df.count() < 151_000
    assert (
        unmatched_df.columns == df.columns
        and "hashpartitioning" not in get_query_plan(unmatched_df)
    )
