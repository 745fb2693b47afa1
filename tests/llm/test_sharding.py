import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from hearthline.llm.sharding import shard_by_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    get_executed_plan,
    prose,
    uses_python_udf,
)

RNG = random.Random(0)
BASE_ROWS = [(n, prose(n, RNG.randint(1, 60))) for n in range(1_500)]
CORPORA = {
    "plain": BASE_ROWS,
    "a third are copies": [*BASE_ROWS, *((-n, prose(0, 30)) for n in range(1, 750))],
    "odd": [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one"), (4, "one")],
    "fewer rows than shards": BASE_ROWS[:2],
}


def group_by_shard(df):
    shards = defaultdict(list)
    for row in df.orderBy("shard", "slot").collect():
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("corpus", CORPORA)
def test_shards_are_balanced_and_slots_are_contiguous(frame, corpus):
    rows = CORPORA[corpus]
    shards = group_by_shard(shard_by_bytes(frame(SCHEMA, rows), 3, tolerance=0.001))
    assert sorted(
        ((row.doc_id, row.text) for shard in shards.values() for row in shard), key=repr
    ) == sorted(rows, key=repr)
    sizes = [len((text or "").encode()) + 1 for _, text in rows]
    for shard_id in range(3):
        assert [row.slot for row in shards[shard_id]] == list(
            range(len(shards[shard_id]))
        )
        assert abs(sum(row.size for row in shards[shard_id]) - sum(sizes) / 3) <= max(
            *sizes, 0.001 * sum(sizes) / 3
        )


def test_sharding_is_independent_of_partitioning(spark, frame):
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", 37)
    repartitioned = other_spark.createDataFrame(
        frame(SCHEMA, BASE_ROWS[::-1]).toArrow()
    ).repartition(5)
    assert group_by_shard(
        shard_by_bytes(frame(SCHEMA, BASE_ROWS), 4)
    ) == group_by_shard(shard_by_bytes(repartitioned, 4))


def test_shards_are_range_partitioned_with_one_shuffle(frame):
    documents = frame(SCHEMA, BASE_ROWS).selectExpr(
        "*", "'old' AS shard", "'mine' AS _work_key", "1 AS key"
    )
    result = shard_by_bytes(documents, 5, order=700 - col("doc_id"))
    assert get_executed_plan(result).count("Exchange") == 1 and not uses_python_udf(
        result
    )
    rows = [row for shard in group_by_shard(result).values() for row in shard]
    assert [row.doc_id for row in rows] == list(reversed(range(1_500)))
    assert {(row["_work_key"], row.key) for row in rows} == {("mine", 1)}


def test_empty_input(frame):
    assert shard_by_bytes(frame(SCHEMA, []), 4).collect() == []
