"""Helpers for exactly-once stream processing across duplicates, late arrivals and restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hearthline.functions.columns import columns
from hearthline.operators.linking import union_by_name
from hearthline.session import default_settings
from hearthline.sources.published import PublishedTable
from hearthline.sources.scratch import stage, unstage

_POLL_SECONDS = 1

# State is retained for every key ever seen, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def join_first_arrivals(
    streams: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate and join streams in update mode, emitting each key once, as soon as it has arrived in all of them.

    Rows that share a key within a stream must be exact duplicates. No watermark is set, because late
    data must never be dropped. A single shuffle and state store handle both the per-stream
    deduplication and the join, and partial aggregation merges duplicates before that shuffle.
    """
    # The timestamp is constant within a batch and stable on replay. A key is new to a stream if it has no other timestamp.
    timestamp_columns = [f"_seen_{index}" for index in range(len(streams))]
    combined_df = union_by_name(
        stream_df.selectExpr("*", f"current_timestamp() AS {name}")
        for stream_df, name in zip(streams, timestamp_columns)
    )
    value_exprs = {
        name: f"max({name})"
        for name in combined_df.columns
        if name not in (*join_keys, *timestamp_columns)
    }
    is_complete = " AND ".join(f"max({name}) IS NOT NULL" for name in timestamp_columns)
    is_new = " OR ".join(
        f"min({name}) = max({name}) AND max({name}) = current_timestamp()"
        for name in timestamp_columns
    )
    state_df = combined_df.groupBy(*join_keys).agg(
        *columns(value_exprs | {"_is_first": f"{is_complete} AND ({is_new})"})
    )
    return state_df.filter("_is_first").drop("_is_first")


def is_batch_committed(table: PublishedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, in which case replaying it must be a no-op."""
    last_batch_id = table.tag()
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"The table at {table.folder.path} is ahead of its stream's checkpoint"
        )
    return last_batch_id == batch_id


def merge_batch_totals(
    table: PublishedTable,
    batch_totals_df: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's partial totals into a small table of running totals."""
    if is_batch_committed(table, batch_id):
        _consume_batch(batch_totals_df)
    else:
        table.replace(
            (
                merge(table.read().unionByName(batch_totals_df))
                if table.exists()
                else batch_totals_df
            ),
            batch_id,
        )


def append_batch(table: PublishedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Idempotently append a batch from a stateless stream. The cost is independent of the table's row count."""
    if not is_batch_committed(table, batch_id):
        table.append(batch_df, batch_id)


def upsert_batch(
    table: PublishedTable,
    updates_df: DataFrame,
    batch_id: int,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a partitioned table, reading and rewriting only the affected partitions."""
    updates_df = stage(updates_df)
    if not is_batch_committed(table, batch_id):
        affected_partitions = table.partitions_of(updates_df)
        merged_df = merge(
            table.read(affected_partitions).unionByName(updates_df)
            if table.exists()
            else updates_df
        )
        table.replace_partitions(merged_df, affected_partitions, batch_id)
    unstage(updates_df)


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_name: str,
    output_dir: str,
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, from the checkpoint under ``output_dir`` until caught up.

    With a ``trigger_interval``, such as ``"1 minute"``, the query keeps running and polls for new files at that interval.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.start(
            checkpointLocation=f"{output_dir}/checkpoints/{checkpoint_name}"
        )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()


def _consume_batch(batch_df: DataFrame) -> None:
    """Write the batch to the no-op sink, because a stateful batch commits its state only when fully consumed."""
    batch_df.write.format("noop").mode("append").save()
