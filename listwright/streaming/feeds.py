"""Helpers for reading file streams and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from listwright.operators.joins import unseen
from listwright.sources.scratch import materialize_and_count, scratch_scope
from listwright.sources.tables import StoredTable


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def append_new_rows(
    table: StoredTable,
    df: DataFrame,
    partitions: Collection[int] | None,
    key: str | None = None,
) -> None:
    """Append the distinct rows missing from ``partitions``, making batch replays idempotent."""
    table.append(unseen(df, table.read(partitions), key))


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each non-empty micro-batch.

    The query processes the available data and stops, unless ``trigger_interval`` is set (e.g.
    ``"1 minute"``). The last batch is replayed after a failure, so ``write_batch`` must be
    idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            materialized_df, row_count = materialize_and_count(batch_df)
            if row_count:
                write_batch(materialized_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
