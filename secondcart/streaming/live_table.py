"""Helpers for reading file streams and upserting them into keyed tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from secondcart.filesystem import join_path
from secondcart.session import with_defaults
from secondcart.sources.keyed_table import KeyedTable
from secondcart.sources.schemas import SCHEMAS
from secondcart.workspace import scratch_path, scratch_scope

# State is never evicted, so use RocksDB to let it grow beyond the JVM heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the streaming queries that update it."""

    table: KeyedTable
    queries: tuple[StreamingQuery, ...]

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the table. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def build_lookup_table(df: DataFrame, key: str) -> KeyedTable:
    """Write static data once, bucketed by ``key``, so batches read only the buckets they need."""
    table = KeyedTable(df.sparkSession, scratch_path(df.sparkSession, "lookup"), key)
    table.replace(df)
    return table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within the block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def start_upsert_stream(
    stream: DataFrame,
    folder: str,
    key: str,
    every: str | None,
    merge_fn: Callable[[KeyedTable, DataFrame, int], object] | None = None,
    buckets: int | None = None,
) -> LiveTable:
    """Start a query that upserts ``stream`` into the keyed table in ``folder``.

    If provided, ``merge_fn(table, batch_df, batch_id)`` replaces the default upsert. The batch ID
    is the table version to write, which makes replaying a micro-batch idempotent.
    """
    table = KeyedTable(
        stream.sparkSession, join_path(folder, "table"), key, buckets=buckets
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if merge_fn is None:
            table.upsert(batch_df, version=batch_id)
        else:
            with scratch_scope(table.spark):
                merge_fn(table, batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    with with_defaults(stream.sparkSession, _ROCKSDB_STATE_CONF):
        return LiveTable(
            table, (start_query(writer, join_path(folder, "checkpoint"), every),)
        )
