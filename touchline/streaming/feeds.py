"""Helpers for reading streaming feeds and writing query results to stored tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.sources.schemas import SCHEMAS
from touchline.sources.stored import MergeOnReadTable, ParquetTable

# Defaults. Values set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the Parquet files arriving in `input_dir` using the raw table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(input_dir)
    )


class FeedJob(NamedTuple):
    """A job's running streaming queries and a callable that reads their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to process the available data and terminate, then read the result."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. They resume from their checkpoints when restarted with the same output."""
        for query in self.queries:
            query.stop()


class StreamOutput(NamedTuple):
    """Output directory, trigger and state partitioning settings for a streaming job.

    Without a trigger `interval`, such as '1 minute', the job processes all available data and terminates.
    `state_partitions` cannot change after the first start, so size it for future state growth. It
    defaults to the session's number of shuffle partitions.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def tasks(self, spark: SparkSession) -> int:
        """Return the job's number of shuffle partitions."""
        return self.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def append(self, stream_df: DataFrame, table_name: str) -> FeedJob:
        """Append each micro-batch to a Parquet table with exactly-once semantics."""
        path = f"{self.folder}/{table_name}"
        query = self._start(
            stream_df,
            stream_df.writeStream.format("parquet").option("path", path),
            table_name,
        )
        return FeedJob(
            [query],
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        )

    def replace(self, agg_df: DataFrame, table_name: str) -> FeedJob:
        """Overwrite a small table with the complete aggregation result after each micro-batch."""
        table = ParquetTable(agg_df.sparkSession, self.folder, table_name)
        writer = agg_df.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: table.write(batch_df)
        )
        return FeedJob(
            [self._start(agg_df, writer, table_name)],
            lambda: _read_or_empty(table, agg_df),
        )

    def upsert(
        self, agg_df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> FeedJob:
        """Upsert the aggregate rows updated by each micro-batch."""
        table = MergeOnReadTable(agg_df.sparkSession, self.folder, table_name, keys)
        writer = agg_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        return FeedJob(
            [self._start(agg_df, writer, table_name)],
            lambda: _read_or_empty(table, agg_df),
        )

    def _start(
        self, stream_df: DataFrame, writer: DataStreamWriter, table_name: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        spark = stream_df.sparkSession
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _QUERY_START_LOCK, _override_session_settings(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/_progress/{table_name}")
                .start()
            )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a query starts. The query keeps its own copy of them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _read_or_empty(table: ParquetTable, stream_df: DataFrame) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else stream_df.sparkSession.createDataFrame([], stream_df.schema)
    )
