"""Streaming sinks and helpers for running streaming queries.

Each sink function returns an unstarted writer. Pass it to ``drain``, ``start_with_interval`` or ``replay``.
Persistent sinks are exactly-once: restarting from a checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickgrove.session import SHUFFLE_PARTITIONS, is_local, session_settings
from clickgrove.sources.keyed_table import KeyedTable
from clickgrove.sources.scratch import new_scratch_path
from clickgrove.sources.small import collect_bounded
from clickgrove.sources.workspace import Workspace
from clickgrove.streaming.sources import Inbox

POLL_INTERVAL = "10 seconds"
REFILL_INTERVAL = "500 milliseconds"
MAX_ROWS_IN_MEMORY = 100_000

# RocksDB spills state to executor disks, and changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without this, the in-memory state store retains rows evicted by one delivery until the next one completes.
LATEST_STATE_ONLY_SETTINGS = {"spark.sql.streaming.maxBatchesToRetainInMemory": "1"}


def checkpointed_writer(
    stream: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints under ``name`` in the workspace, outside any source directory."""
    return stream.writeStream.option(
        "checkpointLocation", (workspace.root / "checkpoints" / name).uri
    )


@dataclass(frozen=True)
class FileSink:
    """An append-only Parquet sink, optionally partitioned by the ``partition_by`` columns."""

    stream: DataFrame
    workspace: Workspace
    name: str
    partition_by: Sequence[str] = ()

    @property
    def uri(self) -> str:
        return (self.workspace.root / "outputs" / self.name).uri

    def writer(self) -> DataStreamWriter:
        writer = checkpointed_writer(
            self.stream, self.workspace, self.name
        ).partitionBy(*self.partition_by)
        return writer.format("parquet").option("path", self.uri)

    def read(self) -> DataFrame:
        """Read the rows committed so far, excluding files from interrupted batches."""
        return self.workspace.spark.read.schema(self.stream.schema).parquet(self.uri)


def upsert_writer(
    agg_df: DataFrame, workspace: Workspace, table: KeyedTable
) -> DataStreamWriter:
    """Keep a keyed table in sync with a streaming aggregation by upserting the groups that each batch changes."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # The batch was already applied, but Spark must still evaluate it to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return (
        checkpointed_writer(agg_df, workspace, table.name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def replace_table(
    agg_df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Overwrite a table with the complete aggregation result after each batch. Best for low-cardinality groupings."""
    writer = checkpointed_writer(agg_df, workspace, name).outputMode("complete")
    return writer.foreachBatch(
        lambda batch_df, _batch_id: workspace.replace_table(name, batch_df)
    )


def console_writer(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    n_rows: int = 20,
    truncate: bool = False,
) -> DataStreamWriter:
    """Print the first ``n_rows`` appended rows of each batch to the console, noting when rows are omitted."""
    return (
        checkpointed_writer(stream, workspace, name)
        .format("console")
        .options(numRows=n_rows, truncate=truncate)
    )


def memory_writer(
    stream: DataFrame, name: str, max_rows: int = MAX_ROWS_IN_MEMORY
) -> DataStreamWriter:
    """Collect a small stream into driver memory and expose it as the temp view ``name``.

    The query fails with ``SizeLimitError`` if the stream exceeds ``max_rows``. Use ``FileSink`` for larger streams.
    """
    spark, batches = stream.sparkSession, {}

    def refresh_view() -> None:
        all_rows = [row for rows in batches.values() for row in rows]
        spark.createDataFrame(all_rows, stream.schema).createOrReplaceTempView(name)

    def collect_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_collected = sum(
            len(rows) for stored_id, rows in batches.items() if stored_id != batch_id
        )
        batches[batch_id] = collect_bounded(
            batch_df, max_rows - n_collected, f"further rows for the view {name!r}"
        )
        refresh_view()

    refresh_view()
    return stream.writeStream.option(
        "checkpointLocation", new_scratch_path(spark)
    ).foreachBatch(collect_batch)


def drain(
    *writers: DataStreamWriter, refills: Sequence[Callable[[], None]] = ()
) -> None:
    """Run the writers concurrently on all available input, including any added by ``refills``, then stop them.

    Each refill callback runs once the queries have caught up. They stay active and may poll for files while it runs.
    """
    if refills:
        with _managed_queries(
            start_with_interval(writer, REFILL_INTERVAL) for writer in writers
        ) as queries:
            _process_all_available(queries)
            for refill in refills:
                refill()
                _process_all_available(queries)
    else:
        with _managed_queries(
            writer.trigger(availableNow=True).start() for writer in writers
        ) as queries:
            for query in queries:
                query.awaitTermination()


def start_with_interval(
    writer: DataStreamWriter, interval: str = POLL_INTERVAL
) -> StreamingQuery:
    """Start a query with a processing-time trigger. The caller is responsible for stopping it."""
    return writer.trigger(processingTime=interval).start()


def follow(
    source: Inbox, *writers: DataStreamWriter, interval: str = POLL_INTERVAL
) -> None:
    """Run the writers, polling for new files every ``interval``, until any query fails or is stopped."""
    starting = (start_with_interval(writer, interval) for writer in writers)
    with state_defaults(source.stream.sparkSession), _managed_queries(
        starting
    ) as queries:
        while not any(query.awaitTermination(timeout=1) for query in queries):
            continue


def replay(
    sources: Sequence[Inbox],
    *writers: DataStreamWriter,
    publish: KeyedTable | None = None,
    keep_running: bool = False,
) -> None:
    """Replay the sources' deliveries in order, restarting the writers from their checkpoints for each one.

    A restart rebuilds state from the deltas of earlier batches. ``keep_running`` avoids that cost by processing all
    deliveries in one run, which is correct only if each delivery's files become visible atomically.
    If given, the ``publish`` table is published once after each run, regardless of the number of micro-batches.
    """

    def deliver(delivery_no: int) -> None:
        for source in sources:
            source.deliver(delivery_no)

    delivery_numbers = range(sources[0].n_deliveries)
    runs = (
        [delivery_numbers]
        if keep_running
        else [[number] for number in delivery_numbers]
    )
    with state_defaults(sources[0].stream.sparkSession, newest_only=keep_running):
        for first, *remaining in runs:
            deliver(first)
            drain(*writers, refills=[partial(deliver, number) for number in remaining])
            if publish:
                publish.publish()


def replay_on_timer(
    source: Inbox, *writers: DataStreamWriter, interval: str = POLL_INTERVAL
) -> None:
    """Replay a source's deliveries in order while the writers keep running on a processing-time trigger."""
    starting = (start_with_interval(writer, interval) for writer in writers)
    with state_defaults(source.stream.sparkSession), _managed_queries(
        starting
    ) as queries:
        for delivery_no in range(source.n_deliveries):
            source.deliver(delivery_no)
            for query in queries:
                query.processAllAvailable()


def state_defaults(
    spark: SparkSession, newest_only: bool = False
) -> AbstractContextManager[None]:
    """Apply state store defaults to queries started in a ``with`` block. Explicit session settings take precedence.

    On a cluster, use RocksDB because state may exceed executor memory. In local mode, use one shuffle partition per
    core: Spark never coalesces streaming partitions and would otherwise write 200 state files per batch and operator.
    With ``newest_only``, only the latest state version is retained in memory.
    """
    defaults = (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else ROCKSDB_STATE_SETTINGS
    )
    if newest_only:
        defaults = defaults | LATEST_STATE_ONLY_SETTINGS
    return session_settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries have processed all available input and evicted expired state."""
    for query in queries:
        query.processAllAvailable()
        if not query.isActive:
            raise query.exception() or RuntimeError(
                "A stream was stopped before it had taken in all of its input."
            )


@contextmanager
def _managed_queries(
    starting: Iterable[StreamingQuery],
) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries and stop them all on exit, even if one fails to start."""
    queries = []
    try:
        queries.extend(starting)
        yield queries
    finally:
        for query in queries:
            query.stop()
