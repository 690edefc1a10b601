"""Write streams to snapshot tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfline.session import temporary_settings
from shelfline.sources.snapshots import Change, Snapshot
from shelfline.workspace import checkpoint

# Late data is never dropped, so state grows with the input and is kept on disk instead of the heap.
# These defaults apply only where the session has not set a value.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write and only feeds the `numRowsTotal` metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Changelog checkpointing suits long-running queries with small batches. A query that processes a backlog and stops
# would log every row only to replay it on restart, so it checkpoints RocksDB's new files instead.
CATCH_UP_SETTINGS = STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Otherwise every partition preallocates megabytes of disk for those files, regardless of its row count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LAST_BATCH_KEY = "last stream batch"


def commit_each_batch(
    stream: DataFrame,
    root: str,
    build_changes: Callable[[Snapshot, DataFrame], Mapping[str, Change]],
    interval: str | None = None,
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that writes each micro-batch of new or updated rows as one commit under ``root``.

    The batch ID is committed with the data, so an already committed batch that Spark retries after a failure
    is skipped. The query stops once it has caught up, unless a trigger ``interval`` such as ``"1 minute"`` is
    given. Either way, restarting it on the same root resumes from its checkpoint.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # State is saved by evaluating the batch, so materialize it once and in full, even on a retry.
        df = checkpoint(batch) if has_state else batch
        snapshot = Snapshot.latest(spark, root)
        if batch_id > snapshot.progress.get(_LAST_BATCH_KEY, -1):
            snapshot.commit(build_changes(snapshot, df), {_LAST_BATCH_KEY: batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    # A query copies the session config at startup, so the original values can be restored right afterwards.
    with temporary_settings(
        spark, STATE_SETTINGS if interval else CATCH_UP_SETTINGS, if_unset=True
    ):
        return writer.start(checkpointLocation=f"{root}/_stream")


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit one row per ``key`` in the batch where it first appears, dropping duplicates however late they arrive.

    Only the keys are held in state. Identical rows are deduplicated before the shuffle, so that a heavily duplicated
    row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
