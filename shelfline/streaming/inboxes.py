"""Streaming file sources over Parquet landing folders."""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from shelfline.sources.files import file_name, list_files
from shelfline.sources.tables import (
    SCHEMAS,
    matches_declared_schema,
    read_parquet,
    table_path,
)
from shelfline.workspace import make_scratch_path

MAX_BATCH_BYTES = 64 * 2**30

StartJob = Callable[..., StreamingQuery]


def read_inbox(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream a folder with the named table's schema, reading up to ``batch_bytes`` per micro-batch.

    Raises ``ValueError`` if existing files do not match the schema, since missing columns would be read as nulls.
    """
    if not list_files(spark, folder).isEmpty() and not matches_declared_schema(
        spark, folder, table
    ):
        raise ValueError(f"The files in {folder} lack some of the columns of {table}")
    return _read_file_stream(spark, folder, table, maxBytesPerTrigger=batch_bytes)


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_job: StartJob,
    min_batches: int = 3,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Backfill a streaming job from entire stored tables; ``start_job`` receives one stream per table.

    The job first runs on one file per table and stops, so that errors surface before the full backfill. It then
    restarts from its checkpoint and processes the remaining files, at most ``batch_bytes`` per table per batch. The
    number of state partitions is permanently fixed to the session's shuffle partition count.
    """
    trial_streams, backfill_streams = [], []
    for table in tables:
        folder, file_stats = _prepare_stream_source(
            spark, table_path(data_dir, table), table, min_batches
        )
        trial_streams.append(
            _read_file_stream(
                spark,
                folder,
                table,
                pathGlobFilter=re.sub(r"\W", r"\\\g<0>", file_stats.first_name),
            )
        )
        target_bytes = math.ceil(file_stats.size / min_batches)
        backfill_streams.append(
            _read_file_stream(
                spark, folder, table, maxBytesPerTrigger=min(batch_bytes, target_bytes)
            )
        )
    for streams in (trial_streams, backfill_streams):
        start_job(*streams).awaitTermination()


def _read_file_stream(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files of any age. By default, Spark skips files a week older than the newest one it has seen."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(maxFileAge="36500d", **options)
        .parquet(folder)
    )


def _prepare_stream_source(
    spark: SparkSession, path: str, table: str, min_files: int
) -> tuple[str, Row]:
    """Return a source folder and its file statistics, copying the table only if it cannot be streamed in place."""
    file_stats = _summarize_files(spark, path)
    if file_stats.number >= max(min_files, 2) and matches_declared_schema(
        spark, path, table
    ):
        return path, file_stats
    df = read_parquet(spark, path, table)
    folder = make_scratch_path(spark, f"{table}-inbox")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files)).parquet(
        folder
    )
    return folder, _summarize_files(spark, folder)


def _summarize_files(spark: SparkSession, path: str) -> Row:
    agg_exprs = (
        count("*").alias("number"),
        F.sum("file_size").alias("size"),
        F.min(file_name()).alias("first_name"),
    )
    return list_files(spark, path).agg(*agg_exprs).first()
