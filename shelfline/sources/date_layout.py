"""Date-partitioned Parquet storage for efficient date range queries.

Tables are partitioned by month and sorted by date within each partition. Range reads use partition
pruning to skip other months, and Parquet statistics to skip row groups outside the range.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from shelfline.functions.columns import named
from shelfline.functions.dates import date_between, month_start

MONTH_PARTITION_COLUMN = "stored_month"


def write_by_date(df: DataFrame, path: str, date_column: str) -> None:
    """Write ``df`` to a new directory, partitioned by month. Rows with a null date get their own partition.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    by_month = df.withColumn(MONTH_PARTITION_COLUMN, month_start(date_column)).hint(
        "rebalance", MONTH_PARTITION_COLUMN
    )
    sorted_df = by_month.sortWithinPartitions(
        MONTH_PARTITION_COLUMN, named(date_column)
    )
    sorted_df.write.partitionBy(MONTH_PARTITION_COLUMN).parquet(path)


def read_date_range(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Read rows from ``start_date`` to ``end_date`` inclusive from a table written by :func:`write_by_date`."""
    df = spark.read.schema(
        StructType([*schema, StructField(MONTH_PARTITION_COLUMN, DateType())])
    ).parquet(path)
    partition_filter = date_between(
        MONTH_PARTITION_COLUMN, start_date.replace(day=1), end_date
    )
    return df.filter(
        partition_filter & date_between(date_column, start_date, end_date)
    ).drop(MONTH_PARTITION_COLUMN)
