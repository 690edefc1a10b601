"""Save, register and describe tables in the session catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from shelfline.sources import files


def save_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or overwrite the named table with ``df``, and return the saved table.

    Data is written to a new directory under ``location`` (the warehouse by default) before the catalog
    is updated, so a failed write leaves the existing table unchanged.
    """
    spark = df.sparkSession
    table_path = f"{location or spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(table_path)
    register_table(spark, name, table_path, df.schema)
    return spark.table(name)


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Register existing Parquet data as the external table ``name``, without reading, copying or deleting rows."""
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    if not spark.catalog.tableExists(name):
        columns_ddl = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE IDENTIFIER(?) ({columns_ddl}) USING parquet LOCATION '{escaped_path}'",
            [name],
        )
    elif spark.table(name).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE IDENTIFIER(?) SET LOCATION '{escaped_path}'", [name])
    else:
        raise ValueError(f"Table {name} exists with other columns")


def table_definition(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column with its ordinal position, data type and the ``CREATE TABLE`` statement."""
    columns = [
        struct(
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtype).alias("data_type"),
        )
        for ordinal, (column, dtype) in enumerate(spark.table(name).dtypes, start=1)
    ]
    statement = spark.sql("SHOW CREATE TABLE IDENTIFIER(:name)", {"name": name}).toDF(
        "create_statement"
    )
    return statement.select(inline(array(*columns)), "create_statement")
