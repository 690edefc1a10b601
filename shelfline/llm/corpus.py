"""Corpus table readers and column expressions shared by the document operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64

from shelfline.sources import files
from shelfline.sources.tables import table_path

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SMALL_TABLE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with few files because text processing is costly per byte."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        len(documents.inputFiles()) < cores
        and files.size(spark, table_path(data_dir, "documents")) < SMALL_TABLE_BYTES
    ):
        return documents.repartition(cores)
    return documents


def or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Build a compact, non-null join key that documents share only if both their ID and text match.

    Results computed without the text are joined back on this key, which is correct even with null or duplicate IDs.
    """
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))
