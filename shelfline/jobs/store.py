"""Jobs that load the store's order lines into a catalog table and build a star schema from them."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lower, translate, when
from pyspark.sql.types import StructType

from shelfline.operators.constraints import not_null, require
from shelfline.operators.profiling import key_profile
from shelfline.plans.store_star import DIMENSIONS, Dimension, build_fact_table
from shelfline.sources.csv_files import CsvLayout, parse_csv
from shelfline.sources.csv_splitting import CsvText
from shelfline.sources.files import file_name
from shelfline.sources.named_tables import register_table, save_table
from shelfline.sources.snapshots import Adopt, Replace, Snapshot
from shelfline.sources.tables import STORE_LINE_SCHEMA
from shelfline.workspace import checkpoint, run_concurrently

LINES = "lines"
QUARANTINE = "quarantine"
REFUSED_FILES = "refused_files"


def load_order_lines(
    lines: DataFrame, table_name: str, location: str | None = None
) -> DataFrame:
    """Overwrite the table with ``lines`` and return one row of data quality metrics for the written table.

    A null ``row_id`` fails the load before anything is written. Duplicate IDs are only
    reported, through ``row_id_is_key`` and ``order_id_is_key``.
    """
    require(lines, not_null("row_id"))
    table = save_table(lines, table_name, location)
    return key_profile(
        table,
        ["row_id", "order_id"],
        count_if(col("sales").isNull()).alias("null_sales"),
    )


def import_sheets(output: Snapshot, export_dir: str, table_name: str) -> Snapshot:
    """Import a directory of CSV exports into ``lines``, overwriting any previous import, and register the table.

    Headers are normalized, so ``Order Date`` becomes ``order_date``. Column order and extra columns are ignored.
    A file with a missing or duplicate column is rejected entirely and listed in ``refused_files``. Only empty
    fields are read as null. Malformed records and records without a row ID go to ``quarantine``.
    """
    layout = CsvLayout(
        StructType.fromDDL(STORE_LINE_SCHEMA),
        missing_markers=(),
        column_name=_normalize_header,
    )
    parsed = parse_csv(CsvText.in_folder(output.spark, export_dir), layout)
    reason = coalesce(
        "reject_reason", when(col("values.row_id").isNull(), "missing_row_id")
    )
    records = checkpoint(parsed.records.withColumn("reject_reason", reason))
    is_valid = col("reject_reason").isNull()
    snapshot = output.replace_all(
        {
            LINES: records.filter(is_valid).select("values.*"),
            QUARANTINE: records.filter(~is_valid).select(
                file_name(), "values.*", "reject_reason", "raw_record"
            ),
            REFUSED_FILES: parsed.refused_files.select(
                file_name(), "missing_columns", "repeated_columns"
            ),
        }
    )
    register_table(output.spark, table_name, snapshot.folder(LINES), layout.schema)
    return snapshot


def build_star_schema(output: Snapshot, lines: DataFrame) -> Snapshot:
    """Atomically replace the ``customers``, ``products`` and ``places`` dimensions and the ``lines`` fact table."""

    def stage(dimension: Dimension) -> Adopt:
        return output.stage(dimension.table, dimension.members(lines))

    staged = dict(
        zip(
            DIMENSIONS,
            run_concurrently(output.spark, [partial(stage, dim) for dim in DIMENSIONS]),
        )
    )
    facts = build_fact_table(
        lines, {dimension: table.rows for dimension, table in staged.items()}
    )
    return output.commit(
        {dimension.table: table for dimension, table in staged.items()}
        | {LINES: Replace(facts)}
    )


def _normalize_header(heading: Column) -> Column:
    return translate(lower(heading), " ", "_")
