"""Jobs that load, merge, clean and export the product catalog.

Every job takes the latest snapshot of its output and returns the next one. Rejected records are written
to a ``quarantine`` table in the same snapshot, with a ``reject_reason``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from shelfline.operators.cleaning import keep_first, nan_to_null
from shelfline.operators.frames import union_all
from shelfline.operators.joins import filter_by_keys
from shelfline.plans import catalog_reviews, price_history
from shelfline.plans.catalog_cleaning import (
    clean_catalog,
    price_reject_reason,
    unreadable_prices,
)
from shelfline.plans.catalog_quality import control_figures
from shelfline.sources.csv_files import CsvLayout, parse_csv
from shelfline.sources.csv_splitting import CsvText
from shelfline.sources.deliveries import Deliveries, with_record_numbers
from shelfline.sources.files import file_name
from shelfline.sources.snapshots import Append, ExportCsv, Replace, Snapshot, Upsert
from shelfline.sources.tables import SCHEMAS
from shelfline.workspace import checkpoint

CATALOG = "catalog"
LISTINGS = "listings"
QUARANTINE = "quarantine"
CONTROL_FIGURES = "control_figures"
LOADED_FILES = "loaded_files"
MERGED_FILES = "merged_files"
REFUSED_FILES = "refused_files"
PRICE_HISTORY = "price_history"
ADDED_LISTINGS = "added_listings"
MENTIONS = "mentions"
_LAST_SEQ_KEY = "last seq in the price history"


def clean_and_export(output: Snapshot, deliveries: Deliveries) -> Snapshot:
    """Clean all deliveries and export them as one CSV ``catalog``, replacing any previous export."""
    records = deliveries.read().also_rejecting("final_price", price_reject_reason)
    listings = records.accepted.drop("file_name")
    catalog = clean_catalog(listings, ["file_id", "position"]).drop(
        "file_id", "position", "was_repaired"
    )
    return output.commit(
        {CATALOG: ExportCsv(catalog), QUARANTINE: Replace(records.rejected)}
    )


def clean_and_summarize(output: Snapshot, listings: DataFrame) -> Snapshot:
    """Build a cleaned ``catalog`` from loaded listings, with one row of data quality metrics in ``control_figures``."""
    catalog = output.stage(CATALOG, clean_catalog(listings))
    return output.commit(
        {
            CATALOG: catalog,
            QUARANTINE: Replace(unreadable_prices(listings)),
            CONTROL_FIGURES: Replace(control_figures(listings, catalog.rows)),
        }
    )


def load_deliveries(output: Snapshot, deliveries: Deliveries) -> Snapshot:
    """Append valid records from new files to ``listings``, typed and numbered but otherwise unchanged."""
    pending = _filter_new_deliveries(output, LOADED_FILES, deliveries)
    if LISTINGS in output.tables and pending.names.isEmpty():
        return output
    records = pending.read()
    listings = with_record_numbers(records.accepted.drop("file_name"))
    return output.commit(
        {
            LISTINGS: Append(listings),
            QUARANTINE: Append(records.rejected),
            LOADED_FILES: Append(pending.names),
        }
    )


def load_by_header(output: Snapshot, input_dir: str) -> Snapshot:
    """Load CSV files that already have a ``seq`` column into ``listings``, replacing any previous load.

    Columns are matched by exact name in any order, and extra columns are ignored. A file with a missing or duplicate
    required column is rejected entirely and recorded in ``refused_files`` with the offending columns.
    """
    parsed = parse_csv(
        CsvText.in_folder(output.spark, input_dir),
        CsvLayout(StructType.fromDDL(SCHEMAS["catalog_raw"])),
    )
    records = checkpoint(parsed.records)
    is_valid = col("reject_reason").isNull()
    return output.replace_all(
        {
            LISTINGS: records.filter(is_valid).select("values.*"),
            QUARANTINE: records.filter(~is_valid).select(
                file_name(), "reject_reason", "raw_record"
            ),
            REFUSED_FILES: parsed.refused_files.select(
                file_name(), "missing_columns", "repeated_columns"
            ),
        }
    )


def initialize_catalog(output: Snapshot, listings: DataFrame) -> Snapshot:
    """Create the ``catalog`` for :func:`merge_deliveries` from each product's first listing by seq, if missing."""
    if CATALOG in output.tables:
        return output
    deduplicated = keep_first(
        nan_to_null(listings), ["product_id"], ["seq"], count("*").alias("times_listed")
    )
    catalog = deduplicated.drop("seq").withColumn(
        "source_file_id", lit(None).cast("bigint")
    )
    return output.commit({CATALOG: Replace(catalog)})


def merge_deliveries(output: Snapshot, deliveries: Deliveries) -> Snapshot:
    """Merge new files into the ``catalog``, upserting only the products they contain.

    Each product always retains its first listing, and ``times_listed`` counts all its listings.
    """
    pending = _filter_new_deliveries(output, MERGED_FILES, deliveries)
    if CATALOG in output.tables and pending.names.isEmpty():
        return output
    records = pending.read()
    listings = records.accepted.drop("file_name").withColumnRenamed(
        "file_id", "source_file_id"
    )
    listing_count = count("*").alias("times_listed")
    merged = keep_first(
        listings, ["product_id"], ["source_file_id", "position"], listing_count
    ).drop("position")
    if CATALOG in output.tables:
        incoming = checkpoint(merged)
        existing = filter_by_keys(
            output.read(CATALOG), incoming, "product_id", incoming.count()
        )
        combined = union_all(
            [
                existing.withColumn("arrival", lit(0)),
                incoming.withColumn("arrival", lit(1)),
            ]
        )
        total_listing_count = F.sum("times_listed").alias("times_listed")
        merged = keep_first(
            combined, ["product_id"], ["arrival"], total_listing_count
        ).drop("arrival")
    return output.commit(
        {
            CATALOG: Upsert(merged, ("product_id",)),
            QUARANTINE: Append(records.rejected),
            MERGED_FILES: Append(pending.names),
        }
    )


def extend_price_history(output: Snapshot, listings: DataFrame) -> Snapshot:
    """Apply new listings to ``price_history`` (SCD Type 2), upserting only new or changed versions.

    Batches must arrive in ascending ``seq`` order. A new listing older than a processed one raises ``ValueError``.
    """
    pending = checkpoint(
        output.not_yet_in(
            ADDED_LISTINGS, price_history.extract_listing_prices(listings), "seq"
        )
    )
    row_count, min_seq, max_seq = pending.agg(
        count("*"), F.min("seq"), F.max("seq")
    ).first()
    latest = None
    if PRICE_HISTORY in output.tables:
        if not row_count:
            return output
        if min_seq < output.progress.get(_LAST_SEQ_KEY, min_seq):
            raise ValueError(
                f"Listing {min_seq} is new, but the history has reached {output.progress[_LAST_SEQ_KEY]}"
            )
        current_versions = output.read(PRICE_HISTORY).filter(
            col("valid_to_seq").isNull()
        )
        latest = filter_by_keys(
            current_versions,
            pending.select("product_id").distinct(),
            "product_id",
            row_count,
        )
    changes = {
        PRICE_HISTORY: Upsert(
            price_history.build_price_versions(pending, latest),
            ("product_id", "version_no"),
        ),
        ADDED_LISTINGS: Append(pending.select("seq")),
    }
    return output.commit(changes, {_LAST_SEQ_KEY: max_seq} if row_count else {})


def extract_mentions(output: Snapshot, listings: DataFrame) -> Snapshot:
    """Overwrite the ``mentions`` table with the mentions parsed from the feedback on each product's first listing."""
    feedback = checkpoint(catalog_reviews.parse_feedback(listings))
    rejected = catalog_reviews.unreadable_feedback(feedback).withColumn(
        "reject_reason", lit("unreadable_feedback")
    )
    return output.replace_all(
        {MENTIONS: catalog_reviews.mentions(feedback), QUARANTINE: rejected}
    )


def _filter_new_deliveries(
    output: Snapshot, tracking_table: str, deliveries: Deliveries
) -> Deliveries:
    return (
        deliveries.without(output.read(tracking_table))
        if tracking_table in output.tables
        else deliveries
    )
