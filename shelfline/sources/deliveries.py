"""Catalog deliveries: CSV files of listings, numbered in arrival order."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    regexp_replace,
    right,
)
from pyspark.sql.types import StructType

from shelfline.functions.numbers import null_to_zero
from shelfline.operators.joins import broadcast_if_small
from shelfline.operators.ranking import running_totals_in_blocks
from shelfline.sources.csv_files import CsvLayout, parse_csv
from shelfline.sources.csv_splitting import CsvText
from shelfline.sources.files import file_name, list_files
from shelfline.sources.tables import LISTING_SCHEMA
from shelfline.workspace import checkpoint

# Number of path hash buckets used for file pruning. This bounds the filter's size regardless of the file count.
PATH_CLASSES = 2**14


@dataclass(frozen=True)
class Records:
    """Parsed delivery records, each accepted or rejected and tagged with its source file's ID and name."""

    _parsed: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid listings, with a ``position`` that sorts them within their file."""
        valid_records = self._parsed.filter(col("reject_reason").isNull())
        return valid_records.select("file_id", "file_name", "values.*", "position")

    @property
    def rejected(self) -> DataFrame:
        """The invalid records, with a ``reject_reason``. Those that failed to parse also have a ``raw_record``."""
        invalid_records = self._parsed.filter(col("reject_reason").isNotNull())
        return invalid_records.select(
            "file_id", "file_name", "values.*", "reject_reason", "raw_record"
        )

    def also_rejecting(
        self, column: str, validator: Callable[[Column], Column]
    ) -> "Records":
        """Apply ``validator`` to ``column`` and also reject the listings for which it returns a non-null reason."""
        reason = coalesce("reject_reason", validator(col("values")[column]))
        return Records(self._parsed.withColumn("reject_reason", reason))


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered files, listed in the ``files`` manifest by ``file_id``, ``file_name`` and ``file_size``.

    The manifest's ``file`` column holds the path if ``source`` is a directory, or the ID if it is an archive table.
    """

    files: DataFrame
    source: str | DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> "Deliveries":
        """List all files in a directory, deriving each file's ID from the digits in its name (at most the last 18).

        For example, ``listings_0042.csv`` has ID 42, and ``listings_2025-01-15.csv`` has ID 20250115.
        """
        digits = right(regexp_replace(file_name(), r"(?i)\.csv.*|[^0-9]", ""), lit(18))
        file_id = null_to_zero(digits.try_cast("bigint")).alias("file_id")
        files = checkpoint(
            list_files(spark, directory).select(file_id, file_name(), "*")
        )
        duplicate = files.groupBy("file_id").count().filter(col("count") > 1).first()
        if duplicate:
            raise ValueError(
                f"Several files in {directory} have the number {duplicate.file_id}"
            )
        return cls(files, directory)

    @classmethod
    def in_archive(cls, archive: DataFrame) -> "Deliveries":
        """List all files in an archive table that stores one per row in ``csv_text``. The files are read in place."""
        size = octet_length("csv_text").cast("bigint").alias("file_size")
        return cls(
            checkpoint(
                archive.select(
                    "file_id", "file_name", col("file_id").alias("file"), size
                )
            ),
            archive,
        )

    @property
    def names(self) -> DataFrame:
        """The ``file_id``, ``file_name`` and ``file_size`` of each file."""
        return self.files.drop("file")

    def only(self, files: DataFrame) -> "Deliveries":
        """Restrict the deliveries to ``files``, a subset of the manifest's rows."""
        return replace(self, files=files)

    def without(self, processed: DataFrame) -> "Deliveries":
        """Exclude the files in ``processed``, which holds the :attr:`names` of earlier deliveries.

        Raises ``ValueError`` if a file reuses an ID with a different name or size, as it would otherwise be skipped.
        """
        pending = checkpoint(
            self.files.join(processed, self.names.columns, "left_anti")
        )
        conflict = pending.join(
            processed.select("file_id", col("file_name").alias("earlier")), "file_id"
        ).first()
        if conflict:
            raise ValueError(
                f"{conflict.file_name} has the number {conflict.file_id} of another file, {conflict.earlier}"
            )
        return self.only(pending)

    def read(self) -> Records:
        """Parse the listed files once, matching columns by name, or by position if the header uses other names."""
        file_count = self.files.count()
        manifest = broadcast_if_small(self.files, file_count)
        if isinstance(self.source, str):
            csv_text = CsvText.in_folder(
                self.files.sparkSession, self.source, self._may_be_listed()
            )
            csv_text = replace(
                csv_text, headers=csv_text.headers.join(manifest, "file", "left_semi")
            )
        else:
            csv_text = CsvText.in_rows(
                self.source.join(manifest, "file_id", "left_semi"),
                "file_id",
                "csv_text",
            )
        parsed = parse_csv(
            csv_text, CsvLayout(StructType.fromDDL(LISTING_SCHEMA), by_position=True)
        )
        return Records(
            checkpoint(parsed.records.join(manifest, "file").drop("file", "file_size"))
        )

    def _may_be_listed(self) -> Column:
        """Build a path filter that matches all listed files, with few false positives in a much larger directory."""
        bucket_sql = f"pmod(xxhash64(file), {PATH_CLASSES})"
        lower, upper, buckets = self.files.agg(
            F.min("file"), F.max("file"), collect_set(expr(bucket_sql))
        ).first()
        return col("file").between(lower, upper) & expr(
            f"{bucket_sql} IN ({', '.join(map(str, [-1, *buckets]))})"
        )


def with_record_numbers(accepted: DataFrame) -> DataFrame:
    """Replace ``position`` with ``record_no``, a 1-based row number over each file's accepted records."""
    records = accepted.withColumn("piece", col("position.piece"))
    numbered = running_totals_in_blocks(
        records, "piece", ["position"], {"record_no": lit(1)}, ["file_id"]
    )
    return numbered.select(
        "file_id", "record_no", *accepted.drop("file_id", "position").columns
    )
