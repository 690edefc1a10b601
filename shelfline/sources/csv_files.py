"""Read CSV files into typed DataFrames, and write DataFrames as CSV.

The dialect matches spreadsheets and pandas: doubled quotes, quoted line breaks and significant whitespace. Spark's
typed reader maps columns by position, accepts records with missing fields and supports only one null marker. Fields
are therefore parsed as strings, then mapped to columns using each file's header, validated and cast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    assert_true,
    bool_and,
    coalesce,
    col,
    concat,
    format_string,
    from_csv,
    get,
    lit,
    min_by,
    regexp_count,
    replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfline.functions.columns import prevent_inlining, let, named
from shelfline.functions.numbers import null_to_zero
from shelfline.operators.joins import broadcast_if_small
from shelfline.sources.csv_splitting import CsvText
from shelfline.workspace import checkpoint

# Field values that are read as null, in addition to the empty string.
MISSING_MARKERS = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
UNUSABLE_HEADER = "unusable_header"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# `from_csv` ends a record at U+FFFF, so it is escaped while parsing. Escaping also frees up an end-of-record sentinel.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))
_END_SENTINEL = "\ufffe2"


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of CSV files and the rules for mapping their fields to it.

    Columns are matched by name if the header, normalized with ``column_name``, contains each schema column exactly
    once. Extra columns are ignored. Otherwise the file is rejected, unless ``by_position`` is set and no schema column
    appears at the wrong position in the header. In that case records must have exactly the schema's columns, in order.
    """

    schema: StructType
    by_position: bool = False
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    column_name: Callable[[Column], Column] = lambda header_field: header_field


@dataclass(frozen=True)
class ParsedCsv:
    """All data records, valid or rejected, and the files that failed header validation.

    ``records`` contains ``file``, ``position``, a struct of typed ``values``, and a ``reject_reason`` that is null
    for valid records. Rejected records keep their original text in ``raw_record``. ``refused_files`` lists each
    failed file's ``missing_columns`` and ``repeated_columns``. All records in those files are rejected.
    """

    records: DataFrame
    refused_files: DataFrame


def parse_csv(csv_text: CsvText, layout: CsvLayout) -> ParsedCsv:
    """Validate headers eagerly and return a lazy plan that parses each record once, without shuffling records."""
    headers = checkpoint(
        _with_column_positions(_with_header_fields(csv_text.headers), layout)
    )
    count, max_fields = headers.agg(F.count("*"), null_to_zero(F.max("width"))).first()
    mappings = broadcast_if_small(
        headers.select("file", col("position").alias("header"), "places", "width"),
        count,
    )
    data_records = csv_text.records.join(mappings, "file").filter(
        col("position") != col("header")
    )
    rejected_files = headers.filter(col("places").isNull()).select(
        "file", "missing_columns", "repeated_columns"
    )
    return ParsedCsv(
        _parse_and_validate_records(data_records, layout, max_fields), rejected_files
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read CSV files strictly: a malformed record, or a record from a file with a missing column, fails the query.

    If ``schema`` is omitted, it is inferred in an extra pass over the files. ``position`` names an extra column
    that sorts rows by file and then by order within the file, for operators that depend on input order.
    """
    csv_text = CsvText.in_folder(spark, path)
    if schema is None:
        schema = _infer_schema(csv_text)
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = [named(name, "values") for name in schema.names]
    if position:
        columns.append(struct("file", "position").alias(position))
    error_message = format_string("%s in %s: %s", "reject_reason", "file", "raw_record")
    is_valid = assert_true(col("reject_reason").isNull(), error_message).isNull()
    return (
        parse_csv(csv_text, CsvLayout(schema)).records.filter(is_valid).select(columns)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header.

    Rows round-trip unchanged, except that empty strings and missing-value markers are read back as null.
    """
    df.write.options(**CSV_DIALECT_OPTIONS).csv(
        path, header=True, lineSep="\n", quoteAll=True
    )


def _parse_fields(text: Column, max_fields: int) -> Column:
    """Parse a record into an array, with empty fields as null. Return null if it has more than ``max_fields``."""
    for character, escaped in _ESCAPES:
        text = replace(text, lit(character), lit(escaped))
    names = [f"field_{index}" for index in range(max_fields + 1)]
    schema = ", ".join(f"{name} string" for name in names)

    def unescape(field: Column) -> Column:
        for character, escaped in reversed(_ESCAPES):
            field = replace(field, lit(escaped), lit(character))
        return field

    def truncate_at_sentinel(fields: Column) -> Column:
        field_count = (array_position(fields, _END_SENTINEL) - 1).cast("int")
        return when(
            field_count >= 0, transform(F.slice(fields, 1, field_count), unescape)
        )

    parsed = from_csv(
        concat(text, lit(f",{_END_SENTINEL}")), schema, CSV_DIALECT_OPTIONS
    )
    return let(
        parsed,
        lambda record: let(
            array(*(record[name] for name in names)), truncate_at_sentinel
        ),
    )


def _with_header_fields(headers: DataFrame) -> DataFrame:
    """Add the parsed header fields as ``headings``. Empty fields get Spark's default name, ``_c<index>``."""
    max_fields = headers.agg(
        null_to_zero(F.max(regexp_count("text", lit(",")))) + 1
    ).first()[0]
    fields = _parse_fields(col("text"), max_fields)
    header_names = transform(
        fields, lambda field, index: coalesce(field, format_string("_c%d", index))
    )
    return headers.withColumn(
        "headings", prevent_inlining(coalesce(header_names, array()))
    )


def _with_column_positions(headers: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add each file's expected field count (``width``) and column indices (``places``), null for rejected files."""
    names = lit(layout.schema.names)
    actual = col("found")
    mapped_headers = headers.withColumn(
        "found", transform("headings", layout.column_name)
    ).withColumns(
        {
            "missing_columns": array_except(names, actual),
            "repeated_columns": F.filter(
                names, lambda name: size(actual) - size(array_remove(actual, name)) > 1
            ),
            "named": transform(
                names, lambda name: array_position(actual, name).cast("int") - 1
            ),
        }
    )
    names_match = size("missing_columns") + size("repeated_columns") == 0
    misaligned = F.filter(
        "named", lambda index, expected_index: ~index.isin(lit(-1), expected_index)
    )
    is_positional = lit(layout.by_position) & (size(misaligned) == 0)
    return mapped_headers.withColumns(
        {
            "width": when(names_match, size(actual)).when(
                is_positional, len(layout.schema)
            ),
            "places": when(names_match, col("named")).when(
                is_positional, lit(list(range(len(layout.schema))))
            ),
        }
    )


def _parse_and_validate_records(
    records: DataFrame, layout: CsvLayout, max_fields: int
) -> DataFrame:
    def align_to_schema(fields: Column) -> Column:
        def get_field_or_null(field_index: Column) -> Column:
            return when(
                ~fields[field_index].isin("", *layout.missing_markers),
                fields[field_index],
            )

        return when(
            size(fields) == col("width"), transform("places", get_field_or_null)
        )

    reason = when(col("places").isNull(), UNUSABLE_HEADER).when(
        col("present").isNull(), "wrong_field_count"
    )
    values = []
    for index, field in enumerate(layout.schema):
        text = get("present", index)
        values.append(_parse_value(text, field.dataType).alias(field.name))
        if field.dataType != StringType():
            reason = reason.when(
                _is_unparseable(text, field.dataType), f"unreadable_{field.name}"
            )
    return (
        records.withColumn(
            "present",
            prevent_inlining(
                let(_parse_fields(col("text"), max_fields), align_to_schema)
            ),
        )
        .select(
            "file",
            "position",
            struct(*values).alias("values"),
            reason.alias("reject_reason"),
            "text",
        )
        .withColumn("raw_record", when(col("reject_reason").isNotNull(), col("text")))
        .drop("text")
    )


def _infer_schema(csv_text: CsvText) -> StructType:
    """Take column names from the first file's header and infer bigint, double or string from all non-null values."""

    def infer_type(name: str) -> Column:
        numeric_types = (LongType(), DoubleType())
        is_long, is_double = (
            bool_and(~_is_unparseable(named(name, "values"), dtype))
            for dtype in numeric_types
        )
        return when(is_long, "bigint").when(is_double, "double").otherwise("string")

    names = (
        _with_header_fields(csv_text.headers).agg(min_by("headings", "file")).first()[0]
    )
    if not names:
        raise ValueError("There is no header to take the columns from")
    string_schema = StructType([StructField(name, StringType()) for name in names])
    dtypes = (
        parse_csv(csv_text, CsvLayout(string_schema))
        .records.agg(*map(infer_type, names))
        .first()
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(dtype))
            for name, dtype in zip(names, dtypes)
        ]
    )


def _parse_value(text: Column, data_type: DataType) -> Column:
    """Cast a field, or return null if invalid. A plain cast would accept ``12d``, ``Infinity`` and padded values."""
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)
    return value


def _is_unparseable(text: Column, data_type: DataType) -> Column:
    return text.isNotNull() & _parse_value(text, data_type).isNull()
