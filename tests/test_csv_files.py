"""Test CSV reading and writing. All file contents are synthetic, and many are deliberate edge cases."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from shelfline.session import temporary_settings
from shelfline.sources.csv_files import (
    MISSING_MARKERS,
    CsvLayout,
    parse_csv,
    read_csv,
    write_csv,
)
from shelfline.sources.csv_splitting import CsvText
from tests.support import assert_same_rows, get_executed_plan

SPECIAL_FRAGMENTS = [
    *"a ,\n\r\\#'\t₹🌿\u2028\uffff\0",
    '"',
    '""',
    "\r\n",
    "\rx",
    "\ufffe1",
    "\ufffe2",
]


def generate_edge_case_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        tuple(
            "".join(rng.choices(SPECIAL_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5])))
            or None
            for _ in range(3)
        )
        for _ in range(count)
    ]


@pytest.mark.usefixtures("whole_or_split_files")
def test_reads_special_characters_and_mixed_line_endings_in_file_order(spark, tmp_path):
    rng, expected = random.Random(8), []

    def format_field(value: str | None) -> str:
        value = value or ""
        is_quoted = set(value) & set('",\r\n') or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if is_quoted else value

    for file_index in range(10):
        rows = generate_edge_case_rows(file_index, 200)
        lines = (
            rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            + ",".join(map(format_field, row))
            for row in rows
        )
        (tmp_path / f"{file_index}.csv").write_bytes(
            ("a,b,c" + "".join(lines) + "\r\n" * (file_index % 2)).encode()
        )
        expected += rows
    result_df = read_csv(
        spark, str(tmp_path), "a string, b string, c string", position="at"
    )
    assert result_df.orderBy("at").drop("at").collect() == expected

    contents_df = spark.createDataFrame(
        [(file.name, file.read_bytes().decode()) for file in tmp_path.iterdir()]
    )
    parsed = parse_csv(
        CsvText.in_rows(contents_df, "_1", "_2"), CsvLayout(result_df.drop("at").schema)
    )
    assert (
        parsed.records.orderBy("file", "position").select("values.*").collect()
        == expected
    )


@pytest.mark.usefixtures("whole_or_split_files")
def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [
        (None, None),
        (2**63 - 1, 1e-7),
        (-(2**63), 1.23456789e21),
        (0, 0.1 + 0.2),
    ]
    rows = [
        (*numbers[index % 4], *texts)
        for index, texts in enumerate(generate_edge_case_rows(9, 1000))
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 5], "n bigint, x double, a string, b string, `c, d` string"
    )
    write_csv(df, str(tmp_path / "export"))
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), df.schema), df)


def test_missing_markers_parse_as_null_only_on_exact_match_regardless_of_quoting(
    spark, tmp_path
):
    lines = [f'{marker},"{marker}"' for marker in (*MISSING_MARKERS, "")]
    (tmp_path / "1.csv").write_text("\n".join(["n,t", *lines, "1, NA", "2,none"]))
    expected = [(None, None)] * len(lines) + [(1, " NA"), (2, "none")]
    assert_same_rows(read_csv(spark, str(tmp_path), "n bigint, t string"), expected)


def test_malformed_records_are_retained_with_reject_reason(spark, tmp_path):
    expected_reasons = {
        "1,2.5,ok": None,
        "1,2.5,": None,
        "1,2.5": "wrong_field_count",
        "1,2.5,ok,": "wrong_field_count",
        " ": "wrong_field_count",
        "9223372036854775808,1,big": "unreadable_n",
        "1.0,1,fraction": "unreadable_n",
        " 1,1,space": "unreadable_n",
        "1,12d,suffix": "unreadable_x",
        "1,Infinity,word": "unreadable_x",
        "1,1e999,huge": "unreadable_x",
    }
    (tmp_path / "1.csv").write_text("\n".join(["n,x,t", *expected_reasons]))
    schema = StructType.fromDDL("n bigint, x double, t string")
    rows = (
        parse_csv(CsvText.in_folder(spark, str(tmp_path)), CsvLayout(schema))
        .records.orderBy("position")
        .collect()
    )
    assert [row.reject_reason for row in rows] == list(expected_reasons.values())
    rejected_records = [row.raw_record for row in rows if row.reject_reason]
    assert rejected_records == [
        line for line, reason in expected_reasons.items() if reason
    ]
    with pytest.raises(SparkRuntimeException, match="wrong_field_count"):
        read_csv(spark, str(tmp_path), "n bigint, x double, t string").count()


def test_infers_schema_from_non_null_values(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b"Row ID,price,name,last.one\r\n1,N/A,7,\r\n\r\nNA,2.5,x,3\r\n"
    )
    result_df = read_csv(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("Row ID", "bigint"),
        ("price", "double"),
        ("name", "string"),
        ("last.one", "bigint"),
    ]
    assert result_df.collect() == [(1, None, "7", None), (None, 2.5, "x", 3)]


@pytest.mark.usefixtures("whole_or_split_files")
def test_reads_header_after_blank_lines_and_multiline_field_across_splits(
    spark, tmp_path
):
    long_field = "line\r\n\n" * 1500
    content = (
        "\ufeff" + "\r\n" * 2000 + f'b,"odd\nheading",a\n"{long_field}",,1\n\nlast,,2'
    )
    (tmp_path / "1.csv").write_bytes(content.encode())
    assert_same_rows(
        read_csv(spark, str(tmp_path), "a bigint, b string"),
        [(1, long_field), (2, "last")],
    )


@pytest.mark.usefixtures("whole_or_split_files")
def test_well_formed_multiline_records_are_reassembled_once(spark, tmp_path):
    rows = [(number, 'a long first line\nand a "second"') for number in range(500)]
    write_csv(
        spark.createDataFrame(rows, "n bigint, t string").coalesce(1),
        str(tmp_path / "export"),
    )
    result_df = read_csv(spark, str(tmp_path / "export"), "n bigint, t string")
    plan = get_executed_plan(result_df)
    assert "MapInArrow" not in plan and "LeftAnti" not in plan
    assert_same_rows(result_df, rows)


@pytest.mark.parametrize("batch_lines", ["3", "10000"])
def test_quote_parity_determines_record_boundaries_in_ambiguous_splits(
    spark, tmp_path, batch_lines
):
    records_by_file = {
        "long.csv": [
            b"a,b",
            b'1,"' + b"caf\xe9\r\n\n" * 100 + b"\r\n" * 300 + b'"',
            b",",
            b"2,x",
            b"2,x",
        ],
        "stray.csv": [
            b"a,b",
            b'1,5" disk\r\n' + b'2,"quoted"\r\n\r\n' * 100 + b'3,8" disk',
            b'4,"x"',
        ],
        "unquoted.csv": [b"a,b", *[b'1,a 5" by 8" card'] * 100],
        "empty.csv": [],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"\r\n\n".join(records))
    conf = {
        "spark.sql.files.maxPartitionBytes": "250",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with temporary_settings(spark, conf):
        csv_text = CsvText.in_folder(spark, str(tmp_path))
        rows = (
            csv_text.records.orderBy("file", "position")
            .selectExpr("CAST(text AS binary)")
            .collect()
        )
    assert [row.text for row in rows] == [
        record for records in records_by_file.values() for record in records
    ]
    assert [row.text for row in csv_text.headers.collect()] == ["a,b"] * 3


@pytest.mark.parametrize("by_position", [False, True])
def test_resolves_columns_and_rejects_files_with_invalid_headers(spark, by_position):
    files = {
        "swapped": "b,extra,a\n2,x,1",
        "renamed": "A,second\n1,2",
        "lacking": "b\n2",
        "repeating": "b,a,b\n2,1,2",
    }
    csv_text = CsvText.in_rows(spark.createDataFrame(files.items()), "_1", "_2")
    parsed = parse_csv(
        csv_text, CsvLayout(StructType.fromDDL("a bigint, b bigint"), by_position)
    )
    rejected = {"lacking": (["a"], []), "repeating": ([], ["b"])}
    if not by_position:
        rejected["renamed"] = (["a", "b"], [])
    assert {row.file: row[1:] for row in parsed.refused_files.collect()} == rejected
    expected = [
        (
            (file, None, None, "unusable_header")
            if file in rejected
            else (file, 1, 2, None)
        )
        for file in files
    ]
    assert_same_rows(
        parsed.records.select("file", "values.*", "reject_reason"), expected
    )
