"""Tests for removing boilerplate lines by distinct site count. All sites and notices are synthetic."""

import re

import duckdb
import pytest
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from shelfline.llm import queries
from shelfline.llm.line_dedup import (
    line_hash,
    remove_boilerplate,
    find_boilerplate_lines,
)
from shelfline.operators import joins
from shelfline.sources.tables import table_path
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_KEYS])
def test_removes_only_lines_meeting_distinct_site_threshold(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    # (doc_id, site, text, expected text, expected number of lines removed)
    cases = [
        (1, "a", "Cookies\nfirst\n\nCookies\nmenu", "first\n\nmenu", 2),
        (1, "a", "menu\nCookies", "menu", 1),
        (2, "b", "second\r\n  Cookies\r\n\nmenu\n", "second\r\n\nmenu\n", 1),
        (3, "", "Cookies", "", 1),
        (3, "", "Cookies", "", 1),
        (None, None, "menu\nCookies\ncookies", "menu\ncookies", 1),
        (4, "c", "\n \n", "\n \n", 0),
        (5, "d", None, None, 0),
        *((6 + i, "a", "menu", "menu", 0) for i in range(50)),
    ]
    docs = spark.createDataFrame(
        [case[:3] for case in cases], "doc_id bigint, source string, text string"
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert_same_rows(cleaned_df, [(*case[:2], *case[3:]) for case in cases])
    assert not re.search("Python|Arrow", get_executed_plan(cleaned_df))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_keys", [0, joins.BROADCAST_KEYS])
def test_spare_copies_exempts_only_full_duplicates_meeting_site_threshold(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast_keys)
    duplicates = [
        (1, "a", "one\ntwo"),
        (2, "b", "one\ntwo"),
        (3, "c", " one\r\n\ntwo\n"),
        (None, None, "one\ntwo"),
    ]
    # (doc_id, site, text, expected text, expected number of lines removed)
    cases = [
        *((*row, row[2], 0) for row in duplicates),
        (1, "a", "one\ntwo\n!", "!", 2),
        (4, "d", "two\none", "", 2),
        *((5, site, "one\nrest", "rest", 1) for site in ["a", "a", "a", "b", None]),
        *((6, site, None, None, 0) for site in "abc"),
    ]
    docs = spark.createDataFrame(
        [case[:3] for case in cases], "doc_id bigint, source string, text string"
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3, spare_copies=True)
    assert_same_rows(cleaned_df, [(*case[:2], *case[3:]) for case in cases])
    assert not re.search("Python|Arrow", get_executed_plan(cleaned_df))


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [1, 100, *range(990, 1010), 3000]
    lines = spark.createDataFrame(zip(site_counts), "sites int").withColumn(
        "text", format_string("on %d sites", "sites")
    )
    docs = lines.select("text", explode(sequence(lit(1), "sites")).alias("doc_id"))
    boilerplate_df = find_boilerplate_lines(
        docs, site="doc_id", min_sites=1000, precision=8
    )
    rows = boilerplate_df.join(
        lines.withColumn("line_hash", line_hash(col("text"))), "line_hash"
    ).collect()
    assert sorted(row.sites for row in rows) == [
        n_sites for n_sites in site_counts if n_sites >= 1000
    ]
    assert all(
        row.n_sites == row.sites if row.is_exact else row.sites == 3000 for row in rows
    )
    assert not all(row.is_exact for row in rows)


def test_single_site_edge_cases_pass_through_with_all_columns(odd_docs, no_docs):
    assert_same_rows(
        remove_boilerplate(odd_docs, site="a.b", min_sites=2),
        [(*row, 0) for row in odd_docs.collect()],
    )
    assert remove_boilerplate(no_docs, site="row").collect() == []


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sample, "documents")).create_view("documents")
        expected = conn.sql(queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert sum(row[-1] for row in expected) > 100
    assert_same_rows(queries.documents_without_boilerplate(spark, sample), expected)
