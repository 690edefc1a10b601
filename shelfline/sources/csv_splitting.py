"""Detect CSV record boundaries so that files of any size can be split across tasks.

Spark reads a multiline CSV file in a single task, and cannot distinguish a CR that ends a record from one that ends
its last field. This module reads files as lines instead, so a task can start on any line. A line ends a record if an
even number of quotes precede its end. This requires well-formed quoting: a field that contains a quote must be quoted,
with the quote doubled. Records end in LF or CRLF, and blank lines are skipped. Field parsing is left to Spark.

A task that starts mid-file does not know the preceding quote count. It infers from its first quotes whether it is
inside a quoted field, so that lines can be joined during the scan. The actual counts then identify which splits, if
any, must be reprocessed.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    explode,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from shelfline.functions.columns import as_column
from shelfline.functions.numbers import null_to_zero
from shelfline.workspace import checkpoint

# Pickle this module by value so that executors can run `_join_lines` without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Any character adjacent to a quote, other than a separator or another quote, must be inside a quoted field.
_QUOTED_TEXT_PATTERN = re.compile(rb'[^",\r](?=")|(?<=")[^",\r]')


@dataclass(frozen=True)
class CsvText:
    """All unparsed ``records`` in a set of files, with each file's first record also available in ``headers``.

    Both contain the ``file``, the record's ``text`` without its line terminator, and a ``position`` that sorts
    records within a file: the input split read by one task (``piece``) and the ``row`` within that split.
    """

    records: DataFrame
    headers: DataFrame

    @classmethod
    def in_folder(
        cls, spark: SparkSession, path: str, file_filter: Column | bool = True
    ) -> "CsvText":
        """Read the files under ``path``, keyed by file path. Files whose ``file`` fails the filter are not opened."""
        lines = (
            spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
            .selectExpr(
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS piece",
                "value AS line",
            )
            .filter(lit(file_filter))
        )
        return cls._of_lines(
            lines.withColumn("in_quotes", when(col("piece") == 0, False)), is_cut=True
        )

    @classmethod
    def in_rows(
        cls, files: DataFrame, file_key: Column | str, content_column: str
    ) -> "CsvText":
        """Read files stored one per row as text in ``content_column``, identified by ``file_key``."""
        lines = files.select(
            as_column(file_key).alias("file"),
            lit(0).cast("bigint").alias("piece"),
            explode(split(regexp_replace(content_column, "\\A\ufeff", ""), "\n")).alias(
                "line"
            ),
            lit(False).alias("in_quotes"),
        )
        return cls._of_lines(lines)

    @classmethod
    def _of_lines(cls, lines: DataFrame, is_cut: bool = False) -> "CsvText":
        """Assemble records, shuffling only each split's first record (a possible header) and those spanning splits."""
        fragments = _build_record_fragments(lines)
        fragments, boundary = (
            _resolve_quote_state(fragments)
            if is_cut
            else (fragments, _edges(fragments))
        )
        is_complete = col("opens") & col("closes")
        is_blank = col("opens") & (col("text") == "")
        fragments = fragments.filter(~is_blank)
        boundary = boundary.filter(~is_blank)

        indexed = boundary.withColumn(
            "record",
            count_if("opens").over(Window.partitionBy("file").orderBy("position")),
        )
        text = array_join(
            sort_array(collect_list(struct("position", "text")))["text"], "\n"
        )
        merged = checkpoint(
            indexed.groupBy("file", "record").agg(
                F.min("position").alias("position"),
                text.alias("text"),
                bool_and(is_complete).alias("was_whole"),
            )
        )
        columns = ["file", "position", "text"]
        records = (
            fragments.filter(is_complete)
            .select(columns)
            .union(merged.filter(~col("was_whole")).select(columns))
        )
        return cls(records, merged.filter(col("record") == 1).select(columns))


def _build_record_fragments(lines: DataFrame) -> DataFrame:
    schema = f"""
        file {lines.schema["file"].dataType.simpleString()}, piece bigint, in_quotes boolean, row bigint, text string,
        had_cr boolean, opens boolean, closes boolean"""
    return lines.mapInArrow(_join_lines, schema).withColumn(
        "position", struct("piece", "row")
    )


def _edges(fragments: DataFrame) -> DataFrame:
    """Return the boundary fragments: those up to and including each split's first record, and all partial records."""
    return fragments.filter(~col("opens") | ~col("closes") | (col("row") == 0))


def _resolve_quote_state(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reprocess splits whose inferred quote state was wrong, and return all fragments and the boundary fragments."""
    # Checkpoint to pin the splits: Spark recomputes them on each scan, and they change with the number of executors.
    fragments = checkpoint(fragments)
    boundary = checkpoint(_edges(fragments))
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quote_toggles = null_to_zero(
        F.sum(count_if(col("opens") != col("closes"))).over(preceding_splits)
    )
    splits = boundary.groupBy("file", "piece", "in_quotes").agg(
        (quote_toggles % 2 == 1).alias("counted")
    )
    mismatched = splits.filter(col("in_quotes") != col("counted")).select(
        "file", "piece"
    )
    if mismatched.isEmpty():
        return fragments, boundary

    # Safe to broadcast: only tasks that start mid-file infer their quote state, so there is at most one row per task.
    mismatched = broadcast(checkpoint(mismatched))
    lines = _split_fragments_into_lines(
        fragments.join(mismatched, ["file", "piece"], "left_semi")
    )
    rebuilt = checkpoint(
        _build_record_fragments(lines.withColumn("in_quotes", ~col("in_quotes")))
    )
    fragments, boundary = (
        df.join(mismatched, ["file", "piece"], "left_anti")
        for df in (fragments, boundary)
    )
    return fragments.union(rebuilt), boundary.union(_edges(rebuilt))


def _split_fragments_into_lines(fragments: DataFrame) -> DataFrame:
    """Split fragments back into lines, decoding as Latin-1 to preserve bytes that are not valid UTF-8."""
    text = concat("text", when(col("had_cr"), "\r").otherwise(""))
    line = explode(split(decode(text.cast("binary"), "ISO-8859-1"), "\n"))
    lines = fragments.select("file", "piece", "in_quotes", line.alias("line"))
    return lines.withColumn("line", encode("line", "ISO-8859-1").cast("string"))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each split's lines into fragments, flagging whether each one starts and ends a record.

    A fragment ends at the end of its record, split or batch. Blank lines yield fragments that do not advance ``row``.
    ``in_quotes`` indicates whether a split starts inside a quoted field. If null, it is inferred from the first lines.
    """
    last_split = None
    last_in_quotes = False
    quote_offset = 0
    row_offset = 0
    for batch in batches:
        files, splits, lines = batch["file"], batch["piece"], batch["line"]
        is_split_start = np.append(
            True, pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in (files, splits)))
        )
        split_ids = np.cumsum(is_split_start) - 1
        split_starts = np.flatnonzero(is_split_start)
        quote_states = batch["in_quotes"].take(split_starts).to_pylist()
        if (files[0], splits[0]) == last_split:
            quote_states[0] = last_in_quotes
        else:
            quote_offset = row_offset = 0
        for split_id, (start, end) in enumerate(pairwise([*split_starts, len(lines)])):
            if quote_states[split_id] is None:
                quote_states[split_id] = _infer_starts_in_quotes(lines[start:end])
        in_quotes = np.array(quote_states)[split_ids]

        quote_counts = pc.count_substring(lines, '"').to_numpy()
        preceding_quotes = _compute_exclusive_prefix_sums(
            quote_counts, split_ids, quote_offset
        )
        starts_record = (preceding_quotes + in_quotes) % 2 == 0
        ends_record = starts_record == (quote_counts % 2 == 0)
        without_cr = pc.binary_slice(lines.cast(pa.binary()), 0, -1).view(pa.string())
        had_cr = pc.and_(ends_record, pc.ends_with(lines, "\r"))
        lines = pc.if_else(had_cr, without_cr, lines)

        is_fragment_start = starts_record | is_split_start
        increments_row = is_fragment_start & ~(
            starts_record & (pc.binary_length(lines).to_numpy() == 0)
        )
        row_numbers = _compute_exclusive_prefix_sums(
            increments_row, split_ids, row_offset
        )
        fragment_offsets = np.flatnonzero(np.append(is_fragment_start, True))
        first_indices = fragment_offsets[:-1]
        last_indices = fragment_offsets[1:] - 1
        fragments = {
            "file": files.take(first_indices),
            "piece": splits.take(first_indices),
            "in_quotes": in_quotes[first_indices],
            "row": row_numbers[first_indices],
            "text": pc.binary_join(
                pa.ListArray.from_arrays(fragment_offsets, lines), "\n"
            ),
            "had_cr": had_cr.take(last_indices),
            "opens": starts_record[first_indices],
            "closes": ends_record[last_indices],
        }
        yield pa.record_batch(fragments)
        last_split = (files[-1], splits[-1])
        last_in_quotes = quote_states[-1]
        quote_offset = preceding_quotes[-1] + quote_counts[-1]
        row_offset = row_numbers[-1] + increments_row[-1]


def _infer_starts_in_quotes(lines: pa.Array) -> bool:
    """Return whether an even number of quotes precede the first unambiguously quoted text, or False if none exists."""
    quote_count = 0
    for value in lines.cast(pa.binary()):
        line = value.as_py()
        if b'"' in line and (match := _QUOTED_TEXT_PATTERN.search(line)):
            return (quote_count + line.count(b'"', 0, match.start())) % 2 == 0
        quote_count += line.count(b'"')
    return False


def _compute_exclusive_prefix_sums(
    values: np.ndarray, split_ids: np.ndarray, offset: int
) -> np.ndarray:
    """Compute exclusive prefix sums within each split, starting the first split at ``offset``."""
    prefix_sums = np.cumsum(values) - values
    return (
        prefix_sums
        - prefix_sums[np.searchsorted(split_ids, split_ids)]
        + offset * (split_ids == 0)
    )
