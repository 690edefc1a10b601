"""Tests for sequence packing: the segment tree matches a linear scan, and every token is placed exactly once."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import packing, queries
from shelfline.llm.packing import (
    ID_TYPE,
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    place_pieces,
)
from shelfline.session import temporary_settings
from shelfline.workspace import checkpoint
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_token_counts import get_reference_encoder
from tests.support import assert_same_rows, get_data_dir, records


def expected_pieces(rows, tokenizer, window: int) -> list[tuple]:
    encode = get_reference_encoder(tokenizer)
    pieces = []
    for doc_id, text in rows:
        ids = np.array([*encode(text or ""), 2], ID_TYPE)
        chunks = {
            start: ids[start : start + window] for start in range(0, len(ids), window)
        }
        pieces += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks.items()
        ]
    return pieces


def sequence_lengths(placements: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(placements, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_places_each_piece_in_best_fit_window(case):
    window, lengths = case
    packer = BestFitPacker(window)
    remaining_capacity = defaultdict(lambda: window)
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        sequence_id, offset = packer.place(length)
        assert remaining_capacity[sequence_id] == best_fit == window - offset
        remaining_capacity[sequence_id] -= length


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_tokens_are_placed_once_regardless_of_partitioning(
    odd_docs, no_docs, tokenizer
):
    pieces = checkpoint(split_into_pieces(odd_docs, tokenizer, 100, 2))
    placements, repartitioned = (
        place_pieces(df, 100, shards=3).collect()
        for df in (pieces, pieces.repartition(5))
    )
    assert_same_rows(
        [row[:5] for row in placements], expected_pieces(EDGE_CASE_ROWS, tokenizer, 100)
    )
    assert_same_rows(placements, repartitioned)
    assert max(sequence_lengths(placements)) == 100
    assert pack_documents(no_docs, tokenizer, 100, 2).collect() == []


def test_shard_count_scales_with_bytes_and_each_shard_has_its_own_partition(
    spark, tokenizer
):
    docs = documents(spark, enumerate(["a " * 1000] * 4))
    assert packing.shard_count(docs, shard_documents=2) == 2
    shards = packing.shard_count(docs, shard_documents=2, shard_bytes=1000)
    placed_df = place_pieces(split_into_pieces(docs, tokenizer, 10, 2), 10, shards)
    shard_partitions = set(
        placed_df.selectExpr(
            "shiftright(sequence_id, 32)", "spark_partition_id()"
        ).collect()
    )
    assert shard_partitions == {(shard, shard) for shard in range(8)}


def test_placement_does_not_send_token_ids_to_python_workers(spark):
    columns = [
        "id AS doc_id",
        "0L AS start",
        "4096L AS length",
        "CAST(repeat('abcd', 4096) AS binary) AS ids",
    ]
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        placed_df = place_pieces(
            checkpoint(spark.range(500).selectExpr(*columns)), 4096, shards=2
        )
        assert [row.ids for row in placed_df.collect()] == [b"abcd" * 4096] * 500
    plan_node = placed_df._jdf.queryExecution().executedPlan()
    while not plan_node.metrics().contains("pythonDataSent"):
        plan_node = plan_node.children().head()
    assert 0 < plan_node.metrics().apply("pythonDataSent").value() < 500 * 100


def test_downstream_filter_does_not_change_placement(spark):
    pieces = spark.range(200).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 37 AS length", "'mine' AS place"
    )
    placed_df = place_pieces(pieces, 50, shards=2)
    assert placed_df.columns == [*pieces.columns, "sequence_id", "offset"]
    assert_same_rows(
        placed_df.filter("length < 10"),
        [row for row in placed_df.collect() if row.length < 10],
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, tokenizer):
    (token_id,) = get_reference_encoder(tokenizer)("a")
    docs = documents(spark, enumerate(["a " * 11, "a " * 8, "a " * 7, "a"]))
    sequences = sorted(
        assemble_sequences(
            pack_documents(docs, tokenizer, 12, 2), 12, pad_id=9
        ).collect()
    )
    assert [
        (row.doc_ids, row.offsets, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in sequences
    ] == [
        ([0], [0], [token_id] * 11 + [2]),
        ([1, 3], [0, 9], [token_id] * 8 + [2, token_id, 2, 9]),
        ([2], [0], [token_id] * 7 + [2]),
    ]


def test_query_uses_at_most_one_sequence_above_lower_bound(spark, tokenizer):
    data_dir = get_data_dir("sf0.001")
    pieces = expected_pieces(
        [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")],
        tokenizer,
        4096,
    )
    placements = queries.packing_layout(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in placements],
        [(*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in pieces],
    )
    lengths = sequence_lengths(placements)
    assert max(lengths) <= 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
