"""Pack documents into training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than the context
window are split, into full windows plus a remainder. Pieces are then assigned, longest first, to the open sequence
with the smallest sufficient capacity. Pieces are hash-partitioned into shards that are packed in parallel. Every
shard has the same length distribution, so sharding wastes only about one window per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from shelfline.functions.columns import named, unique_column_name
from shelfline.llm.batches import sizes_to_offsets, concat_ranges, spans, value_sizes
from shelfline.llm.corpus import or_empty
from shelfline.llm.tokenizing import SLICE_BYTES, Tokenizer

SHARD_DOCUMENTS = 20_000
SHARD_BYTES = 64 * 2**20
# Token ids are stored as little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, window: int, eos_id: int
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and assign the pieces to sequences with :func:`place_pieces`."""
    return place_pieces(
        split_into_pieces(docs, tokenizer, window, eos_id), window, shard_count(docs)
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the result into pieces of at most ``window`` tokens.

    Each piece has a ``doc_id``, its ``start`` in the document, its ``length``, the document's ``doc_tokens`` and its
    ``ids`` serialized as ``ID_TYPE``. Null or empty text yields one piece containing only the EOS token. Rows with
    null or duplicate ids are all encoded, other columns are ignored, and empty input yields no pieces.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or tokenizer.encoder()
            for span in spans(value_sizes(batch["text"]), SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][span], encode(batch["text"][span]), window, eos_id
                )

    return docs.select(
        col("doc_id").cast("bigint"), or_empty().alias("text")
    ).mapInArrow(split_partition, _PIECE_SCHEMA)


def shard_count(
    docs: DataFrame,
    shard_documents: int = SHARD_DOCUMENTS,
    shard_bytes: int = SHARD_BYTES,
) -> int:
    """Return the shard count that caps each at about ``shard_documents`` documents and ``shard_bytes`` of text.

    The document limit bounds a shard's open sequences. The byte limit bounds the data each task sorts, regardless of
    document length.
    """
    num_docs, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return max(
        1,
        math.ceil(num_docs / shard_documents),
        math.ceil((total_bytes or 0) / shard_bytes),
    )


def place_pieces(pieces: DataFrame, window: int, shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Only ``doc_id``, ``start`` and ``length`` are required; other columns pass through. Ties on length are broken by
    the other columns, so the result does not depend on partitioning or task retries. A sequence id is the shard id
    times ``2 ** 32`` plus the sequence's index in that shard. Each shard runs in its own task.

    Python needs only the lengths. Token ids stay in Spark-managed memory, which can spill to disk.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shard_col = unique_column_name(pieces, "shard")
    placement_col = unique_column_name(pieces, "place")
    tiebreakers = [
        named(field.name)
        for field in pieces.schema
        if isinstance(field.dataType, AtomicType)
    ]

    def pack_partition(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard = packer = None
        for shard_ids, lengths in batches:
            placements = np.empty((2, len(lengths)), np.int64)
            for i, (shard_id, length) in enumerate(
                zip(shard_ids.to_pylist(), lengths.to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(window, first_id=shard_id << 32)
                placements[:, i] = packer.place(length)
            yield pa.StructArray.from_arrays(
                list(placements), ["sequence_id", "offset"]
            )

    # Each placement depends on earlier rows. Marking the UDF nondeterministic prevents filter pushdown past it.
    pack_udf = arrow_udf(
        pack_partition, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    return (
        pieces.withColumn(
            shard_col,
            pmod(xxhash64("doc_id", "start", "length"), lit(shards)).cast("int"),
        )
        .repartitionById(shards, shard_col)
        .sortWithinPartitions(shard_col, desc("length"), *tiebreakers)
        .withColumn(placement_col, pack_udf(shard_col, "length"))
        .select(*map(named, pieces.columns), f"{placement_col}.*")
    )


def assemble_sequences(placed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and ``ids``.

    The ids are padded to ``window``, unless the token count is a power of two and can be batched without padding.
    """
    grouped = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded_ids = rpad(
        ids, padded_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


class BestFitPacker:
    """Best-fit bin packer that tracks one shard's open sequences in a segment tree indexed by remaining capacity.

    A leaf stores its capacity if any sequence has exactly that much left, and an internal node stores the maximum
    of its subtree. Placing a piece takes ``O(log window)`` time, regardless of the number of open sequences.
    """

    def __init__(self, window: int, first_id: int = 0):
        self._window, self._next_id = window, first_id
        self._leaves = 1 << (window - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting open sequence, or to a new one. Return the sequence id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_id = self._next_id
            self._next_id += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_id)
            self._refresh(capacity - length)
        return sequence_id, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, window: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = value_sizes(encoded).astype(np.int64)
    tokens = np.insert(
        encoded.flatten().to_numpy().astype(ID_TYPE), np.cumsum(token_counts), eos_id
    )
    piece_counts = token_counts // window + 1
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
    doc_tokens = token_counts[doc_indices] + 1
    lengths = np.minimum(doc_tokens - starts, window)
    byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
    ids = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": ids,
        }
    )
