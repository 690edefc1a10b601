"""Document fingerprinting with closed syncmers.

A k-mer, a substring of ``k`` code points, is a closed syncmer if its lowest-hashing s-mer (substring of ``s`` code
points) is its first or its last (Edgar, "Syncmers are more sensitive than minimizers", 2021). Selection depends only
on the k-mer, so a passage has the same anchors regardless of its position or context. About two in ``k - s + 1``
k-mers are selected, and at least one in every passage of ``2k - s - 1`` code points.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrays_zip,
    col,
    count_if,
    expr,
    inline,
    lag,
    size,
    struct,
)

from shelfline.llm.batches import Conversion, code_points, convert_in_slices
from shelfline.llm.corpus import or_empty, row_key
from shelfline.operators.joins import aggregate_by_key
from shelfline.workspace import checkpoint

KMER = 24
INNER = 8
CHUNK_KMERS = 2**16
# The base of the rolling hash. It is odd, and so has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_HASH_LISTS = pa.list_(pa.int64())


def anchors(text: Column | str, k: int = KMER, s: int = INNER) -> Column:
    """Return a text's closed syncmers in order, as a struct of zero-based ``positions`` and ``hashes``.

    A null text, or one shorter than ``k``, has none. An s-mer that ties for the lowest hash counts as lowest.
    """

    def make_converter() -> Conversion:
        scanner = _SyncmerScanner(k, s)
        result_type = pa.struct(
            {"positions": pa.list_(pa.int32()), "hashes": _HASH_LISTS}
        )
        return lambda texts: pa.array(
            list(map(scanner.scan, texts.to_pylist())), result_type
        )

    return convert_in_slices(
        or_empty(text),
        make_converter,
        "struct<positions: array<int>, hashes: array<bigint>>",
    )


def fingerprint(text: Column | str, k: int = KMER, s: int = INNER) -> Column:
    """Return a text's anchor hashes in order, or a single hash of the whole text if it is too short to have anchors.

    Equal texts have equal fingerprints, and null is treated as empty. Long texts are scanned in chunks, not truncated.
    """
    return fingerprints([text], k, s)[0]


def fingerprints(
    texts: Sequence[Column | str], k: int = KMER, s: int = INNER
) -> Column:
    """Return an array with the :func:`fingerprint` of each text column, computed in a single Python UDF."""

    def make_converter() -> Conversion:
        scanner = _SyncmerScanner(k, s)

        def hash_batch(rows: pa.Array) -> pa.Array:
            hashes = pa.array(
                list(map(scanner.fingerprint, rows.flatten().to_pylist())), _HASH_LISTS
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * texts_per_row, hashes
            )

        return hash_batch

    texts_per_row = len(texts)
    return convert_in_slices(
        array(*map(or_empty, texts)), make_converter, "array<array<bigint>>"
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two fingerprints: 1 for equal texts, 0 for texts that share no anchor."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def find_shared_passages(docs: DataFrame, k: int = KMER, s: int = INNER) -> DataFrame:
    """Find the passages that each document shares with a document of lower id.

    Returns ``doc_id``, zero-based ``start`` and ``length`` in code points, and the ``origin_id`` and ``origin_start``
    of the matching text. Each anchor is matched only to its first occurrence, so a passage in a million documents
    produces a million rows rather than all pairs. Overlapping anchors with the same offset from the origin merge into
    one passage, which may miss up to ``k - s`` characters at either end. Documents with a null id are excluded.
    """
    doc_anchors = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", row_key().alias("row"), anchors("text", k, s).alias("anchors")
    )
    occurrences = checkpoint(doc_anchors).select(
        "doc_id",
        "row",
        inline(arrays_zip("anchors.positions", "anchors.hashes")).alias(
            "position", "hash"
        ),
    )
    origins = aggregate_by_key(
        occurrences, "hash", F.min(struct("doc_id", "row", "position")).alias("origin")
    )
    matches = occurrences.join(origins, "hash").filter(
        col("origin.doc_id") < col("doc_id")
    )
    aligned = matches.withColumn(
        "origin",
        col("origin").withField("position", expr("origin.position - position")),
    )

    alignment_window = Window.partitionBy("doc_id", "row", "origin").orderBy("position")
    after_gap = col("position") - lag("position").over(alignment_window) > k
    runs = aligned.withColumn("after_gap", after_gap).withColumn(
        "run", count_if("after_gap").over(alignment_window)
    )
    passages = runs.groupBy("doc_id", "row", "origin", "run").agg(
        F.min("position").alias("start"),
        (F.max("position") - F.min("position") + k).alias("length"),
    )
    return passages.selectExpr(
        "doc_id",
        "start",
        "length",
        "origin.doc_id AS origin_id",
        "start + origin.position AS origin_start",
    )


class _SyncmerScanner:
    """Finds syncmers chunk by chunk, deriving both k-mer and s-mer polynomial hashes from one prefix sum."""

    def __init__(self, k: int, s: int):
        if not 0 < s < k:
            raise ValueError("The inner length s must be positive and below k")
        self._k, self._s = k, s
        self._powers = np.cumprod(np.full(CHUNK_KMERS + k, BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(CHUNK_KMERS + k, pow(BASE, -1, 2**64), np.uint64)
        ) * np.uint64(BASE)

    def scan(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        positions = [np.empty(0, np.int32)]
        hashes = [np.empty(0, np.int64)]
        for start in range(0, len(text) - self._k + 1, CHUNK_KMERS):
            offsets, chunk_hashes = self._scan_chunk(
                code_points(text[start : start + CHUNK_KMERS + self._k - 1])
            )
            positions.append((start + offsets).astype(np.int32))
            hashes.append(chunk_hashes.view(np.int64))
        return np.concatenate(positions), np.concatenate(hashes)

    def fingerprint(self, text: str) -> np.ndarray:
        _, hashes = self.scan(text)
        return (
            hashes
            if len(hashes)
            else np.frombuffer(xxhash.xxh64_digest(text.encode()), "<i8")
        )

    def _scan_chunk(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, s = self._k, self._s
        prefix_sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum((chars + 1) * self._powers[: len(chars)], out=prefix_sums[1:])
        smer_hashes = (prefix_sums[s:] - prefix_sums[:-s]) * self._inverse_powers[
            : len(prefix_sums) - s
        ]
        min_hashes = _window_minima(smer_hashes, k - s + 1)
        offsets = np.flatnonzero(
            (min_hashes == smer_hashes[: len(min_hashes)])
            | (min_hashes == smer_hashes[k - s :])
        )
        return (
            offsets,
            (prefix_sums[offsets + k] - prefix_sums[offsets])
            * self._inverse_powers[offsets],
        )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
