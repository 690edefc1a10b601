"""Connect fingerprints within a given Hamming distance without materializing all matching pairs.

Each fingerprint is indexed in one bucket per part and probes the buckets chosen by :mod:`shelfline.llm.pigeonhole`.
Skewed buckets are split into tiles, each pairing a subset of the probes with a subset of the indexed rows, so no
task holds an entire skewed bucket. Each task verifies its candidates and emits only a spanning forest of the matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfline.llm.batches import concat_ranges, spans
from shelfline.llm.pigeonhole import SearchPlan, plan_search
from shelfline.operators.joins import checkpoint_keys

TILE_ROWS = 4096
_CANDIDATE_BATCH_SIZE = 2**18


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the connected components of the fingerprint similarity graph.

    Two fingerprints are connected if and only if a path joins them in steps of at most ``max_distance`` bits.
    ``fingerprints`` must have distinct bigint values in ``fingerprint``. It is read several times, so it should be
    materialized. ``n_parts`` and ``tile_rows`` affect performance only.
    """
    plan = plan_search(fingerprints, max_distance, n_parts)
    entries = fingerprints.select("fingerprint").mapInArrow(
        partial(_generate_index_entries, plan),
        "part bigint, signature bigint, fingerprint bigint, is_probe boolean",
    )
    tiled = _assign_tiles(
        entries.withColumn("bucket", xxhash64("part", "signature")), tile_rows
    )
    by_tile = tiled.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def _generate_index_entries(
    plan: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, signatures, fingerprints, is_probe in plan.entries(
            batch["fingerprint"].to_numpy().view(np.uint64)
        ):
            yield pa.record_batch(
                {
                    "part": pa.repeat(part, len(fingerprints)),
                    "signature": signatures.view(np.int64),
                    "fingerprint": fingerprints.view(np.int64),
                    "is_probe": pa.repeat(is_probe, len(fingerprints)),
                }
            )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each entry its bucket's ``tile``. In skewed buckets, replicate it across one row or column of tiles."""
    is_probe = col("is_probe")

    def count_splits(side: Column) -> Column:
        return ceil(count_if(side) / tile_rows)

    def explode_salts(side: Column, count_col: str) -> Column:
        n_splits = greatest(count_col, lit(1))
        salt = array(pmod(xxhash64("fingerprint"), n_splits))
        return explode(when(side, salt).otherwise(sequence(lit(0), n_splits - 1)))

    sizes = entries.groupBy("bucket").agg(
        count_splits(is_probe).alias("rows"), count_splits(~is_probe).alias("columns")
    )
    skewed_buckets = checkpoint_keys(sizes.filter(greatest("rows", "columns") > 1))
    return (
        entries.join(skewed_buckets, "bucket", "left")
        .withColumn("row", explode_salts(is_probe, "rows"))
        .withColumn("column", explode_salts(~is_probe, "columns"))
        .select(
            xxhash64("bucket", "row", "column").alias("tile"), "fingerprint", "is_probe"
        )
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates in batches sorted by tile, buffering the last tile as it may continue in the next batch."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(rows[:last_tile_start], max_distance)
        buffered = [rows[last_tile_start:]]
    yield from (_build_spanning_forest(rows, max_distance) for rows in buffered)


def _build_spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare probes with indexed rows in complete tiles, and link each match to its component's lowest fingerprint."""
    tiles = rows["tile"].to_numpy()
    is_probe = rows["is_probe"].to_numpy(zero_copy_only=False)
    values, nodes = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    probes = nodes[is_probe]
    indexed = nodes[~is_probe]
    starts, ends = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side)
        for side in ("left", "right")
    )
    counts = ends - starts

    bits = values.view(np.uint64)
    roots = np.arange(len(values))
    for span in spans(counts, _CANDIDATE_BATCH_SIZE):
        queries = probes[span].repeat(counts[span])
        candidates = indexed[concat_ranges(starts[span], counts[span])]
        is_match = np.bitwise_count(bits[queries] ^ bits[candidates]) <= max_distance
        roots = _merged(roots, queries[is_match], candidates[is_match])
    has_parent = roots != np.arange(len(values))
    return pa.record_batch({"a": values[roots[has_parent]], "b": values[has_parent]})


def _merged(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach roots to their lowest neighbor and compress paths until all pairs merge."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
