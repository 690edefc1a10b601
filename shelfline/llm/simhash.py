"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Only distinct fingerprints are searched and clustered, so a million copies of a text cost as much as one.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct
from pyspark.sql.types import AtomicType

from shelfline.functions.columns import unique_column_name
from shelfline.llm.batches import convert_in_slices
from shelfline.llm.corpus import or_empty, row_key
from shelfline.llm.hamming_links import find_spanning_edges
from shelfline.operators.components import connected_components
from shelfline.operators.joins import aggregate_by_key
from shelfline.operators.ranking import top_per_group
from shelfline.workspace import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Distributed graph contraction runs until at most this many edges remain.
FINISH_LINKS = 10_000
_SHINGLES_AT_ONCE = 2**15


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated shingles count
    each time. A text with fewer words forms one shingle, and a null text or one with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py(), shingle_words)
                for value in texts.cast(pa.binary())
            ],
            pa.int64(),
        )

    return convert_in_slices(or_empty(text), lambda: hash_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    All fingerprints within Hamming distance ``max_distance`` are connected; the search is exact. ``component_id`` is
    the lowest id in the row's connected component, and is null only if all of those ids are null. Null and empty
    texts form one group. Duplicate rows are kept, other columns are ignored, and empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = aggregate_by_key(
        members, "group", F.min("doc_id").alias("component_id")
    )
    return members.join(component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group, by lowest id. Null ids sort last, and ties are broken by content."""
    first_row_key = min_by("row", struct(col("doc_id").isNull(), "doc_id", "row"))
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "copy")
    retained_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(first_row_key.alias(key_col))
        .select(key_col)
    )
    candidates = docs.withColumn(key_col, row_key()).join(
        retained_keys, key_col, "left_semi"
    )
    tie_breakers = [
        field.name for field in docs.schema if isinstance(field.dataType, AtomicType)
    ]
    return top_per_group(candidates, [key_col], tie_breakers, 1, rank_col).drop(
        key_col, rank_col
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc_id``, ``row`` key, ``fingerprint`` and ``group`` (its component's lowest fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = checkpoint(docs.select("doc_id", row_key().alias("row"), fingerprint))
    edges = find_spanning_edges(
        checkpoint(hashed.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges, FINISH_LINKS).select(
        col("node").alias("fingerprint"), "component"
    )
    members = hashed.join(components, "fingerprint", "left")
    return checkpoint(
        members.withColumn("group", coalesce("component", "fingerprint")).drop(
            "component"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
