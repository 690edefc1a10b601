"""Token counting with a cache keyed by content digest, so each distinct text is encoded only once.

Cache lookups use only digests. Texts are fetched only for cache misses, one document per distinct content, so when
a warm cache leaves few misses, no text is shuffled at all.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from shelfline.llm.batches import Conversion, convert_in_slices
from shelfline.llm.corpus import or_empty, row_key
from shelfline.llm.tokenizing import SLICE_BYTES, Tokenizer
from shelfline.operators.joins import checkpoint_keys
from shelfline.sources.snapshots import Append, Snapshot
from shelfline.workspace import checkpoint

COUNTS = "token_counts"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_folder: str) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of every row. Both are 0 for a null or empty text.

    The cache is a snapshot whose ``token_counts`` table stores ``n_tokens`` keyed by ``content_digest`` and
    ``tokenizer_digest``. It is created if missing and can be shared by several tokenizers, but not by concurrent
    jobs. New counts are appended atomically before this function returns.

    Long texts are not truncated. Rows with null or duplicate ids are each counted, other columns are ignored,
    and empty input produces empty output.
    """
    cache = Snapshot.latest(docs.sparkSession, cache_folder)
    doc_digests = checkpoint(
        docs.select(
            "doc_id",
            row_key().alias("row"),
            octet_length(or_empty()).cast("bigint").alias("n_bytes"),
            content_digest(tokenizer).alias("content_digest"),
        )
    )
    misses = doc_digests.groupBy("content_digest").agg(F.min("row").alias("row"))
    if COUNTS in cache.tables:
        misses = checkpoint_keys(
            misses.join(
                _read_cached_counts(cache, tokenizer), "content_digest", "left_anti"
            )
        )

    if COUNTS not in cache.tables or not misses.isEmpty():
        texts = docs.select(row_key().alias("row"), "text").join(misses, "row")
        counts = texts.select(
            "content_digest", _encoded_length(tokenizer).alias("n_tokens")
        ).distinct()
        cache = cache.commit(
            {
                COUNTS: Append(
                    counts.withColumn("tokenizer_digest", lit(tokenizer.version))
                )
            }
        )
    return doc_digests.join(
        _read_cached_counts(cache, tokenizer), "content_digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def content_digest(tokenizer: Tokenizer, text: Column | str = "text") -> Column:
    """Compute the SHA-256 digest of a text, normalised only in ways that cannot change its tokens.

    Null is treated as empty. If the tokenizer ignores spacing, whitespace is trimmed and collapsed to single spaces.
    """
    content = or_empty(text)
    if tokenizer.ignores_spacing:
        content = trim(regexp_replace(content, r"\s{2,}|[\t-\r]", " "))
    return unhex(sha2(content, 256))


def _read_cached_counts(cache: Snapshot, tokenizer: Tokenizer) -> DataFrame:
    return (
        cache.read(COUNTS)
        .filter(col("tokenizer_digest") == tokenizer.version)
        .drop("tokenizer_digest")
    )


def _encoded_length(tokenizer: Tokenizer) -> Column:
    def make_converter() -> Conversion:
        encode = tokenizer.encoder()
        return lambda texts: pc.list_value_length(encode(texts)).cast("int64")

    return convert_in_slices(or_empty(), make_converter, "bigint", SLICE_BYTES)
