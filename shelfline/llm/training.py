"""Selection of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from shelfline.functions.columns import named
from shelfline.llm.corpus import or_empty, row_key
from shelfline.operators.joins import broadcast_if_small, aggregate_by_key
from shelfline.workspace import checkpoint

MAX_EXAMPLES = 50_000


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and 0/1 ``label`` of at most ``max_examples`` labelled documents.

    Examples are deduplicated by text and label so that a heavily duplicated text does not bias the model. Above the
    limit, they are sampled by hash, independently of partitioning. Null ids and labels are dropped, and an id with
    multiple labels takes the highest. Only the sampled texts are shuffled.
    """
    targets = labels.select(
        "doc_id", (named(label).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    targets = aggregate_by_key(targets, "doc_id", F.max("label").alias("label"))
    hashed = docs.select(
        "doc_id", row_key().alias("row"), xxhash64(or_empty()).alias("content")
    )
    deduped = checkpoint(
        hashed.join(targets, "doc_id")
        .groupBy("content", "label")
        .agg(F.min("row").alias("row"))
    )
    count = deduped.count()
    if count > max_examples:
        # Downsample first to keep the final sort's input near the limit, regardless of the number of partitions.
        row_hash = xxhash64("row") / 2.0**64 + 0.5
        deduped = (
            deduped.filter(row_hash < (2 * max_examples + 100) / count)
            .orderBy(row_hash, "row")
            .limit(max_examples)
        )
    sampled = broadcast_if_small(deduped.drop("content"), min(count, max_examples))
    examples = docs.select(
        "doc_id", row_key().alias("row"), or_empty().alias("text")
    ).join(sampled, "row")
    return examples.drop("row").distinct()
