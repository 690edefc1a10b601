"""Toxicity scoring with logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). It suppresses n-grams that are equally common
in both classes and lets discriminative ones take large weights despite regularization. Character n-grams also match
inflected and misspelt insults in any language. N-gram counting and model fitting run on Spark, and scoring is a
single pass with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from shelfline.llm.additive_model import sigmoid
from shelfline.llm.batches import (
    Conversion,
    code_points,
    convert_in_slices,
    spans,
    value_sizes,
)
from shelfline.llm.corpus import or_empty
from shelfline.llm.training import MAX_EXAMPLES, labelled_examples
from shelfline.workspace import checkpoint

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22
# Buckets are prefiltered with this many low bits dropped, so that the lookup table fits in the CPU cache.
SIEVE_SHIFT = 4
CHUNK_CHARS = 2**20
# Each task splits its bucket counts into this many blocks so that they can be summed in parallel.
COUNT_BLOCKS = 64
MAX_TRAINING_TASKS = 128
# G-test critical value for p = 1e-5. The threshold is strict because millions of n-grams are tested.
SIGNIFICANT = 19.51
MIN_FEATURES = 256
MAX_FEATURES = 2**16


@dataclass(frozen=True)
class ToxicityModel:
    """The hash ``buckets`` of the selected n-grams, with their log-count ``ratios`` and fitted ``weights``."""

    intercept: float
    buckets: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    ratios: np.ndarray = field(default_factory=lambda: np.empty(0))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents, joined on ``doc_id`` to ``labels`` (1 for toxic, 0 for clean).

    Every text scores 0 if there are no toxic examples, and 1 if all examples are toxic. See
    :func:`shelfline.llm.training.labelled_examples` for how duplicate texts and null or duplicate ids and labels
    are handled.
    """
    examples = checkpoint(labelled_examples(docs, labels, label, max_examples))
    classes = {row.label for row in examples.select("label").distinct().collect()}
    if len(classes) < 2:
        return ToxicityModel(math.inf if 1 in classes else -math.inf)

    examples = examples.coalesce(
        min(docs.sparkSession.sparkContext.defaultParallelism, MAX_TRAINING_TASKS)
    )
    buckets, ratios = _select_toxic_ngrams(examples)
    regression = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=40, tol=1e-4
    )
    fitted = regression.fit(checkpoint(_feature_vectors(examples, buckets, ratios)))
    return ToxicityModel(
        fitted.intercept, buckets, ratios, fitted.coefficients.toArray()[: len(buckets)]
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is toxic.

    The score uses the full text and no other input, so duplicates score the same. A null or empty text has no
    n-grams and is scored from the intercept alone.
    """

    def make_scorer() -> Conversion:
        vectorizer = _NgramVectorizer(model.buckets, model.ratios)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, cols, values = vectorizer.of(texts)
            return pa.array(
                sigmoid(
                    model.intercept
                    + np.bincount(rows, model.weights[cols] * values, len(texts))
                )
            )

        return score_batch

    return convert_in_slices(or_empty(text), make_scorer, "double")


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's n-grams in chunks, after normalizing case and whitespace."""
    text = f" {' '.join(text.lower().split())} "
    for start in range(0, len(text), CHUNK_CHARS):
        hashes = chars = code_points(
            text[start : start + CHUNK_CHARS + max(NGRAM_LENGTHS) - 1]
        )
        ngram_hashes = []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = hashes[:-1] * np.uint32(0x01000193) + chars[length - 1 :]
            if length in NGRAM_LENGTHS:
                ngram_hashes.append(hashes[:CHUNK_CHARS])
        yield (np.concatenate(ngram_hashes) * np.uint32(0x9E3779B1)) >> (
            32 - BUCKET_BITS
        )


class _NgramVectorizer:
    """Converts texts to sparse features: each selected n-gram's log-count ratio times the square root of its rate."""

    def __init__(self, buckets: np.ndarray, ratios: np.ndarray):
        # Append a sentinel so that searchsorted stays in bounds for buckets above the highest selected one.
        self._buckets = np.append(buckets, 2**BUCKET_BITS)
        self._ratios = ratios
        self._sieve = np.zeros(2 ** (BUCKET_BITS - SIEVE_SHIFT), bool)
        self._sieve[buckets >> SIEVE_SHIFT] = True

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, feature indices and values (COO format), sorted by text and then by feature."""
        n_ngrams = np.zeros(len(texts))
        candidates = [np.empty(0, np.int64)]
        for row, text in enumerate(texts.to_pylist()):
            for chunk in ngram_buckets(text):
                n_ngrams[row] += len(chunk)
                candidates.append(
                    chunk.compress(self._sieve.take(chunk >> SIEVE_SHIFT))
                    + np.int64(row << BUCKET_BITS)
                )
        packed_keys, counts = np.unique(np.concatenate(candidates), return_counts=True)
        rows, buckets = np.divmod(packed_keys, 2**BUCKET_BITS)
        cols = self._buckets.searchsorted(buckets).astype(np.int32)
        is_selected = self._buckets[cols] == buckets
        rows = rows[is_selected]
        cols = cols[is_selected]
        counts = counts[is_selected]
        # Rates are per 6,000 n-grams (about a page). Smoothing by 2,000 dampens a single match in a very short text.
        return (
            rows,
            cols,
            self._ratios[cols] * np.sqrt(counts * 6000 / (n_ngrams[rows] + 2000)),
        )


def _select_toxic_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxicity by G-test, in ascending order, with their log-count ratios.

    Buckets associated with clean texts are excluded so that padding with harmless words cannot outweigh an insult.
    """
    partials = examples.mapInArrow(
        _count_document_frequencies, "block bigint, counts binary"
    )
    doc_freqs = checkpoint(
        partials.groupBy("block").applyInArrow(
            _sum_bucket_counts, "bucket bigint, clean int, toxic int"
        )
    )
    n_clean, n_toxic = (
        (total or 0) + 1
        for total in doc_freqs.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    clean = col("clean")
    toxic = col("toxic")
    toxic_share = n_toxic / (n_clean + n_toxic)

    def g_test_term(count: Column, expected_share: float) -> Column:
        return (
            2
            * count
            * log(greatest(count, lit(1)) / ((clean + toxic) * expected_share))
        )

    g_statistic = (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    ).alias("evidence")
    ratio = log(
        ((toxic + toxic_share) / n_toxic) / ((clean + 1 - toxic_share) / n_clean)
    ).alias("ratio")
    toxic_buckets = doc_freqs.select("bucket", ratio, g_statistic).filter(
        col("ratio") > 0
    )
    top = (
        toxic_buckets.orderBy(desc("evidence"), "bucket").limit(MAX_FEATURES).toArrow()
    )
    selected = top[
        : max(MIN_FEATURES, np.count_nonzero(top["evidence"].to_numpy() > SIGNIFICANT))
    ].sort_by("bucket")
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples in a partition that contain each bucket."""
    doc_freqs = np.zeros((2, 2**BUCKET_BITS), np.int32)
    last_seen_doc = np.zeros(2**BUCKET_BITS, np.int32)
    examples = (
        example
        for batch in batches
        for example in zip(batch["text"], batch["label"].to_pylist())
    )
    for doc_number, (text, label) in enumerate(examples, start=1):
        for buckets in ngram_buckets(text.as_py()):
            new_buckets = buckets[last_seen_doc.take(buckets) != doc_number]
            last_seen_doc[new_buckets] = doc_number
            doc_freqs[label][new_buckets] += 1
    for block, counts in enumerate(np.split(doc_freqs, COUNT_BLOCKS, axis=1)):
        yield pa.record_batch({"block": [block], "counts": [counts.tobytes()]})


def _sum_bucket_counts(block: pa.Table) -> pa.Table:
    clean, toxic = sum(
        np.frombuffer(counts.as_buffer(), np.int32) for counts in block["counts"]
    ).reshape(2, -1)
    nonzero = np.flatnonzero(clean + toxic)
    offset = block["block"][0].as_py() * len(clean)
    return pa.table(
        {"bucket": offset + nonzero, "clean": clean[nonzero], "toxic": toxic[nonzero]}
    )


def _feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    arrow_type = to_arrow_type(VectorUDT.sqlType())
    sparse_tag, n_features = 0, max(len(buckets), 1)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = _NgramVectorizer(buckets, ratios)
        for batch in batches:
            for span in spans(value_sizes(batch["text"]), 2**20):
                texts = batch["text"][span]
                rows, cols, values = vectorizer.of(texts)
                row_bounds = pairwise(rows.searchsorted(np.arange(len(texts) + 1)))
                vectors = [
                    (sparse_tag, n_features, cols[start:end], values[start:end])
                    for start, end in row_bounds
                ]
                yield pa.record_batch(
                    {
                        "label": batch["label"][span],
                        "features": pa.array(vectors, arrow_type),
                    }
                )

    return examples.mapInArrow(
        vectorize, StructType().add("label", IntegerType()).add("features", VectorUDT())
    )
