"""Supervised quality classifier: an additive model over surface-level text features.

The features use no vocabulary, so one model works for any whitespace-delimited language, and its tables can be
inspected to see what raises the score. Scoring is a single pass with no shuffle.
"""

import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfline.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from shelfline.llm.batches import convert_in_slices
from shelfline.llm.corpus import or_empty
from shelfline.llm.training import MAX_EXAMPLES, labelled_examples

# Byte classes, each measured as a fraction of all non-whitespace bytes.
BYTE_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
# Columns of the feature matrix. Model terms refer to them by position.
FEATURES = (
    "log_words",
    "word_length",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "commonest_word",
    "repeated_lines",
    "finished_lines",
    *BYTE_KINDS,
)
_KIND_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in BYTE_KINDS.values()] for byte in range(256)],
    np.int64,
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on the documents labelled 1 (good) or 0 (bad) in ``labels``, joined on ``doc_id``.

    Executors extract features from at most ``max_examples`` texts, and only the numeric rows are collected. With no
    examples every text scores 0.5, and with a single class every text scores the smoothed class prior. See
    :func:`shelfline.llm.training.labelled_examples` for how null and duplicate ids and labels are handled.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(feature_matrix(texts)), pa.list_(pa.float64()))

    features_col = convert_in_slices(
        or_empty(), lambda: featurize, "array<double>"
    ).alias("features")
    examples = labelled_examples(docs, labels, label, max_examples).select(
        "doc_id", "label", features_col
    )
    table = examples.toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, table["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is good. It depends only on the full text, so duplicates score the same.

    Null text is scored as an empty string, whose features are all 0.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(feature_matrix(texts)))

    return convert_in_slices(or_empty(text), lambda: score_batch, "double")


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    return np.array(
        [_extract_features(text.as_py()) for text in texts.cast(pa.binary())]
    ).reshape(-1, len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    word_bytes = sum(map(len, words))
    return [
        np.log1p(len(words)),
        word_bytes / len(words),
        np.log1p(len(words) / len(lines)),
        len(word_counts) / len(words),
        (len(set(pairwise(words))) + 1) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.!?"' for line in lines) / len(lines),
        *(
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _KIND_OF_BYTE
            / word_bytes
        ),
    ]
