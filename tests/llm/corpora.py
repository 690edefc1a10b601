"""Test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än ço".split()
# Names that operators use for their intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "row Removed copy score label fingerprint group kept n_words start a.b".split()
)


def prose(seed: int, words: int = 120) -> str:
    """Generate natural-looking text from a small set of syllables, one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 15]).capitalize() + "."
        for start in range(0, words, 15)
    )


def spoiled(seed: int) -> str:
    """Generate low-quality text by applying one of five corruptions, chosen by the seed."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:5] for _ in range(30)),
        "\n".join([" ".join(words[:8])] * 20),
    ][seed % 5]


LONG_TEXT = prose(10**6, 30_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301 no\u00a0break 語 🌿 \x00 \x0b\x0c it's 12,5",
    "<|endoftext|> <s> a<|startoftext|>b <|ENDOFTEXT|> ▁",
    "a" * 3000,
    prose(1),
    LONG_TEXT,
]
# Covers null IDs, IDs wider than 53 bits, an exact duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, prose(2)),
    (None, None),
    (2**62 + 1, prose(3)),
    (2**62 + 1, prose(3)),
    (-5, prose(4)),
    (-5, prose(5)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def labels(
    spark: SparkSession,
    label_column: str,
    rows: Iterable[tuple[int | None, int | None]],
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and the given label column."""
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_column} int")
