"""Quality rules combined by weighted voting instead of applied as hard filters, using only built-in functions.

A rule that often flags documents no other rule flags is learnt to be unreliable and is outvoted, while defects that
several rules detect are decisive. No labels are needed; see :mod:`shelfline.llm.label_model`.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from shelfline.functions.columns import named
from shelfline.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from shelfline.llm.text_statistics import with_statistics
from shelfline.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """Votes on ``count / total``: good within ``usual``, bad outside ``tolerable``, and abstains in between.

    It also abstains when the total is below ``min_total``, since the sample is too small to be reliable.
    """

    count: str
    total: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_total: int

    def vote(self) -> Column:
        """Return this rule's vote for each row of text statistics."""
        ratio = try_divide(self.count, self.total)
        ratio_vote = when(ratio.between(*self.usual), GOOD).when(
            ~ratio.between(*self.tolerable), BAD
        )
        return coalesce(
            when(col(self.total) >= self.min_total, ratio_vote), lit(ABSTAIN)
        )


RULES = {
    "word_length": Rule(
        "word_chars", "n_words", usual=(4, 7), tolerable=(3, 10), min_total=20
    ),
    "vocabulary": Rule(
        "n_distinct_words", "n_words", usual=(0.4, 1), tolerable=(0.1, 1), min_total=20
    ),
    "symbols": Rule(
        "n_symbols", "n_words", usual=(0, 0.02), tolerable=(0, 0.1), min_total=20
    ),
    "letterless_words": Rule(
        "n_letterless_words",
        "n_words",
        usual=(0, 0.05),
        tolerable=(0, 0.2),
        min_total=20,
    ),
    "exclamations": Rule(
        "n_exclamations", "n_words", usual=(0, 0.05), tolerable=(0, 0.3), min_total=20
    ),
    "repeated_phrases": Rule(
        "n_repeat_words", "n_words", usual=(0, 0.15), tolerable=(0, 0.35), min_total=20
    ),
    "letters": Rule(
        "n_letters", "word_chars", usual=(0.9, 1), tolerable=(0.75, 1), min_total=100
    ),
    "capitals": Rule(
        "n_capitals", "n_letters", usual=(0, 0.1), tolerable=(0, 0.4), min_total=100
    ),
    "repeated_lines": Rule(
        "n_dup_lines", "n_lines", usual=(0, 0.1), tolerable=(0, 0.35), min_total=3
    ),
    "finished_lines": Rule(
        "n_finished_lines", "n_lines", usual=(0.8, 1), tolerable=(0.3, 1), min_total=3
    ),
}


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the ``doc_id``, text statistics and quality verdict for every row.

    ``quality_probability`` is the posterior probability that the text is good. ``base_failed`` flags texts rejected
    regardless of the votes: those under 50 words (including null and empty text) and those made up mostly of repeated
    phrases. A text is ``kept`` unless ``base_failed`` is true or its probability is below ``threshold``.
    """
    return _with_verdicts(
        with_statistics(docs.select("doc_id", "text")).drop("text"), rules, threshold
    )


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged.

    Statistics are computed once per text, and the text is never shuffled.
    """
    stats_df = with_statistics(docs.select("text", struct("*").alias("document"))).drop(
        "text"
    )
    passed_df = _with_verdicts(stats_df, rules, threshold).filter("kept")
    return passed_df.select(*(named(column, "document") for column in docs.columns))


def _with_verdicts(
    stats_df: DataFrame, rules: Mapping[str, Rule], threshold: float
) -> DataFrame:
    stats_df = checkpoint(stats_df)
    votes = {name: rule.vote() for name, rule in rules.items()}
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    return stats_df.withColumns(
        {
            "base_failed": (word_count < MIN_WORDS)
            | (100 * repeat_count > MAX_REPEAT_PERCENT * word_count),
            "quality_probability": fit_label_model(stats_df, votes).posterior(votes),
        }
    ).withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= threshold)
    )
