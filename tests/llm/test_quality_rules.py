"""Tests for text statistics against a pure Python reference, and for quality filtering by rule votes."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfline.llm import queries
from shelfline.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from shelfline.llm.quality_rules import evaluate_quality, filter_by_quality
from shelfline.llm.text_statistics import with_statistics
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    spoiled,
)
from tests.support import assert_same_rows, get_executed_plan, records

COMPARED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "b ",
        "ab ",
        "a",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\u2028",
        "#",
        "🌿 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length % 40)) for length in range(400)),
    ]
    stats_df = with_statistics(documents(spark, enumerate(texts))).select(
        "doc_id", *COMPARED_COLUMNS
    )
    assert_same_rows(
        stats_df,
        [(doc_id, *compute_text_statistics(text)) for doc_id, text in enumerate(texts)],
    )
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(stats_df))


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.99, 0.95, 0.9, 0.6, 0.85])
    specificity = np.array([0.7, 0.9, 0.6, 0.5, 0.95])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(
        rng.random((20_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, BAD),
    )
    model = fit_label_model(
        spark.createDataFrame(votes, list("abcde")),
        {name: col(name) for name in "abcde"},
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracy_on_good.values()) == pytest.approx(sensitivity, abs=0.03)
    assert list(model.accuracy_on_bad.values()) == pytest.approx(specificity, abs=0.03)


def test_tolerates_single_failed_rule_but_rejects_low_quality_text(spark):
    unpunctuated = [prose(seed).replace(".", "") for seed in range(10)]
    texts = [*map(prose, range(10, 210)), *unpunctuated, *map(spoiled, range(40))]
    verdicts = dict(
        evaluate_quality(documents(spark, enumerate(texts)))
        .select("doc_id", "kept")
        .collect()
    )
    assert verdicts == {doc_id: doc_id < 210 for doc_id in range(250)}


def test_filters_only_short_texts_from_clean_corpus(odd_docs, no_docs):
    extra_values = ("mine",) * len(COLLIDING_COLUMN_NAMES)
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df,
        [
            (*row, *extra_values)
            for row in EDGE_CASE_ROWS
            if compute_text_statistics(row[1])[0] >= 50
        ],
    )
    assert evaluate_quality(odd_docs).dropna(
        subset=["kept", "quality_probability"]
    ).count() == len(EDGE_CASE_ROWS)
    assert evaluate_quality(no_docs).collect() == []


def test_verdicts_match_unseen_labels(spark, sample):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    for document in records(sample, "documents"):
        n_words, *_, n_repeat_words = expected = compute_text_statistics(
            document["text"]
        )
        assert verdicts[document["doc_id"]][1:7] == (
            *expected,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labelled_verdicts = [
        (verdicts[row["doc_id"]], row["quality"]) for row in records(sample, "labels")
    ]
    assert (
        np.mean(
            [
                verdict.kept == label
                for verdict, label in labelled_verdicts
                if not verdict.base_failed
            ]
        )
        > 0.99
    )
