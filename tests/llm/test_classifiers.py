"""Tests for the quality and toxicity classifiers: held-out accuracy, label leakage and edge cases."""

import zlib
from collections import Counter

import numpy as np
import pytest

from shelfline.llm import queries, toxicity
from shelfline.llm.additive_model import BoostingParams, fit_additive_model
from shelfline.llm.quality_classifier import quality_score, train_quality_model
from shelfline.llm.toxicity import ngram_buckets, toxicity_score, train_toxicity_model
from shelfline.llm.training import labelled_examples
from shelfline.sources.tables import table_path
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    labels,
    prose,
    spoiled,
)
from tests.support import assert_same_rows, records

CLASSIFIERS = {
    "quality": (train_quality_model, quality_score),
    "toxic": (train_toxicity_model, toxicity_score),
}


def insulting(seed: int) -> str:
    """Generate prose containing two synthetic insults."""
    return f"{prose(seed, 50)} grobnitz {prose(seed + 1000, 50)} skwerlish"


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 2, 4, 0.7, 0.97),
        (queries.toxicity_scores, "toxic", 0, 5, 0.5, 0.92),
    ],
    ids=["quality", "toxicity"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, query, label, fold, folds, threshold, accuracy
):
    true_labels = {row["doc_id"]: row[label] for row in records(sample, "labels")}
    doc_ids = [row["doc_id"] for row in records(sample, "documents")]
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in doc_ids
    }
    scored_rows = query(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == is_held_out
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )

    (tmp_path / "documents.parquet").symlink_to(table_path(sample, "documents"))
    flipped_labels = [
        (doc_id, value ^ is_held_out[doc_id]) for doc_id, value in true_labels.items()
    ]
    labels(spark, label, flipped_labels).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    scores_after_flip = dict(
        query(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert scores_after_flip == pytest.approx(
        {row.doc_id: row.score for row in scored_rows}, abs=1e-4
    )


@pytest.mark.parametrize(
    ("label", "make_one", "make_zero"),
    [("quality", prose, spoiled), ("toxic", insulting, prose)],
)
def test_classifies_unseen_texts_and_scores_edge_cases(
    spark, odd_docs, no_docs, label, make_one, make_zero
):
    train, score = CLASSIFIERS[label]
    train_df = documents(
        spark,
        [
            (seed, (make_one if seed % 2 else make_zero)(seed))
            for seed in range(100, 220)
        ],
    )
    label_rows = [(seed, seed % 2) for seed in range(100, 220)] + [
        (None, 1),
        (0, None),
        (999, 1),
        (101, 1),
    ]
    model = train(
        odd_docs.unionByName(train_df, allowMissingColumns=True),
        labels(spark, label, label_rows),
    )

    test_df = documents(
        spark,
        [
            (seed, (make_one if seed % 2 else make_zero)(seed))
            for seed in range(300, 340)
        ],
    )
    assert all(
        round(prob) == doc_id % 2
        for doc_id, prob in test_df.select("doc_id", score(model)).collect()
    )
    scores = odd_docs.select("text", score(model)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= prob <= 1 for _, prob in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert no_docs.select(score(model)).collect() == []


@pytest.mark.parametrize(
    ("label", "marks", "expected"),
    [
        ("quality", [], 0.5),
        ("quality", [(3, 1), (4, 1)], 0.75),
        ("toxic", [], 0.0),
        ("toxic", [(3, 1)], 1.0),
        ("toxic", [(0, 0), (1, 1)], 0.5),
    ],
    ids=[
        "no quality labels",
        "only good",
        "no toxicity labels",
        "only toxic",
        "only empty texts",
    ],
)
def test_degenerate_training_data_gives_constant_scores(
    spark, odd_docs, label, marks, expected
):
    train, score = CLASSIFIERS[label]
    model = train(odd_docs, labels(spark, label, marks))
    assert [row[0] for row in odd_docs.select(score(model)).collect()] == pytest.approx(
        [expected] * len(EDGE_CASE_ROWS)
    )


def test_benign_words_do_not_mask_toxicity(spark):
    polite_phrase = "with heartfelt thanks and kindly wishes"
    train_rows = [
        (seed, insulting(seed) if seed % 2 else f"{prose(seed)} {polite_phrase}")
        for seed in range(120)
    ]
    labels_df = labels(spark, "toxic", [(seed, seed % 2) for seed in range(120)])
    model = train_toxicity_model(documents(spark, train_rows), labels_df)
    test_df = documents(
        spark, [(1, " ".join([insulting(500), *[polite_phrase] * 10])), (0, prose(501))]
    )
    scores = test_df.select("doc_id", toxicity_score(model)).collect()
    assert all(round(prob) == is_toxic for is_toxic, prob in scores)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id % 1500) AS text", "1 AS quality"
    )
    duplicated_df = docs.union(docs).repartition(3)
    baseline, resampled = (
        labelled_examples(df, df, "quality", 50).collect()
        for df in (docs, duplicated_df)
    )
    assert len({row.text for row in baseline}) == len(baseline) == 50
    assert_same_rows(baseline, resampled)


def test_learning_an_interaction_requires_pairwise_terms():
    x = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    y = (x[:, 1] * x[:, 3] > 0).astype(int)
    pairwise, main_effects = (
        fit_additive_model(x[:2000], y[:2000], BoostingParams(pairs=pairs))
        for pairs in (1, 0)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert np.mean(pairwise.probabilities(x[2000:]).round() == y[2000:]) > 0.93
    assert np.mean(main_effects.probabilities(x[2000:]).round() == y[2000:]) < 0.6


def test_batched_toxicity_scores_match_formula(odd_docs):
    rng = np.random.default_rng(0)
    buckets = np.unique(np.concatenate(list(ngram_buckets(prose(1)))))[::3].astype(
        np.int64
    )
    model = toxicity.ToxicityModel(
        -1.0, buckets, rng.random(len(buckets)), rng.normal(0, 0.05, len(buckets))
    )
    for text, score in (
        odd_docs.coalesce(1).select("text", toxicity_score(model)).collect()
    ):
        counts = Counter(np.concatenate(list(ngram_buckets(text or ""))).tolist())
        rates = [counts[bucket] * 6000 / (counts.total() + 2000) for bucket in buckets]
        assert np.log(score / (1 - score)) == pytest.approx(
            model.weights * model.ratios @ np.sqrt(rates) - 1
        )


def test_ngram_counts_cover_full_text_regardless_of_chunk_size(monkeypatch):
    def count_ngrams(text: str) -> Counter:
        return Counter(np.concatenate(list(ngram_buckets(text))).tolist())

    text = " ab ab abc "
    expected = Counter(
        text[i : i + n]
        for n in toxicity.NGRAM_LENGTHS
        for i in range(len(text) - n + 1)
    )
    assert sorted(count_ngrams("AB\nab  abc").values()) == sorted(expected.values())
    baseline_counts = count_ngrams(LONG_TEXT)
    monkeypatch.setattr(toxicity, "CHUNK_CHARS", 50_000)
    assert count_ngrams(LONG_TEXT) == baseline_counts
