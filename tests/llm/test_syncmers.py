"""Tests for closed syncmers against a reference implementation, and for shared passage detection."""

import numpy as np
import pytest

from shelfline.llm import syncmers
from shelfline.llm.syncmers import (
    BASE,
    INNER,
    KMER,
    anchors,
    fingerprint,
    fingerprints,
    jaccard_similarity,
    find_shared_passages,
)
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose


def find_closed_syncmers(text: str, k: int, s: int) -> list[tuple[int, int]]:
    def compute_hash(substring: str) -> int:
        return (
            sum((ord(char) + 1) * BASE ** (i + 1) for i, char in enumerate(substring))
            % 2**64
        )

    smer_hashes = [compute_hash(text[i : i + s]) for i in range(len(text) - s + 1)]
    windows = {i: smer_hashes[i : i + k - s + 1] for i in range(len(text) - k + 1)}
    return [
        (i, compute_hash(text[i : i + k]))
        for i, hashes in windows.items()
        if min(hashes) in (hashes[0], hashes[-1])
    ]


@pytest.mark.parametrize(("k", "s"), [(KMER, INNER), (5, 2), (2, 1)])
def test_anchors_match_closed_syncmers_across_chunks(spark, monkeypatch, k, s):
    monkeypatch.setattr(syncmers, "CHUNK_KMERS", 100)
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS[:-1]))
    for text, (positions, hashes) in docs.select(
        "text", anchors("text", k, s)
    ).collect():
        assert list(
            zip(positions, (value % 2**64 for value in hashes))
        ) == find_closed_syncmers(text or "", k, s)
        assert np.diff(positions).max(initial=0) <= k - s


def test_jaccard_similarity_reflects_text_overlap(spark):
    text, other = prose(1, 600), prose(2, 600)
    pairs = [
        (text, text),
        (text, other[:2000] + text[2000:]),
        (text, other),
        (None, ""),
        ("short", "other"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    identical, partial, unrelated, empty, short = (
        row[0]
        for row in df.select(jaccard_similarity(*map(fingerprint, "ab"))).collect()
    )
    fingerprints_df = df.select(
        fingerprints(["a", "b"]), fingerprint("a"), fingerprint("b")
    )
    assert all(batched == [a, b] for batched, a, b in fingerprints_df.collect())
    assert (identical, unrelated, empty, short) == (1, 0, 1, 0)
    assert 0.2 < partial < 0.45


def test_edge_case_fingerprints_cover_full_text(odd_docs, no_docs):
    rows = odd_docs.select(
        "text", fingerprint("text"), anchors("text")["positions"]
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert len({tuple(row[1]) for row in rows}) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert all(
        len(text or "") - max(positions, default=0) < 2 * KMER - INNER
        for text, _, positions in rows
    )
    assert (
        find_shared_passages(odd_docs).isEmpty()
        and find_shared_passages(no_docs).isEmpty()
    )


def test_shared_passage_is_attributed_to_first_document(spark):
    passage = prose(0, 80)
    texts = {
        n: f"{prose(n, 10 * n)}{n}{passage}{n}{prose(50 + n)}" for n in range(1, 6)
    }
    matches = find_shared_passages(
        documents(spark, [*texts.items(), (9, prose(99))])
    ).collect()
    assert sorted((row.doc_id, row.origin_id) for row in matches) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    for doc_id, start, length, origin_id, origin_start in matches:
        assert (
            texts[doc_id][start : start + length]
            == texts[origin_id][origin_start : origin_start + length]
        )
        assert len(passage) - 2 * (KMER - INNER) <= length <= len(passage)
