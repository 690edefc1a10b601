"""Tests for token counts against the reference tokenizer libraries, and for cache reuse."""

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfline.llm import queries, tokenizing
from shelfline.llm.plain_words import LETTERS, PlainWordEncoder
from shelfline.llm.token_counts import COUNTS, count_tokens
from shelfline.llm.tokenizing import Tokenizer
from shelfline.operators import joins
from shelfline.sources.snapshots import Replace, Snapshot
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_data_dir, records


def get_reference_encoder(tokenizer: Tokenizer):
    if tokenizer.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.usefixtures("as_if_large")
def test_tokenizers_sharing_a_cache_match_reference_counts(
    odd_docs, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    for name in (queries.TOKENIZER, "byte_bpe_50k.json", queries.PIECE_MODEL):
        tokenizer = Tokenizer.load(name)
        encode = get_reference_encoder(tokenizer)
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in EDGE_CASE_ROWS
        ]
        assert tokenizer.ignores_spacing == (name == queries.TOKENIZER)
        assert_same_rows(count_tokens(odd_docs, tokenizer, str(tmp_path)), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, no_docs, tmp_path
):
    cache_dir = str(tmp_path)
    assert count_tokens(no_docs, tokenizer, cache_dir).collect() == []
    count_tokens(
        documents(spark, enumerate(["a b", " a\n\tb ", "a b", "c"])),
        tokenizer,
        cache_dir,
    )
    snapshot = Snapshot.latest(spark, cache_dir)
    assert_same_rows(snapshot.read(COUNTS).select("n_tokens"), [(2,), (1,)])

    # Negate the cached counts to distinguish cache hits from newly computed results.
    snapshot.commit(
        {
            COUNTS: Replace(
                snapshot.read(COUNTS).withColumn("n_tokens", -col("n_tokens"))
            )
        }
    )
    new_docs = documents(spark, [(7, "a  b"), (8, "x y z")])
    for _ in range(2):
        assert_same_rows(
            count_tokens(new_docs, tokenizer, cache_dir), [(7, 4, -2), (8, 5, 3)]
        )
    latest = Snapshot.latest(spark, cache_dir)
    assert (latest.version, latest.read(COUNTS).count()) == (snapshot.version + 2, 3)


def test_cached_word_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    cached_encoder = tokenizer.encoder()
    reference_encoder = get_reference_encoder(tokenizer)
    fragments = (
        st.sampled_from([*" \n\x0b\x1c\u0301~Σ", "'s", "the", "<|endoftext|>"])
        | st.text()
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(fragments).map("".join), max_size=4))
    def assert_encodings_match(texts):
        assert cached_encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(reference_encoder, texts)
        )

    assert_encodings_match()


def test_plain_word_encoder_matches_reference_ids(tokenizer):
    rng = random.Random(1)
    alphabets = [LETTERS, "etaoinshr", "aab", "éèe"]
    stems = [
        "".join(rng.choices(rng.choice(alphabets), k=1 + i % 32)) for i in range(9000)
    ]
    words = [stem + rng.choice(["", ".", ","]) for stem in stems]
    encoded = PlainWordEncoder(
        tokenizers.Tokenizer.from_buffer(tokenizer.content)
    ).encode(pa.array(words))
    assert encoded.to_pylist() == list(map(get_reference_encoder(tokenizer), words))


def test_query_flags_documents_over_token_limit(spark, tokenizer):
    data_dir = get_data_dir("sf0.001")
    encode = get_reference_encoder(tokenizer)
    texts = {row["doc_id"]: row["text"] for row in records(data_dir, "documents")}
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [(*row, row[2] > 2048) for row in expected_counts],
    )
