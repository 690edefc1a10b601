"""Tests for n-best segmentation against brute force and the SentencePiece library, and for lossless round trips."""

import random
import struct
from functools import cache

import pytest
import sentencepiece

from shelfline.llm import queries
from shelfline.llm.sentence_pieces import (
    SPACE_MARK,
    PieceModel,
    best_segmentations,
    decode,
    piece_scores,
)
from shelfline.llm.tokenizing import Tokenizer, token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, get_data_dir


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_proto=Tokenizer.load(queries.PIECE_MODEL).content
    )


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.of(Tokenizer.load(queries.PIECE_MODEL))


def paths_by_text(
    spark, model: PieceModel, texts: list[str], n: int
) -> dict[str, list]:
    paths = sorted(
        best_segmentations(documents(spark, enumerate(texts)), model, n).collect()
    )
    return {
        text: [path for path in paths if path.doc_id == doc_id]
        for doc_id, text in enumerate(texts)
    }


def build_unigram_model(
    scores: dict[str, float], byte_fallback: bool = True
) -> Tokenizer:
    """Build a tokenizer from a synthetic unigram model serialized as a SentencePiece protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = encode_field(3, b"\x20\x00")
    return Tokenizer("sentencepiece", b"".join(pieces) + trainer_spec + normalizer_spec)


@pytest.mark.parametrize("n", [1, 2, 12])
def test_n_best_scores_match_brute_force(spark, model, processor, n):
    scores = piece_scores(processor)
    vocab = {
        processor.id_to_piece(i).replace(SPACE_MARK, " "): scores[i]
        for i in range(259, len(scores))
    }

    @cache
    def enumerate_scores(text: str) -> list[float]:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in vocab
        ]
        return (
            [
                vocab[prefix] + rest
                for prefix in prefixes
                for rest in enumerate_scores(text[len(prefix) :])
            ]
            if text
            else [0.0]
        )

    texts = [
        "a",
        "7",
        "unrelated",
        "to be or not",
        "an an an an",
        "aaaaaaaaaa",
        "  é  x ",
        "日本語 ok",
    ]
    for text, paths in paths_by_text(spark, model, texts, n).items():
        assert [path.score for path in paths] == pytest.approx(
            sorted(enumerate_scores(f" {text}"))[::-1][:n], abs=1e-4
        )
        assert [path.score for path in paths] == pytest.approx(
            [scores[path.ids].sum() for path in paths], abs=1e-4
        )
        assert len({tuple(path.ids) for path in paths}) == len(paths)
        assert {processor.decode(path.ids) for path in paths} == {text}


def test_unigram_n_best_matches_sentencepiece(spark):
    rng = random.Random(1)
    pieces = [
        "▁",
        *"abcdef",
        "▁a",
        "▁d",
        "ab",
        "bc",
        "cd",
        "de",
        "ef",
        "abc",
        "▁ab",
        "def",
        "fa",
        "▁fa",
    ]
    tokenizer = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    reference = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    texts = ["abcdef", "abc def", "fa  bcde", "ab?é\ndef"]
    for text, paths in paths_by_text(spark, PieceModel.of(tokenizer), texts, 5).items():
        assert [path.ids for path in paths] == reference.nbest_encode_as_ids(text, 5)
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.of(build_unigram_model({"▁": -1.5}, byte_fallback=False))


def test_edge_case_segmentations_decode_to_original_text(model, odd_docs, no_docs):
    paths = best_segmentations(odd_docs, model, 3).select(
        "doc_id", "rank", decode(model, "ids"), "round_trip"
    )
    expected = [
        (doc_id, rank, text or "", True)
        for doc_id, text in EDGE_CASE_ROWS
        for rank in ([1, 2, 3] if text else [1])
    ]
    # The whitespace-only text has only two segmentations.
    assert_same_rows(
        paths, [row for row in expected if not (row[2].isspace() and row[1] == 3)]
    )
    assert best_segmentations(odd_docs.filter("doc_id = 0"), model, 3).collect() == [
        (0, 1, 0.0, [], True)
    ]
    assert best_segmentations(no_docs, model, 3).collect() == []


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, model, processor):
    encoded = [
        processor.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    lead_byte_id = processor.piece_to_id("<0xF0>")
    df = spark.createDataFrame(
        zip([*encoded, None, [None, -1, 10**6], [lead_byte_id]]), "ids array<int>"
    )
    expected = [*map(processor.decode, encoded), None, "⁇  ⁇  ⁇ ", "\ufffd"]
    assert [row[0] for row in df.select(decode(model, "ids")).collect()] == expected


def test_token_ids_match_sentencepiece_encoding(odd_docs, processor):
    rows = odd_docs.select(
        "text", token_ids(Tokenizer.load(queries.PIECE_MODEL))
    ).collect()
    assert [ids for _, ids in rows] == [
        processor.encode(text or "") for text, _ in rows
    ]


def test_query_ranks_segmentations_per_document(spark):
    rows = (
        queries.piece_segmentations(spark, get_data_dir("sf0.001"))
        .drop("ids")
        .collect()
    )
    assert len({row.doc_id for row in rows}) == 200 and all(
        row.round_trip for row in rows
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.doc_id, -row.score, row.rank)
    )
