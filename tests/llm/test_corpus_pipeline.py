"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pytest

import corpus_pipeline
from shelfline.llm.packing import ID_TYPE
from shelfline.sources.tables import table_path
from shelfline.workspace import checkpoint
from tests.llm.corpora import labels, prose, spoiled
from tests.llm.test_classifiers import insulting
from tests.llm.test_token_counts import get_reference_encoder

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines_removed string"
BOILERPLATE_LINE = "Subscribe to our newsletter."
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(60)} | {None: prose(60)}
TOXIC_DOCS = {doc_id: insulting(doc_id) for doc_id in range(100, 130)}
LOW_QUALITY_DOCS = {doc_id: spoiled(doc_id) for doc_id in range(200, 215)} | {
    220: None,
    221: "",
    222: "Too short.",
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: CLEAN_DOCS[1].lower()} | dict.fromkeys(
    range(310, 317), CLEAN_DOCS[30]
)


def write_corpus(spark, data_dir: str, texts: list[tuple]) -> None:
    rows = [
        (doc_id, text, None, f"site {i % 7}", None, "mine")
        for i, (doc_id, text) in enumerate(texts)
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        table_path(data_dir, "documents")
    )
    label_rows = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id, _ in texts]
    labels(spark, "toxic", label_rows).write.parquet(table_path(data_dir, "labels"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path, tokenizer):
    with_boilerplate = {
        doc_id: f"{CLEAN_DOCS[doc_id]}\n{BOILERPLATE_LINE}" for doc_id in range(20)
    }
    write_corpus(
        spark,
        str(tmp_path),
        [
            *(
                CLEAN_DOCS
                | with_boilerplate
                | TOXIC_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
            ).items(),
            (59, CLEAN_DOCS[59]),
        ],
    )
    docs = input_df = spark.read.parquet(table_path(str(tmp_path), "documents"))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_by_stage = [
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS,
        CLEAN_DOCS | DUPLICATE_DOCS,
        CLEAN_DOCS | DUPLICATE_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected_docs in zip(
        cleaning_stages, expected_by_stage, strict=True
    ):
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs.collect()} == set(expected_docs)

    assert all(
        (row.text, row.n_chars, row[-1])
        == (CLEAN_DOCS[row.doc_id], len(row.text), "mine")
        for row in docs.collect()
    )
    pieces = pack(spark, docs, str(tmp_path)).collect()
    encode = get_reference_encoder(tokenizer)
    assert len(pieces) == len(CLEAN_DOCS)
    assert all(
        np.frombuffer(piece.ids, ID_TYPE).tolist()
        == [*encode(CLEAN_DOCS[piece.doc_id]), 2]
        for piece in pieces
    )


def test_short_documents_are_not_deduplicated_after_boilerplate_removal(
    spark, tmp_path
):
    bodies = {doc_id: prose(doc_id, 15) for doc_id in range(14)}
    passage = prose(1000, 900)
    write_corpus(
        spark,
        str(tmp_path),
        [(doc_id, f"{passage}\n{body}") for doc_id, body in bodies.items()],
    )
    docs = spark.read.parquet(table_path(str(tmp_path), "documents"))
    stripped_df = checkpoint(
        corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path))
    )
    deduped_rows = corpus_pipeline.drop_near_duplicates(
        spark, stripped_df, str(tmp_path)
    ).collect()
    assert (
        sum(passage in row.text for row in stripped_df.collect()),
        len(deduped_rows),
    ) == (0, len(bodies))
    assert {row.doc_id: row.text for row in deduped_rows} == bodies


@pytest.mark.parametrize("texts", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_corpus_without_text_produces_no_sequences(spark, tmp_path, texts):
    write_corpus(spark, str(tmp_path), texts)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
