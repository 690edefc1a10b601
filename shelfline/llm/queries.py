"""Predefined corpus queries: functions of ``(spark, data_dir)`` that run an operator with its standard parameters.

A ``..._SQL`` constant after a query holds the equivalent DuckDB SQL, and the tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from shelfline.llm import line_dedup, packing, quality_rules, sentence_pieces, simhash
from shelfline.llm.corpus import read_corpus_table, read_documents
from shelfline.llm.quality_classifier import quality_score, train_quality_model
from shelfline.llm.token_counts import count_tokens
from shelfline.llm.tokenizing import Tokenizer
from shelfline.llm.toxicity import toxicity_score, train_toxicity_model
from shelfline.llm.training import in_fold
from shelfline.workspace import make_scratch_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
WINDOW = 4096
END_ID = 2
SEGMENTATIONS = 3
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# (holdout fold, number of folds) for each classifier.
QUALITY_HOLDOUT = (2, 4)
TOXICITY_HOLDOUT = (0, 5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the labels of ``held_out`` documents."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(docs, is_holdout, quality_score(model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of ``held_out`` documents."""
    docs = read_documents(spark, data_dir)
    is_holdout = in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(docs, is_holdout, toxicity_score(model), TOXICITY_THRESHOLD)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over ``TOKEN_LIMIT``. The cache starts empty."""
    cache_path = make_scratch_path(spark, "token-counts")
    counts = count_tokens(
        read_documents(spark, data_dir), Tokenizer.load(TOKENIZER), cache_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics and whether it passes the quality rule vote."""
    verdicts = quality_rules.evaluate_quality(read_documents(spark, data_dir))
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return verdicts.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    docs = read_documents(spark, data_dir)
    pieces = packing.split_into_pieces(docs, Tokenizer.load(TOKENIZER), WINDOW, END_ID)
    checksummed = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(checksummed, WINDOW, packing.shard_count(docs))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's N-best segmentations with a 1-based ``rank``, and whether each round-trips exactly."""
    model = sentence_pieces.PieceModel.of(Tokenizer.load(PIECE_MODEL))
    segmentations = sentence_pieces.best_segmentations(
        read_documents(spark, data_dir), model, SEGMENTATIONS
    )
    return segmentations.withColumn("n_tokens", size("ids").cast("bigint"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in five or more sources."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT doc_id, source, text, string_split(text, E'\n') AS lines FROM documents
), contents AS (
    SELECT source, trim(unnest(lines), E' \t\f\r' || chr(11)) AS content FROM split
), boilerplate AS (
    SELECT coalesce(list(content), []) AS contents
    FROM (SELECT content FROM contents WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 5)
), cleaned AS (
    SELECT split.*,
           list_filter(lines, lambda line: NOT list_contains(contents, trim(line, E' \t\f\r' || chr(11)))) AS staying
    FROM split, boilerplate
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(staying, E'\n'), '') END AS text,
       coalesce(len(lines) - len(staying), 0) AS n_lines_removed
FROM cleaned"""


def _predict_holdout(
    docs: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
