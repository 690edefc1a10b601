"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Every stage except the
last preserves its input columns, so the pipeline can be resumed from any persisted intermediate result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfline.functions.columns import named, unique_column_name
from shelfline.llm import line_dedup, packing, quality_rules, simhash, toxicity
from shelfline.llm.corpus import read_corpus_table, read_documents
from shelfline.llm.queries import (
    END_ID,
    TOKENIZER,
    TOXICITY_THRESHOLD,
    TOXICITY_HOLDOUT,
    WINDOW,
)
from shelfline.llm.tokenizing import Tokenizer
from shelfline.llm.training import in_fold
from shelfline.workspace import make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop the documents it scores as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return docs.filter(
        toxicity.toxicity_score(toxicity.train_toxicity_model(docs, labels))
        < TOXICITY_THRESHOLD
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule-based quality filter, including null, empty and very short texts."""
    return quality_rules.filter_by_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. No documents are dropped.

    Texts duplicated in full across many sources are left for the next stage; otherwise every copy would be emptied.
    """
    cleaned = line_dedup.remove_boilerplate(
        docs, spare_copies=True, count=unique_column_name(docs, "n_lines_removed")
    )
    return cleaned.withColumn("n_chars", length("text").cast("bigint")).select(
        *map(named, docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their chunks with token ids and positions in the packed sequences."""
    return packing.pack_documents(docs, Tokenizer.load(TOKENIZER), WINDOW, END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
