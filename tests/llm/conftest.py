import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfline.llm.queries import TOKENIZER
from shelfline.llm.tokenizing import Tokenizer
from shelfline.workspace import checkpoint
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge-case documents, with extra columns whose names collide with those the operators use."""
    return checkpoint(
        documents(spark, EDGE_CASE_ROWS).select(
            "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
        )
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs) -> DataFrame:
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load(TOKENIZER)
