import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents
from wardlake.llm.jobs import EOS_TOKEN_ID, WORD_VOCABULARY
from wardlake.llm.tokens import Vocabulary, vocabulary_path


@pytest.fixture
def odd_docs(scattered) -> DataFrame:
    return documents(scattered, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, vocabulary_path(WORD_VOCABULARY), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def library_ids():
    """A reference encoder that tokenizes the full text with the `tokenizers` library and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    )
