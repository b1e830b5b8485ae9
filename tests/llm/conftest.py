import pytest
from tokenizers import Tokenizer

from tableferry.frames import local_frame
from tableferry.llm.encoding import resolve_tokenizer_path
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES


@pytest.fixture
def documents(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames with extra columns that collide with operator column names."""

    def build_documents(rows, schema: str = "doc_id BIGINT, text STRING"):
        conflicting_columns = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        return (
            local_frame(spark, rows, schema)
            .coalesce(3)
            .selectExpr("*", *conflicting_columns)
        )

    return build_documents


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that converts a full text to token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
