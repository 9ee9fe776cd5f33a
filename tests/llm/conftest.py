"""Fixtures for the tokenizer files and the generated corpus."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    directory = os.environ.get("TOKENIZER_DIR")
    if not directory:
        pytest.fail("Set TOKENIZER_DIR to the folder of tokenizer files", pytrace=False)
    return directory


@pytest.fixture(scope="session")
def corpus(tables: str) -> dict[int, str]:
    """Return the text of each generated document, keyed by ``doc_id``."""
    documents = pq.read_table(f"{tables}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
