import pytest
from tokenizers import Tokenizer

from cardtide.llm.documents import read_table
from cardtide.llm.tokenizer import read_definition
from tests.llm.corpus import EDGE_CASE_ROWS, read_rows, write_documents


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes (doc_id, text) rows to a new data directory."""
    return lambda documents: write_documents(
        tmp_path_factory.mktemp("corpus"), documents
    )


@pytest.fixture
def docs_of(spark, folder_of):
    return lambda documents: read_table(spark, folder_of(documents))


@pytest.fixture(scope="session")
def mixed_rows(small_sample_dir):
    """Return the sample documents combined with the edge-case rows."""
    return [
        (doc_id + 100, text) for doc_id, text in read_rows(small_sample_dir)
    ] + EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows) -> str:
    return write_documents(tmp_path_factory.mktemp("mixed"), mixed_rows)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("none"), [])


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_definition())


@pytest.fixture(scope="session")
def ids_of(library):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
