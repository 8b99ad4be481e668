import pytest

from tastemill.llm import bpe
from tastemill.llm.inputs import PIECE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tastemill.llm.token_counts import PieceModel


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for (`doc_id`, `text`) DataFrames from a list of texts or a dict by ID."""

    def create_df(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return table("doc_id bigint, text string", rows)

    return create_df


@pytest.fixture(scope="session")
def codec():
    return bpe.BytePairCodec(get_tokenizer_path(WORD_BPE_FILE))


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel(get_tokenizer_path(PIECE_BPE_FILE))
