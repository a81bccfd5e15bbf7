import pytest
from tokenizers import Tokenizer

from signalyard.llm.queries import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def corpus_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")
