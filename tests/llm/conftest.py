import pytest
from tokenizers import Tokenizer

from pricetrail.llm.queries import TOKENIZER
from pricetrail.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_file):
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
