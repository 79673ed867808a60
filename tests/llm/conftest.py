import pytest
from tokenizers import Tokenizer

from boxledger.llm.jobs import BYTE_BPE_FILE
from boxledger.llm.tokens import Vocabulary, tokenizer_file

END_ID = 2


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(tokenizer_file(BYTE_BPE_FILE), END_ID)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_BPE_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        END_ID
    ]
