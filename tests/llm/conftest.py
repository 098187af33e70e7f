import os

import pytest
from tokenizers import Tokenizer

from hearthbook.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of vocabulary files.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that runs the tokenizer library directly on the full text."""
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
