import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dealvault.llm.queries import TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a function that encodes a whole text to reference token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
