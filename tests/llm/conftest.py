import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from earshot.llm.jobs import TOKENIZER_FILE, load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the same tokenizer with the `tokenizers` library as a reference implementation."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
