import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfmill.llm import inputs
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def tokenizer():
    return inputs.load_byte_bpe()


@pytest.fixture(scope="session")
def library(tokenizer):
    """Load the same tokenizer with Hugging Face ``tokenizers``, the reference implementation."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="session")
def ids_of(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def rows(request):
    return request.param
