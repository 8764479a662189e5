import os
from pathlib import Path

import pytest
import sentencepiece

from tierwise.llm.sentence_pieces import DEFAULT_MODEL, load_transducer


@pytest.fixture(scope="session")
def model_file() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="session")
def library(model_file):
    """Return the reference SentencePiece processor for the default model."""
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="session")
def transducer(spark):
    return load_transducer(spark)


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
