import base64
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from morrow.llm.bpe import DEFAULT_RANKS_FILE, Tokenizer
from morrow.llm.pretokens import PATTERN


@pytest.fixture(scope="session")
def sample_rows(study_dir) -> list[tuple]:
    """Load the sample corpus as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{study_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def library_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
