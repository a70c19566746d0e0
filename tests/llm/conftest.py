import pytest
import tiktoken

from candlewick.llm.pre_tokens import SPLIT_PATTERN
from candlewick.llm.queries import RANK_FILE
from candlewick.llm.vocabularies import read_ranks, resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def encode_whole(ranks):
    """Return a reference encoder that tokenizes a text with tiktoken, without chunking."""
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")
