import pytest

from reelmart.llm.tokenizer import Tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, prose, write_corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        (1, 0, 0),
        (2, None, None),
        (4, 1, 1),
        (4, 0, 0),
        (7, 1, 0),
        (7, 1, 0),
        (9, 1, 1),
        (None, 1, 1),
    ]
    leaked_text = prose("twice", 40)
    benchmark_items = [
        (10, leaked_text[:120]),
        (9, leaked_text),
        (9, "one"),
        (None, "two WORDS"),
        (3, None),
        (4, "?"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_ROWS, labels, benchmark_items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])
