from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.batches import iter_chunk_slices
from reelmart.llm.tokenizer import Tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, encode_text, tokenizer_file

# Fragments likely to expose word-boundary bugs in pre-tokenization.
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0 　'sa1.é—の", "  ", "'re", "<|endoftext|>"]
)


def _encode_texts(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizers_library(tokenizer, texts):
    assert _encode_texts(tokenizer, texts) == [encode_text(text) for text in texts]


def test_encodes_long_words_and_long_whitespace_runs(tokenizer):
    texts = ["ab" * 200_000, " " * 300_000 + "x", "\n" * 5000, "語" * 9000]
    assert _encode_texts(tokenizer, texts) == [encode_text(text) for text in texts]


def test_alternate_tokenizer_has_its_own_token_ids_and_version(tokenizer):
    other_tokenizer = Tokenizer(tokenizer_file("word_bpe_49k.json"))
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert _encode_texts(other_tokenizer, texts) == [
        encode_text(text, "word_bpe_49k.json") for text in texts
    ]
    assert other_tokenizer.version != tokenizer.version


def test_chunks_cover_batch_and_only_last_text_may_exceed_size_limit():
    texts = pa.array(["", "a" * 7, "b" * 50, "", "c", "d" * 9, "e" * 9])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert len(chunks) > 2 and all(len("".join(chunk[:-1])) < 10 for chunk in chunks)
