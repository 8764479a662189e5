import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tierwise.llm.batches import iter_slices
from tierwise.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("ab \n\t\x0b\x1c\x00é 😀", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    tokenized = TokenizedTexts.of(pa.array(["cut off", *texts])[1:])
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert words == [word for text in texts for word in plain.words(text)]
    assert tokenized.counts().tolist() == [len(plain.words(text)) for text in texts]
    for word_ids in (tokenized.codes().tolist(), tokenized.hashes().tolist()):
        assert len(set(zip(words, word_ids))) == len(set(words)) == len(set(word_ids))


def test_long_word_hash_depends_on_every_position():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert (
        len(np.unique(TokenizedTexts.of(pa.array([*variants, *variants])).hashes()))
        == 100
    )


def test_slices_cover_all_texts_and_exceed_size_limit_by_at_most_one_text():
    sizes = [3, 0, 50, 4, 4, 4, 0, 9, 1]
    slices = list(iter_slices(pa.array(["x" * size for size in sizes]), 10))
    assert [size for text_slice in slices for size in sizes[text_slice]] == sizes
    assert all(
        sum(sizes[text_slice]) - max(sizes[text_slice]) <= 10 for text_slice in slices
    )
