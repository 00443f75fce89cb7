import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.arrays import TokenizedTexts

TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from([*"ab\0é \n", "abcdefg"])).map("".join)
)


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_tokenization_matches_whitespace_split(texts):
    words_per_text = [(text or "").encode().split() for text in texts]
    expected = [word for words in words_per_text for word in words]
    words = TokenizedTexts(pa.array(texts, pa.string()))
    word_ids, unique_words = words.numbered()
    assert words.by_text.lengths.tolist() == list(map(len, words_per_text))
    assert words.spellings(np.arange(len(expected))).to_pylist() == expected
    assert unique_words.take(word_ids.values).to_pylist() == expected


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [word for text in texts for word in (text or "").encode().split()]
    hashes = TokenizedTexts(pa.array(texts, pa.string())).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (199 - position) for position in range(200)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes().tolist())) == 200
