import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from eventkeep.llm.text import to_code_points, iter_batch_slices, hash_words

TEXTS = st.lists(
    st.text("abAZé😀\x00 \t\n\x0b\x1c", max_size=60), min_size=1, max_size=6
)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n, fold_case):
    ngram_hashes = hash_words(to_binary_array(texts), fold_case).ngrams(n)
    pairs = set()
    for text, hashes in zip(texts, ngram_hashes, strict=True):
        words = (text.encode().lower() if fold_case else text.encode()).split()
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        pairs |= set(zip(ngrams, hashes.tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


def test_word_hash_depends_on_last_byte_at_any_length():
    texts = [" ".join("a" * size + suffix for size in range(70) for suffix in "bc")] * 2
    first, second = hash_words(to_binary_array(texts))
    assert len(set(first)) == 140 and np.array_equal(first, second)


def test_to_code_points_decodes_utf8_and_replaces_invalid_bytes():
    code_points = to_code_points(pa.array(["é😀".encode(), b"", b"\xff"]))
    assert [points.tolist() for points in code_points] == [
        [0xE9, 0x1F600],
        [],
        [0xFFFD],
    ]


def test_slices_cover_batch_without_splitting_texts():
    texts = to_binary_array(["x" * 100_000] * 9 + ["x" * 2_000_000, ""])
    chunks = [texts[batch_slice] for batch_slice in iter_batch_slices(texts)]
    assert len(chunks) > 3 and pa.concat_arrays(chunks) == texts
