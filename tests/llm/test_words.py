import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from signalframe.llm.frames import slice_batches
from signalframe.llm.words import TokenizedTexts, sequence_hashes
from tests.llm.corpus import split_into_words

TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x0b\x1c 😀", max_size=12), min_size=2, max_size=6
)


@given(TEXTS, st.booleans())
def test_tokenization_matches_regex_reference(texts, lowercase):
    tokenized = TokenizedTexts(pa.array(texts, pa.string())[1:], lowercase)
    expected = [split_into_words(text, lowercase) for text in texts[1:]]
    all_words = sum(expected, [])
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spaced()[0].decode() == "".join(f"{word} " for word in all_words)
    assert (
        len(set(zip(all_words, tokenized.hashes())))
        == len(set(all_words))
        == len(set(tokenized.hashes()))
    )


def test_sequence_hashes_match_iff_sequences_are_equal():
    letters = np.random.default_rng(0).choice(list("abc"), 300).tolist()
    spans = [
        (start, start + width)
        for width in (1, 2, 5)
        for start in range(300 - width + 1)
    ]
    hashes = sequence_hashes(
        TokenizedTexts(pa.array([" ".join(letters)])).hashes(), *np.array(spans).T
    )
    sequences = ["".join(letters[start:end]) for start, end in spans]
    assert len(set(zip(sequences, hashes))) == len(set(sequences)) == len(set(hashes))


def test_slice_batches_does_not_split_texts():
    texts = ["a" * 4, None, "b" * 25, "", "c" * 3, "d" * 9]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert len(slices) == 3 and sum(slices, []) == texts
