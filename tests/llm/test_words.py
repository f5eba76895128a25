import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import rows
from vitrine.llm.batches import slice_by_bytes
from vitrine.llm.sampling import bounded_sample
from vitrine.llm.words import tokenize_normalized, tokenize_whitespace

TEXTS = st.lists(st.text("ab é😀 \x1c\t\n\v\f\r", max_size=30), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_shingles_match_regex_split(texts):
    expected_tokens = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    tokens = tokenize_whitespace(pa.array(texts))
    assert tokens.counts.tolist() == list(map(len, expected_tokens))
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == sum(expected_tokens, [])

    shingles = [
        tuple(w[i : i + 3])
        for w in expected_tokens
        if w
        for i in range(max(len(w) - 2, 1))
    ]
    hashes = tokens.shingles(3).hashes.tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_normalized_tokens_ignore_case_and_punctuation_in_any_script():
    tokens = tokenize_normalized(pa.array(["Été,CHAUD!—東京 x_1", "?!"]))
    assert tokens.vocabulary.take(tokens.ids).to_pylist() == [
        "été",
        "chaud",
        "東",
        "京",
        "x",
        "1",
    ]
    assert tokens.counts.tolist() == [6, 0]


def test_slices_cover_batch_without_splitting_texts():
    texts = ["a" * 4, "", "b" * 25, "c" * 3, "d" * 3]
    chunks = [
        texts[row_slice] for row_slice in slice_by_bytes(pa.array(texts), size=10)
    ]
    assert len(chunks) == 3 and sum(chunks, []) == texts


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 900, 1, n), ["id"], 100)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 <= len(samples[0]) <= 100
    assert len(rows(bounded_sample(spark.range(30), ["id"], 100))) == 30
