import hashlib
import json
import os
import random
import sys
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import run_sql
from tests.support import rows
from vitrine.llm.bpe import DEFAULT_FILE, BytePairTokenizer
from vitrine.llm.queries import token_digests

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer(spark)


def assert_token_ids_match(documents, tokenizer, reference_tokenizer, texts):
    actual = rows(documents(texts).select("doc_id", tokenizer.encode("text")))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [
        text
        for text, (_, ids), encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_encode_matches_reference_on_edge_cases(documents, tokenizer, library):
    rng = random.Random(2)
    fragments = [
        *"aab  \n\n\t\r0.=-é😀語  \x85\x1c\0",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5_000)]
    texts += [char * count for char in "a=-. 0\n" for count in (*range(1, 70), 20_001)]
    assert_token_ids_match(documents, tokenizer, library, texts)


def test_unicode_letter_and_digit_boundaries_match_reference(
    documents, tokenizer, library
):
    chars = [
        chr(code)
        for code in range(0, sys.maxunicode // 5, 3)
        if not 0xD800 <= code < 0xE000
    ]
    texts = ["".join(f"{char}'s" for char in chars[n::500]) for n in range(500)]
    assert_token_ids_match(documents, tokenizer, library, texts)


def test_encode_never_emits_tokens_unreachable_by_merges(spark, documents, tmp_path):
    config = json.loads((TOKENIZER_DIR / DEFAULT_FILE).read_text(encoding="utf-8"))
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["c", "c"],
        ["cc", "c"],
        ["ab", "ab"],
    ]
    tokens = [*list(config["model"]["vocab"])[:256], *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    texts = [
        "".join(random.Random(seed).choices("abc", k=seed % 12)) for seed in range(500)
    ]
    tokenizers = BytePairTokenizer(spark, str(path)), Tokenizer.from_file(str(path))
    assert_token_ids_match(documents, *tokenizers, texts)


def test_decode_matches_reference_on_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randrange(9))
        for _ in range(2_000)
    ]
    df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1]]), "n int, ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", ""]
    assert rows(df.select("n", tokenizer.decode("ids"))) == list(enumerate(expected))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_token_digests_cover_full_text_of_every_document(spark, text_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    docs = run_sql("SELECT doc_id, coalesce(text, '') FROM documents", text_dir)
    assert Counter(rows(token_digests(spark, text_dir))) == Counter(
        build_expected_row(*r) for r in docs
    )
