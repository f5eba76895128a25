"""Tokenize batches of text into flat arrays to avoid per-token Python overhead."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vitrine.llm.batches import as_objects

# Fibonacci hashing constant (odd, 2^64 / golden ratio), used to mix a hash across all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Token n-grams as parallel arrays of hash, source text index and first token offset."""

    hashes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class TokenizedTexts(NamedTuple):
    """A batch's tokens in order, encoded as `ids` into `vocabulary`, with `counts` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first token."""
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Return the source text index of each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, stable across batches."""
        return hash_values(self.vocabulary)[self.ids]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as arrays of text index, token id and term frequency."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, frequencies = np.unique(
            self.owners() * vocab_size + self.ids, return_counts=True
        )
        return pairs // vocab_size, pairs % vocab_size, frequencies

    def shingles(self, n: int) -> Shingles:
        """Return all shingles of `n` tokens. A shorter, non-empty text yields one shingle."""
        padded = np.zeros(len(self.ids) + (len(self.counts) + 1) * n, np.uint64)
        padded[np.arange(len(self.ids)) + self.owners() * n] = self.hashes()
        ngram_counts = np.maximum(self.counts - n + 1, self.counts > 0)
        offsets = concat_ranges(self.starts(), ngram_counts)
        text_ids = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        return Shingles(
            hash_ngrams(padded, n)[offsets + text_ids * n], text_ids, offsets
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace, preserving case and punctuation."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    is_blank = pc.equal(pc.list_element(token_lists, 0), "").to_numpy(
        zero_copy_only=False
    )
    tokens = token_lists.flatten()
    encoded = pc.dictionary_encode(
        tokens.filter(pc.not_equal(tokens, "")) if is_blank.any() else tokens
    )
    counts = pc.list_value_length(token_lists).to_numpy().astype(np.int64) - is_blank
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric tokens. Each Han or kana character is its own token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " "
    )
    cjk_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    return tokenize_whitespace(
        pc.replace_substring_regex(normalized, cjk_pattern, r" \0 ")
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = as_objects(values.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of `n` hashes into one n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        ngram_hashes += hashes[offset : offset + count]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
