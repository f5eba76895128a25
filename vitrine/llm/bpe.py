"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible, meaning that BPE would encode the pair's bytes as those two tokens. Each prefix of a
text therefore has a unique last token: the suffix token that is compatible with the last token
of the preceding prefix. An automaton lists the suffix tokens of each prefix, and the encoding is
recovered by backtracking through the stored last tokens. Merges are never applied explicitly.
"""

import json
import math
import os
import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from vitrine.llm.batches import as_lists, as_objects, as_structs, map_texts_with_setup
from vitrine.llm.words import concat_ranges

DEFAULT_FILE = "byte_bpe_50k.json"
# These limits bound memory use per task and don't affect results.
MAX_CACHE_ENTRIES = 2**19
SLICE_BYTES = 4 * 2**20
# Tokenizer settings required for this module to produce the same ids as the `tokenizers` library.
REQUIRED_SETTINGS = {
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "model": {"type": "BPE", "dropout": None, "ignore_merges": False},
}

# (left token, right token, merged token) tuples, ordered by rank.
Merges = list[tuple[int, int, int]]


class BytePairTokenizer:
    """Column functions for a byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Null text is treated as empty and produces no tokens. Texts are never truncated or padded.
    Special tokens in the input encode to their ids and decode back to the same text.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load and broadcast a tokenizer file, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`.

        Raises:
            ValueError: the file describes an unsupported tokenizer.
        """
        codec_args = _load_codec_args(
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        broadcast_args = spark.sparkContext.broadcast(codec_args)
        self._new_codec: Callable[[], _Codec] = lambda: _Codec(**broadcast_args.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids."""
        return map_texts_with_setup(
            lambda: self._new_codec().encode, text, "array<int>", SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._new_codec().decode, batches)

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded`."""
        schema = "ids array<int>, decoded string"
        return map_texts_with_setup(
            lambda: self._new_codec().round_trip, text, schema, SLICE_BYTES
        )


class _Codec:
    """Encodes and decodes batches inside a task."""

    def __init__(
        self,
        spellings: list[bytes],
        merges: Merges,
        specials: dict[str, int],
        pattern: str,
    ):
        self._spellings = pa.array([*spellings, b""], pa.binary())
        self._encoder = _PrefixEncoder(spellings, merges)
        self._specials = specials
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")
        self._pieces = regex.compile(pattern, regex.VERSION1).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch, splitting each distinct chunk and encoding each distinct piece once."""
        chunks = _split_before_spaces(texts)
        distinct_chunks = pc.dictionary_encode(chunks.values)
        pieces = self._split(distinct_chunks.dictionary)
        distinct_pieces = pc.unique(pieces.values).sort()

        special_tokens = pa.array(list(self._specials), pa.string())
        special_ids = pa.array(
            [[token] for token in self._specials.values()], pa.list_(pa.int32())
        )
        piece_ids = pa.concat_arrays(
            [special_ids, self._encoder.encode(distinct_pieces)]
        )
        indices = pc.index_in(
            pieces.values, pa.concat_arrays([special_tokens, distinct_pieces])
        )
        chunk_ids = _concat_lists(piece_ids.take(indices), pieces.offsets)
        return _concat_lists(chunk_ids.take(distinct_chunks.indices), chunks.offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = as_objects(pc.binary_join(as_lists(token_bytes, counts), b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return as_structs(ids=ids, decoded=self.decode(ids))

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Pre-tokenize each chunk into words, numbers, runs of symbols and special tokens."""
        is_word = as_objects(pc.match_substring_regex(chunks, r"^ ?\pL+$"))
        words = as_lists(chunks.filter(is_word), np.ones(is_word.sum(), int))
        words_first = pa.concat_arrays(
            [words, self._split_by_pattern(chunks.filter(~is_word))]
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return words_first.take(indices)

    def _split_by_pattern(self, chunks: pa.Array) -> pa.ListArray:
        masks = (
            as_objects(pc.match_substring(chunks, special))
            for special in self._specials
        )
        special_mask = reduce(
            np.logical_or, masks, np.zeros(len(chunks), bool)
        ).tolist()
        pieces, offsets = [], [0]
        for chunk, has_special in zip(as_objects(chunks), special_mask, strict=True):
            for part in self._special.split(chunk) if has_special else (chunk,):
                pieces += (
                    [part]
                    if has_special and part in self._specials
                    else self._pieces(part)
                )
            offsets.append(len(pieces))
        return as_lists(pa.array(pieces, pa.string()), np.diff(offsets))


class _LazyCache(dict):
    """A dict that computes and caches missing entries, with far less overhead than `lru_cache`."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        return self.setdefault(key, self._compute(key))


class _PrefixEncoder:
    """Dynamic programming BPE encoder, built on an automaton and a token compatibility check."""

    def __init__(self, spellings: list[bytes], merges: Merges):
        self._merges = merges
        self._pair_ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._ranks = [-1] * len(spellings)
        # A token is reachable only if BPE encodes its bytes as that same token.
        self._tokens = {
            text: token for token, text in enumerate(spellings) if len(text) == 1
        }
        for rank, (left, right, token) in enumerate(merges):
            parts_reachable = (
                spellings[left] in self._tokens and spellings[right] in self._tokens
            )
            if parts_reachable and self._stay_apart(left, right, before_rank=rank):
                self._ranks[token], self._tokens[spellings[token]] = rank, token
        self._states = {
            text[: n + 1] for text in self._tokens for n in range(len(text))
        }
        # State transitions and compatibility checks are computed lazily and cached.
        self._moves = _LazyCache(
            lambda state: _LazyCache(partial(self._advance, state))
        )
        self._may_follow = _LazyCache(
            lambda right: _LazyCache(partial(self._stay_apart, right=right))
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode sorted, distinct pieces as token ids, processing each shared prefix once."""
        for caches in (self._moves.values(), self._may_follow.values()):
            if sum(map(len, caches)) > MAX_CACHE_ENTRIES:
                for cache in caches:
                    cache.clear()
        sizes, last_bytes, end_indices = _distinct_prefixes(pieces)
        last_tokens, back_pointers = [], []
        # (transitions, last token, prefix index) for the current prefix and each shorter one.
        path = [(self._moves[b""], None, -1)] * (sizes.max(initial=0) + 1)
        for index, (size, byte) in enumerate(
            zip(sizes.tolist(), last_bytes, strict=True)
        ):
            transitions, suffix_tokens = path[size - 1][0][byte]
            for token, length, is_compatible in suffix_tokens:
                _, prev_token, prev_index = path[size - length]
                if length == size or is_compatible[prev_token]:
                    break
            path[size] = transitions, token, index
            last_tokens.append(token)
            back_pointers.append(prev_index)
        return _backtrack_tokens(
            np.array(back_pointers, int), np.array(last_tokens, np.int32), end_indices
        )

    def _advance(
        self, state: bytes, byte: int
    ) -> tuple[_LazyCache, list[tuple[int, int, _LazyCache]]]:
        """Advance the automaton by one byte, to the longest suffix that is a prefix of some token.

        Returns the new state's transitions and its suffix tokens, longest first.
        """
        text = state + bytes([byte])
        suffixes = [text[n:] for n in range(len(text)) if text[n:] in self._states]
        tokens = (
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        )
        candidates = [
            (token, length, self._may_follow[token]) for token, length in tokens
        ]
        return self._moves[suffixes[0]], candidates

    def _stay_apart(self, left: int, right: int, before_rank: float = math.inf) -> bool:
        """Return whether two tokens are compatible, meaning no merge crosses their boundary.

        Undoes both tokens' merges in reverse order. A cross-boundary merge takes precedence if it
        ranks before the one just undone. Ties go to the leftmost merge.
        """
        ranks = self._ranks
        while self._pair_ranks.get((left, right), math.inf) >= before_rank:
            if ranks[left] > ranks[right]:
                before_rank = ranks[left]
                left = self._merges[ranks[left]][1]
            elif ranks[right] >= 0:
                before_rank = ranks[right] + 1
                right = self._merges[ranks[right]][0]
            else:
                return True
        return False


def _distinct_prefixes(pieces: pa.Array) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Return each distinct prefix's length and last byte, and the prefix index of each full piece.

    The pieces must be sorted. Each contributes only the prefixes longer than its common prefix
    with the previous piece.
    """
    data, offsets = _as_bytes(pieces)
    lengths = np.diff(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    differs = (positions >= prev_lengths) | (
        data != data[np.arange(len(data)) - prev_lengths]
    )
    common_lengths = np.minimum.reduceat(
        np.where(differs, positions, len(data)), offsets[:-1]
    )
    is_new = positions >= np.repeat(common_lengths, lengths)
    return (
        positions[is_new] + 1,
        data[is_new].tobytes(),
        np.cumsum(lengths - common_lengths) - 1,
    )


def _backtrack_tokens(
    back_pointers: np.ndarray, last_tokens: np.ndarray, end_indices: np.ndarray
) -> pa.ListArray:
    """Follow back-pointers to recover the token ids of all prefixes in `end_indices` at once."""
    steps = []
    counts = np.zeros(len(end_indices), int)
    row_indices = np.arange(len(end_indices))
    prefixes = end_indices
    while len(row_indices):
        steps.append((row_indices, last_tokens[prefixes]))
        counts[row_indices] += 1
        predecessors = back_pointers[prefixes]
        row_indices = row_indices[predecessors >= 0]
        prefixes = predecessors[predecessors >= 0]
    ids = np.empty(counts.sum(), np.int32)
    list_ends = np.cumsum(counts)
    for offset_from_end, (row_indices, tokens) in enumerate(steps, 1):
        ids[list_ends[row_indices] - offset_from_end] = tokens
    return as_lists(ids, counts)


def _as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    joined = pc.binary_join(as_lists(texts.cast(pa.binary()), [len(texts)]), b"")[
        0
    ].as_py()
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    return np.frombuffer(joined, np.uint8), offsets


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split texts into chunks before each space that follows a visible ASCII character.

    No pre-tokenized piece spans such a boundary.
    """
    data, text_offsets = _as_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return as_lists(chunks, np.diff(np.searchsorted(bounds, text_offsets)))


def _concat_lists(lists: pa.ListArray, group_offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _load_codec_args(path: Path) -> dict:
    """Load `_Codec` arguments from a tokenizer file, as plain values any executor can unpickle."""
    config = json.loads(path.read_text(encoding="utf-8"))
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    mismatches = (
        (config[section] or {"type": None}).get(key, expected) != expected
        for section, settings in REQUIRED_SETTINGS.items()
        for key, expected in settings.items()
    )
    if (
        any(mismatches)
        or config["normalizer"]
        or any(" " in special for special in specials)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    token_bytes = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
    for token, token_id in (vocab | specials).items():
        token_bytes[token_id] = (
            token.encode() if token in specials else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return {
        "spellings": token_bytes,
        "merges": merges,
        "specials": specials,
        "pattern": _build_pretokenizer_pattern(),
    }


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in a tokenizer file to the bytes they represent.

    Visible Latin-1 characters map to themselves. Other bytes use consecutive code points from 256.
    """
    visible = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    remapped_bytes = (byte for byte in range(256) if chr(byte) not in visible)
    return visible | {
        chr(code_point): byte for code_point, byte in enumerate(remapped_bytes, 256)
    }


def _build_pretokenizer_pattern() -> str:
    """Build the regex that splits text into independently encoded pieces.

    `regex` supports a newer Unicode version than Arrow and `tokenizers`, so the letters and digits
    that only it recognizes are excluded from its character classes.
    """
    utf32_bytes = np.arange(sys.maxunicode + 1, dtype=np.uint32).tobytes()
    alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", utf32_bytes.decode("utf-32-le", "ignore"))
    )
    unsupported_chars = "".join(
        as_objects(alnum.filter(pc.invert(pc.utf8_is_alnum(alnum))))
    )
    code_points = np.array(list(map(ord, unsupported_chars)) or [sys.maxunicode])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    letter, digit = (
        rf"[\p{{{category}}}--[[^\x00-\xff]&&[{excluded_ranges}]]]" for category in "LN"
    )
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
