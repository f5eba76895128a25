"""What makes two texts near duplicates, and the sketches that stand in for a text."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, least

from vitrine.llm.batches import as_structs, map_texts, slice_by_bytes, sanitize_text
from vitrine.llm.words import sorted_distinct, tokenize_whitespace

MAX_ROOT_DEPTH = 10
PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and ASCII-lowercased;
    a shorter text is a single shingle. Shingles are compared by 64-bit hash. The LSH forest has
    `trees` trees and a false negative rate of at most `miss_rate` at the threshold, and far lower
    for more similar pairs. Buckets with more than `region_size` texts are split on a longer prefix.
    """

    percent: int = 80
    shingle_words: int = 5
    trees: int = 24
    miss_rate: float = 1e-4
    region_size: int = 8

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.root_depth < 1:
            raise ValueError(
                f"{self.trees} trees can't find pairs at {self.percent} percent"
            )

    @property
    def root_depth(self) -> int:
        """The longest signature prefix that matching texts share in some tree, within `miss_rate`."""
        min_recall_per_tree = 1 - self.miss_rate ** (1 / self.trees)
        depth = math.log(min_recall_per_tree, min(self.percent, 99) / 100)
        return min(int(depth), MAX_ROOT_DEPTH)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set's `size`, `fingerprint` and MinHash signature.

        The signature keeps two bytes of each minimum, one in `high` and one in `low`.
        """
        return_type = "size bigint, fingerprint binary, high binary, low binary"
        return map_texts(self._sketch, text, return_type)

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set as an array of hashes."""

        def hash_shingles(texts: pa.Array) -> pa.Array:
            shingle_sets = [shingles.view(np.int64) for shingles in self._sets(texts)]
            return pa.array(shingle_sets, pa.list_(pa.int64()))

        return map_texts(hash_shingles, text, "array<bigint>")

    def parity(self, text: Column | str) -> Column:
        """Return a bitmap in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020)."""

        def build_bitmaps(texts: pa.Array) -> pa.Array:
            num_bits = 64 * PARITY_WORDS
            bit_indices = (
                (shingles >> 32).astype(np.int64) % num_bits
                for shingles in self._sets(texts)
            )
            bitmaps = [
                np.packbits(np.bincount(indices, minlength=num_bits) % 2)
                for indices in bit_indices
            ]
            return pa.array(
                [bitmap.view(np.int64) for bitmap in bitmaps], pa.list_(pa.int64())
            )

        return map_texts(build_bitmaps, text, "array<bigint>")

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes sharing `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def may_link(self) -> Column:
        """Prefilter pairs on `size`, `parity`, `other_size` and `other_parity`.

        There are no false negatives: two sets differ in at least as many shingles as their bitmaps
        differ in bits.
        """
        size = col("size")
        other_size = col("other_size")
        hamming_terms = (
            f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS)
        )
        max_overlap = least(
            size, other_size, (size + other_size - expr("+".join(hamming_terms))) / 2
        )
        return self.is_enough(max_overlap, size, other_size)

    def shared_shingles(self, text: Column | str, other_text: Column | str) -> Column:
        """Return the intersection size of two texts' full shingle sets."""

        def count_overlap(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
            counts = [
                len(np.intersect1d(*set_pair, assume_unique=True))
                for chunk in slice_by_bytes(texts)
                for set_pair in zip(
                    self._sets(texts[chunk]),
                    self._sets(other_texts[chunk]),
                    strict=True,
                )
            ]
            return pa.array(counts, pa.int64())

        return arrow_udf(count_overlap, "bigint")(
            sanitize_text(text), sanitize_text(other_text)
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles = tokenize_whitespace(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        end_offsets = np.searchsorted(
            shingles.owners, np.arange(len(texts)), side="right"
        )
        return [
            sorted_distinct(hashes)
            for hashes in np.split(shingles.hashes, end_offsets)[:-1]
        ]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        hashes = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        minhashes = np.zeros(
            (len(shingle_sets), self.trees * self.root_depth), np.uint32
        )
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = (
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(minhashes.shape[1])
        )
        minhashes[non_empty] = np.transpose(
            [np.minimum.reduceat(hashes * m, offsets) for m in multipliers]
        )
        return as_structs(
            size=sizes,
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            high=pa.array(map(bytes, (minhashes >> 8).astype(np.uint8)), pa.binary()),
            low=pa.array(map(bytes, minhashes.astype(np.uint8)), pa.binary()),
        )
