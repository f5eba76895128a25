"""Flag documents that contain benchmark questions or answers.

Benchmark items are indexed, and every passage of every document is run as a query. Terms are word
bigrams, ignoring case and punctuation: unigrams are too common to distinguish a copy from text on
the same topic. The corpus is read once and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    xxhash64,
)

from vitrine.llm.batches import (
    as_lists,
    as_structs,
    map_texts_with_setup,
    sanitize_text,
)
from vitrine.llm.decontamination.wand import InvertedIndex
from vitrine.llm.words import TokenizedTexts, hash_ngrams, tokenize_normalized
from vitrine.operators.profiling import total
from vitrine.scratch import stage

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
TERM_WORDS = 2
# Long items are indexed in chunks. Passages overlap by one chunk, so a copied chunk is always
# fully contained in at least one passage.
TERMS_PER_CHUNK = 32
PASSAGE_STRIDE = 64
NGRAM_WORDS = 4
LEAK_SCHEMA = (
    "item_id bigint, score double, question_overlap double, answer_overlap double"
)
LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"item_id": pa.int64()}
        | dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64())
    )
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    A candidate is retrieved if its BM25 score, relative to a full copy, is at least `min_score`.
    The overlap of a question or answer is the fraction of its words covered by 4-grams found in or
    near the passage. The parts that reach `min_overlap` must together match `min_words` words, or
    the entire item. A match of `min_words` consecutive words counts regardless of score or overlap.

    Each pass over the corpus broadcasts an index of about `max_index_words` words. Larger
    benchmarks take multiple passes and produce the same result.
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    min_words: int = 13
    max_index_words: int = 2_000_000


def find_leaks(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add or replace a `leaks` column listing the items found anywhere in each row's `text`.

    `items` has an integer `item_id`, `question` and `answer`. Each leak has `item_id`, `score`,
    `question_overlap` and `answer_overlap`. The array is sorted by those fields, and is empty for
    clean, empty or null text. A null question or answer is treated as empty and has a null overlap.
    Items are deduplicated, and those under four words are too short to rule out a chance match.
    """
    items = stage(_tokenize_items(items))
    postings = stage(_build_bm25_postings(items))
    total_words = items.agg(total(array_size("words"))).first()[0]
    num_passes = total_words // rules.max_index_words + 1

    annotated_docs = documents.withColumn(
        "leaks", array().cast(f"array<struct<{LEAK_SCHEMA}>>")
    )
    for pass_index in range(num_passes):
        in_shard = pmod(xxhash64("item"), lit(num_passes)) == pass_index
        shard_leaks = _search(items.filter(in_shard), postings.filter(in_shard), rules)
        # Stage between passes so that a task never holds two indexes at once.
        annotated_docs = stage(annotated_docs) if pass_index else annotated_docs
        annotated_docs = annotated_docs.withColumn(
            "leaks", sort_array(concat("leaks", shard_leaks))
        )
    return annotated_docs


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a question and an answer.

    The answer is the text after the last question mark, or the last sentence if there is none.
    """
    pattern = r"(?s)^(.*\?|.*[.!\n](?=\s+\S)|.*)(.*)"
    question, answer = (regexp_extract("text", pattern, group) for group in (1, 2))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate items and add a surrogate key, hashed `words` and `terms`, and question length."""

    @arrow_udf("question_words bigint, words array<bigint>, terms array<bigint>")
    def hash_words(questions: pa.Array, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        terms = words.shingles(TERM_WORDS)
        term_counts = np.bincount(terms.owners, minlength=len(texts))
        return as_structs(
            question_words=tokenize_normalized(questions).counts,
            words=as_lists(words.hashes().view(np.int64), words.counts),
            terms=as_lists(terms.hashes.view(np.int64), term_counts),
        )

    hashed = hash_words(
        sanitize_text("question"), sanitize_text(concat_ws(" ", "question", "answer"))
    )
    return (
        items.selectExpr("bigint(item_id)", "question", "answer")
        .distinct()
        .withColumns({"item": monotonically_increasing_id(), "hashed": hashed})
        .select("item", "item_id", "hashed.*")
    )


def _build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 `weight` of each `term`, normalised to sum to 1 per item chunk (`piece`)."""
    num_terms = array_size("terms").cast("bigint")
    term_positions = items.filter(array_size("words") >= NGRAM_WORDS).select(
        "item", num_terms.alias("n_terms"), posexplode("terms").alias("place", "term")
    )
    chunk_id = floor(
        col("place") * ceil(col("n_terms") / TERMS_PER_CHUNK) / col("n_terms")
    )
    term_freqs = stage(
        term_positions.groupBy("item", chunk_id.alias("piece"), "term").count()
    )
    num_chunks, total_terms = term_freqs.agg(
        count_distinct("item", "piece"), total("count")
    ).first()

    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("holders"))
    idf = log1p((num_chunks - col("holders") + 0.5) / (col("holders") + 0.5))
    chunk_window = Window.partitionBy("item", "piece")
    relative_length = (
        F.sum("count").over(chunk_window) * num_chunks / max(total_terms, 1)
    )
    saturated_tf = (
        col("count") * (K1 + 1) / (col("count") + K1 * (1 - B + B * relative_length))
    )
    scored_terms = term_freqs.join(doc_freqs, "term").withColumn(
        "bm25", idf * saturated_tf
    )
    weight = col("bm25") / F.sum("bm25").over(chunk_window)
    return scored_terms.select("item", "piece", "term", weight.alias("weight"))


def _search(items: DataFrame, postings: DataFrame, rules: LeakRules) -> Column:
    """Broadcast the index for one bounded shard of items and return their leaks in `text`."""
    columns = (column.to_numpy() for column in postings.toArrow().columns)
    item_keys, chunk_ids, terms, weights = columns
    chunks, entries = np.unique([item_keys, chunk_ids], axis=1, return_inverse=True)
    index = InvertedIndex.build(terms.view(np.uint64), entries, weights)
    item_table = items.drop("terms").toArrow().sort_by("item").combine_chunks()
    entry_to_row = np.searchsorted(item_table["item"].to_numpy(), chunks[0])
    ngram_index = _index_ngrams(item_table["words"].combine_chunks(), rules.min_words)
    searcher_args = (tuple(index), tuple(ngram_index), item_table, entry_to_row)
    broadcast_args = items.sparkSession.sparkContext.broadcast(searcher_args)
    return map_texts_with_setup(
        lambda: _LeakSearcher(*broadcast_args.value, rules).find_all,
        "text",
        f"array<struct<{LEAK_SCHEMA}>>",
    )


def _index_ngrams(items: pa.ListArray, ngram_size: int) -> InvertedIndex:
    """Index every n-gram of `ngram_size` words, using the item's row index as the entry ID."""
    ngrams = hash_ngrams(items.flatten().to_numpy().view(np.uint64), ngram_size)
    rows = items.value_parent_indices().to_numpy()
    valid_starts = np.flatnonzero(rows[: len(ngrams)] == rows[ngram_size - 1 :])
    return InvertedIndex.build(
        ngrams[valid_starts], rows[valid_starts], np.ones(len(valid_starts))
    )


class _LeakSearcher:
    """Queries the index with every passage in a batch of texts and verifies the candidates."""

    def __init__(
        self,
        index: tuple,
        ngram_index: tuple,
        items: pa.Table,
        rows: np.ndarray,
        rules: LeakRules,
    ):
        self._index = InvertedIndex(*index)
        self._items = items
        self._rows = rows
        self._runs = InvertedIndex(*ngram_index)
        self._rules = rules

    def find_all(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        terms = words.shingles(TERM_WORDS)
        doc_starts = words.starts()
        match_indices, list_ids = self._index.look_up(terms.hashes)
        # A passage is identified by the offset of its first word within the batch.
        positions = terms.places[match_indices]
        passage_indices, offsets = np.divmod(
            positions - doc_starts[terms.owners[match_indices]], PASSAGE_STRIDE
        )
        in_overlap = (passage_indices > 0) & (offsets < TERMS_PER_CHUNK)
        passages = np.append(
            positions - offsets, (positions - offsets - PASSAGE_STRIDE)[in_overlap]
        )
        list_ids = np.append(list_ids, list_ids[in_overlap])

        hashes = words.hashes()
        word_to_doc = words.owners()
        leaks = [{} for _ in range(len(texts))]
        hits = self._index.retrieve(passages, list_ids, self._rules.min_score)
        hits = [(passage, self._rows[entry], score) for passage, entry, score in hits]
        # An exact match can score too low for retrieval if it spans two chunks or has only
        # common terms.
        exact_matches = self._find_runs(words)
        for passage, row in exact_matches - {hit[:2] for hit in hits}:
            doc_index = word_to_doc[passage]
            end = min(
                passage + PASSAGE_STRIDE + TERMS_PER_CHUNK + 1,
                doc_starts[doc_index] + words.counts[doc_index],
            )
            hits.append((passage, row, self._score(row, hashes[passage:end])))
        for passage, row, score in hits:
            doc_index = word_to_doc[passage]
            has_exact_match = (passage, row) in exact_matches
            doc_words = hashes[
                doc_starts[doc_index] : doc_starts[doc_index] + words.counts[doc_index]
            ]
            if overlaps := self._verify(
                row, doc_words, passage - doc_starts[doc_index], has_exact_match
            ):
                leak = (round(score, 6), *overlaps)
                leaks[doc_index][row] = max(leak, leaks[doc_index].get(row, leak))
        item_ids = self._items["item_id"]
        results = [
            [(item_ids[row].as_py(), *leak) for row, leak in doc_leaks.items()]
            for doc_leaks in leaks
        ]
        return pa.array(results, LEAKS_ARROW_TYPE)

    def _find_runs(self, words: TokenizedTexts) -> set[tuple[int, int]]:
        """Return the (passage, item row) pairs where an exact match of `min_words` words starts."""
        ngrams = words.shingles(self._rules.min_words)
        match_indices, list_ids = self._runs.look_up(ngrams.hashes)
        positions = ngrams.places[match_indices]
        passages = (
            positions
            - (positions - words.starts()[ngrams.owners[match_indices]])
            % PASSAGE_STRIDE
        )
        return {hit[:2] for hit in self._runs.retrieve(passages, list_ids, 1)}

    def _score(self, row: int, passage_words: np.ndarray) -> float:
        """Return the passage's highest score across all chunks of an item."""
        _, list_ids = self._index.look_up(hash_ngrams(passage_words, TERM_WORDS))
        entries = np.arange(*np.searchsorted(self._rows, [row, row + 1]))
        return float(self._index.score(list_ids, entries).max(initial=0))

    def _verify(
        self, row: int, doc_words: np.ndarray, passage_start: int, has_exact_match: bool
    ) -> list[float | None]:
        """Return an item's question and answer overlaps near a passage, or [] if it is no leak."""
        item_words = self._items["words"][row].values.to_numpy().view(np.uint64)
        passage_end = passage_start + PASSAGE_STRIDE + TERMS_PER_CHUNK
        context_words = doc_words[
            max(passage_start - len(item_words), 0) : passage_end + len(item_words)
        ]
        num_matched, overlaps = 0, []
        for part_words in np.split(
            item_words, [self._items["question_words"][row].as_py()]
        ):
            num_covered = _count_covered_words(part_words, context_words)
            overlaps.append(num_covered / len(part_words) if len(part_words) else None)
            num_matched += num_covered * (
                num_covered >= self._rules.min_overlap * len(part_words)
            )
        return (
            overlaps
            if has_exact_match
            or num_matched >= min(self._rules.min_words, len(item_words))
            else []
        )


def _count_covered_words(words: np.ndarray, context_words: np.ndarray) -> int:
    """Count the `words` covered by n-grams shared with the context. Short input is one n-gram."""
    ngram_size = min(NGRAM_WORDS, len(words))
    context_ngrams = set(hash_ngrams(context_words, ngram_size).tolist())
    match_starts = (
        start
        for start, ngram in enumerate(hash_ngrams(words, ngram_size).tolist())
        if ngram in context_ngrams
    )
    return len(
        {start + offset for start in match_starts for offset in range(ngram_size)}
    )
