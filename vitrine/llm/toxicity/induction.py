"""Induce lexicons from labelled documents to cover abusive terms missing from the seed lexicons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    left,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vitrine.llm.batches import as_lists, map_texts
from vitrine.llm.toxicity.voters import Lexicons
from vitrine.llm.words import tokenize_normalized
from vitrine.scratch import stage

STEM_LENGTHS = range(4, 9)
# Minimum toxic-to-clean frequency ratio for the entries of each lexicon.
STRENGTH_THRESHOLDS = {"decisive": 400, "strong": 80, "weak": 20}
# Smoothing added to every entry's clean count, so that rare words don't get an inflated ratio.
CLEAN_PSEUDOCOUNT = 2
TOP_ENTRIES_PER_DOCUMENT = 2
MIN_ENTRY_SUPPORT = 2


def induce_lexicons(labelled: DataFrame, max_entries: int) -> Lexicons:
    """Find the words and stems that predict toxicity in rows of `text` and `toxic`.

    Each toxic document contributes only its strongest entries. This stops near-duplicates from
    adding their entire vocabulary, and excludes entries that a stronger one makes redundant.
    """
    words = map_texts(_distinct_words, "text", "array<string>")
    word_bags = stage(
        labelled.select(xxhash64("text").alias("bag"), "toxic", words.alias("words"))
    )
    occurrences = word_bags.select("bag", "toxic", explode("words").alias("word"))
    ranked_entries = sort_array(collect_list("best"), asc=False)
    top_entries = (
        occurrences.filter("toxic = 1")
        .join(stage(_best_entry_per_word(occurrences)), "word")
        .groupBy("bag")
        .agg(F.slice(ranked_entries, 1, TOP_ENTRIES_PER_DOCUMENT).alias("nominees"))
        .select(inline(array_distinct("nominees")))
        .groupBy("entry", "strength")
        .count()
        .filter(col("count") >= MIN_ENTRY_SUPPORT)
        .orderBy(desc("count"), "entry")
        .take(max_entries)
    )
    lexicons = {name: [] for name in STRENGTH_THRESHOLDS}
    for entry, strength, _ in top_entries:
        lexicons[
            next(
                name
                for name in STRENGTH_THRESHOLDS
                if strength >= STRENGTH_THRESHOLDS[name]
            )
        ].append(entry)
    return lexicons


def _best_entry_per_word(occurrences: DataFrame) -> DataFrame:
    """Return each word's strongest matching entry that meets the minimum strength threshold."""
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = stage(
        occurrences.withColumn("clean", 1 - col("toxic")).groupBy("word").agg(*sums)
    )
    total_toxic, total_clean = counts.agg(*sums).first()
    odds = col("toxic") / (col("clean") + CLEAN_PSEUDOCOUNT)
    entries = counts.withColumn("entry", explode(_candidate_entries(col("word"))))
    predictive_entries = stage(
        entries.groupBy("entry")
        .agg(*sums)
        .select(
            "entry", (odds * (total_clean or 0) / (total_toxic or 1)).alias("strength")
        )
        .filter(col("strength") >= min(STRENGTH_THRESHOLDS.values()))
    )
    matched = entries.filter("toxic > 0").join(predictive_entries, "entry")
    return matched.groupBy("word").agg(F.max(struct("strength", "entry")).alias("best"))


def _candidate_entries(word: Column) -> Column:
    stems = (
        when(F.length(word) >= length, concat(left(word, lit(length)), lit("*")))
        for length in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = tokenize_normalized(texts)
    rows, word_ids, _ = tokens.bags()
    return as_lists(
        tokens.vocabulary.take(word_ids), np.bincount(rows, minlength=len(texts))
    )
