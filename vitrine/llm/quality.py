"""Quality rules: remove boilerplate lines that a host repeats across documents, and reject
documents that are too short, too repetitive or mostly boilerplate.

Lines are counted by hash, so counting shuffles no text. Counts use partial aggregation, and lookups
of very common lines are salted. Texts are compared only when classifying a line as boilerplate
depends on whether they are edited copies of the same document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    md5,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from vitrine.functions.arrays import evaluate_once, empty_if_null
from vitrine.llm.batches import as_objects, as_structs, map_texts, sanitize_text
from vitrine.llm.words import HASH_MULTIPLIER, TokenizedTexts, tokenize_whitespace
from vitrine.operators.columns import alias_columns, quoted
from vitrine.operators.joins import lookup_join
from vitrine.scratch import stage

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 3
WHITE_SPACE = " \t\n\v\f\r"
SYMBOL = "[#*$%&|<>]"
HOST_LINE_KEY = ["source_hash", "line"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate removal.

    A line is boilerplate if it appears in more than `max_line_documents` documents of a host,
    regardless of host size. Lines of up to `max_chance_chars` characters can repeat by chance on a
    large host, so they must also appear in more than `max_line_share` of its texts. A document is
    `depleted` if removing its boilerplate leaves less than `min_kept_share` of its characters.

    The longest text containing a line and its edited copies count as one document. A copy has at
    least `min_copy_share` of that text's length, and at least that share of the bigrams in its
    changed lines appear in that text. This exempts a line only if the longest text and its copies
    are a majority of the texts containing it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.001
    min_kept_share: float = 0.4
    max_chance_chars: int = 10
    min_copy_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of `doc_id`, `text` and `source` (the host), and remove its boilerplate.

    Adds the `TEXT_METRICS` of the original text, `base_failed` (too few words, or too many repeated),
    `kept`, `depleted`, `n_removed_lines` and `clean_text`, replacing any columns with those names.

    Line comparison ignores case, spacing and numeric values; blank lines are always kept. Duplicate
    rows, exact copies and edited copies count once and are left to deduplication. Every input row
    is returned. A null text is treated as empty and fails, and all null sources count as one host.
    """
    key_columns = {
        name + "_hash": xxhash64(name) for name in ("doc_id", "source", "text")
    }
    fingerprint_columns = {"digest": md5("text"), "lines": _line_fingerprints("text")}
    fingerprints = stage(
        documents.select(*alias_columns(key_columns | fingerprint_columns))
    )
    occurrences = stage(
        _find_line_occurrences(
            fingerprints, _find_frequent_lines(fingerprints, rules), list(key_columns)
        )
    )
    removals = stage(
        _plan_line_removals(
            occurrences,
            _find_boilerplate_lines(occurrences, documents, rules),
            list(key_columns),
        )
    )
    with_metrics = documents.select(
        *alias_columns(key_columns),
        struct("*").alias("row"),
        compute_text_metrics("text").alias("measures"),
    )

    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    is_mostly_boilerplate = coalesce(
        col("kept_share") < rules.min_kept_share, lit(False)
    )
    new_columns = {name: col("measures")[name] for name in TEXT_METRICS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & ~is_mostly_boilerplate,
        "depleted": is_mostly_boilerplate,
        "n_removed_lines": array_size(empty_if_null("removed")).cast("bigint"),
        "clean_text": _remove_lines(sanitize_text("row.text"), col("removed")),
    }
    passthrough_columns = (
        f"row.{quoted(name)}"
        for name in documents.columns
        if name.lower() not in new_columns
    )
    result = with_metrics.join(removals, list(key_columns), "left").select(
        "row", *alias_columns(new_columns)
    )
    return result.select(*passthrough_columns, *new_columns)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the `TEXT_METRICS` of a text, tokenized on ASCII whitespace.

    The metrics count words, word characters, symbols, non-blank lines that duplicate an earlier
    line, and words covered by repeated trigrams.
    """
    return map_texts(
        _measure, text, ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    )


def _normalize_lines(text: Column) -> Column:
    return split(regexp_replace(lower(text), r"[^\S\n]{2,}|[^\S\n ]", " "), "\n")


def _line_fingerprints(text: str) -> Column:
    """Return the index (`place`), hash and length of each non-blank line."""
    lines = _normalize_lines(regexp_replace(sanitize_text(text), "[0-9]+", "0"))

    def fingerprint_line(line: Column, index: Column) -> Column:
        fields = {
            "place": index,
            "line": xxhash64(trim(line)),
            "chars": F.length(trim(line)),
        }
        return struct(*alias_columns(fields))

    return F.filter(transform(lines, fingerprint_line), lambda line: line.chars > 0)


def _find_frequent_lines(fingerprints: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the host and `line` hash of each line that appears in too many distinct texts."""

    def get_distinct_hashes(lines: Column) -> Column:
        return array_distinct(lines["line"])

    short_lines = F.filter("lines", lambda line: line.chars <= rules.max_chance_chars)
    hash_columns = {
        "lines": get_distinct_hashes(col("lines")),
        "short": get_distinct_hashes(short_lines),
    }
    texts = fingerprints.select(
        "source_hash", "text_hash", *alias_columns(hash_columns)
    ).distinct()
    # Append a null sentinel per document, so the same aggregation also counts documents per host.
    lines = texts.withColumn(
        "line", explode(array_append("lines", lit(None).cast("bigint")))
    )
    counts = lines.groupBy(
        *HOST_LINE_KEY, expr("array_contains(short, line) AS is_short")
    ).count()
    counts = stage(counts.filter(col("count") > rules.max_line_documents))
    host_counts = counts.filter("line IS NULL").selectExpr(
        "source_hash", "count AS documents"
    )
    line_counts = counts.filter("line IS NOT NULL").join(host_counts, "source_hash")
    is_coincidental = col("is_short") & (
        col("count") <= rules.max_line_share * col("documents")
    )
    return stage(line_counts.filter(~is_coincidental).select(*HOST_LINE_KEY))


def _find_line_occurrences(
    fingerprints: DataFrame, target_lines: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return one row per occurrence of a target line, with its document's length as `all_chars`."""
    lines = fingerprints.withColumn("all_chars", _total_chars("lines"))
    lines = lines.select(*key_columns, "digest", "all_chars", inline("lines"))
    return lookup_join(
        lines, target_lines, HOST_LINE_KEY, "left_semi", spread_by=key_columns
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, documents: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the frequent lines that are still in too many documents when edited copies count once."""

    def join_on_line(df: DataFrame, lines: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, lines, HOST_LINE_KEY, how, spread_by=["text_hash"])

    def find_lines_over_limit(other_texts: DataFrame) -> DataFrame:
        counts = other_texts.groupBy(*HOST_LINE_KEY).count()
        return stage(
            counts.filter(col("count") + 1 > rules.max_line_documents).drop("count")
        )

    pair_key = ["text_hash", "longest_hash"]
    longest = F.max(struct("all_chars", "digest", "text_hash")).alias("longest")
    is_long = col("all_chars") >= rules.min_copy_share * col("longest.all_chars")
    other_texts = stage(
        join_on_line(
            occurrences, occurrences.groupBy(*HOST_LINE_KEY).agg(longest), "inner"
        )
        .withColumn("longest_hash", col("longest.text_hash"))
        .filter("text_hash != longest_hash")
        .select(*HOST_LINE_KEY, *pair_key, is_long.alias("is_long"))
        .distinct()
    )
    # Most lines can be classified from document lengths alone, without comparing texts.
    candidates = join_on_line(
        other_texts.filter("is_long"),
        find_lines_over_limit(other_texts.filter("!is_long")),
        "left_anti",
    )
    copies = _find_edited_copies(
        stage(candidates.select(*pair_key).distinct()), documents, rules
    )
    with_copy_flag = other_texts.join(
        copies.withColumn("copy", lit(1)), pair_key, "left"
    )
    n_versions = count("copy") + 1
    n_unrelated = count("*") - count("copy")
    is_boilerplate = (n_unrelated + 1 > rules.max_line_documents) | (
        n_unrelated >= n_versions
    )
    return stage(
        with_copy_flag.groupBy(*HOST_LINE_KEY)
        .agg(is_boilerplate.alias("goes"))
        .filter("goes")
        .drop("goes")
    )


def _find_edited_copies(
    pairs: DataFrame, documents: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the pairs whose changed lines have enough bigram overlap with the longest text."""

    def hash_bigrams(words: Column) -> Column:
        return transform(
            words, lambda word, index: xxhash64(word, get(words, index + 1))
        )

    def get_distinct_bigrams(lines: Column | str) -> Column:
        words = transform(lines, lambda line: split(line, " "))
        return array_distinct(flatten(transform(words, hash_bigrams)))

    def meets_overlap_threshold(changed_bigrams: Column) -> Column:
        overlap = array_size(array_intersect(changed_bigrams, "longest_pairs"))
        return overlap >= rules.min_copy_share * array_size(changed_bigrams)

    candidate_hashes = pairs.select(
        explode(array(*pairs.columns)).alias("text_hash")
    ).distinct()
    hashed_docs = documents.select(xxhash64("text").alias("text_hash"), "text")
    lines = transform(_normalize_lines(sanitize_text("text")), lambda line: trim(line))
    texts = stage(
        hashed_docs.join(stage(candidate_hashes), "text_hash", "left_semi")
        .dropDuplicates(["text_hash"])
        .select("text_hash", array_remove(lines, "").alias("lines"))
    )
    longest = texts.select("*", get_distinct_bigrams("lines"))
    longest = longest.toDF("longest_hash", "longest_lines", "longest_pairs")
    text_pairs = lookup_join(
        pairs.join(texts, "text_hash"),
        longest,
        ["longest_hash"],
        "inner",
        spread_by=["text_hash"],
    )
    is_copy = evaluate_once(
        get_distinct_bigrams(array_except("lines", "longest_lines")),
        meets_overlap_threshold,
    )
    return stage(text_pairs.filter(is_copy).select(*pairs.columns))


def _plan_line_removals(
    occurrences: DataFrame, boilerplate: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the `removed` line indices and the `kept_share` of each document with boilerplate."""
    matches = lookup_join(
        occurrences, boilerplate, HOST_LINE_KEY, "left_semi", spread_by=key_columns
    )
    return (
        matches.groupBy(*key_columns, "all_chars")
        .agg(collect_set(struct("place", "chars")).alias("found"))
        .withColumn("kept_share", 1 - _total_chars("found") / col("all_chars"))
        .select(*key_columns, col("found.place").alias("removed"), "kept_share")
    )


def _total_chars(lines_column: str) -> Column:
    return aggregate(
        f"{lines_column}.chars", lit(0), lambda total, length: total + length
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), indices
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    return when(indices.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )


def _measure(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(texts)
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOL)
    return as_structs(
        n_words=words.counts,
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.ids]),
        n_symbols=words.totals(symbol_counts.to_numpy()[words.ids]),
        n_dup_lines=np.fromiter(
            map(_count_repeated_lines, as_objects(texts)), np.int64
        ),
        n_repeat_words=words.totals(_repeated_window_mask(words)),
    )


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    ngrams = words.shingles(REPEAT_WINDOW)
    per_text_hashes = ngrams.hashes ^ ngrams.owners.astype(np.uint64) * HASH_MULTIPLIER
    ngram_ids = pc.dictionary_encode(pa.array(per_text_hashes)).indices.to_numpy()
    repeat_offsets = ngrams.places[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeat_offsets[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
