"""Exact grouping of linked records and name spelling variants, without pairwise comparison."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    left,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    reverse,
    sequence,
    struct,
    substr,
    transform,
    udf,
    unhex,
    when,
    zip_with,
)

from vitrine.functions.arrays import evaluate_once
from vitrine.functions.text import normalize_whitespace
from vitrine.operators.components import group_by_shared_keys
from vitrine.operators.joins import lookup_join
from vitrine.operators.nested import unpivot_arrays
from vitrine.plans.artifacts import Level, number_artifacts
from vitrine.scratch import stage

# Single-edit matching produces too many false positives on shorter names.
MIN_TYPO_LENGTH = 8
DIGEST_BLOCK_CHARS = 256


def group_linked_records(artifacts: DataFrame) -> DataFrame:
    """Group records that share an id, an identifier or a media GUID, directly or transitively.

    Returns each record's `main_id` and `id`, its `group_id` (the group's lowest `main_id`) and
    `group_size`. Nulls and empty strings do not link records.
    """
    numbered = number_artifacts(artifacts, [Level.RECORD])
    records = stage(
        numbered.selectExpr("main_id AS node", "id", "identifier", "media.guid")
    )
    link_keys = {
        "id": array("id"),
        "identifier": array("identifier"),
        "guid": col("guid"),
    }
    node_keys = (
        unpivot_arrays(records, link_keys, "node")
        .filter("value != ''")
        .select("node", concat_ws(":", "field", "value").alias("key"))
    )
    grouped = _with_group_totals(records.select("node", "id"), node_keys)
    return grouped.selectExpr(
        "node AS main_id", "id", "component AS group_id", "group_size"
    )


def group_spelling_variants(artifacts: DataFrame) -> DataFrame:
    """Group name spellings that differ by case, whitespace, Unicode normalization or single edits.

    Returns each `spelling` and its `mention_count`, with its group's most frequent spelling as
    `canonical` and the `group_size`.
    """
    # Spark has no built-in Unicode normalization. This UDF runs once per distinct spelling.
    normalize_udf = udf(
        lambda text: unicodedata.normalize("NFC", text).lower(), useArrow=True
    )
    spellings = stage(
        artifacts.select(explode("name.content").alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .agg(count("*").alias("mention_count"))
        .withColumn("form", normalize_whitespace(normalize_udf("spelling")))
        .withColumn("node", monotonically_increasing_id())
    )
    node_keys = stage(
        spellings.select("node", explode(_single_edit_keys(col("form"))).alias("key"))
    )
    most_frequent = min_by("spelling", struct(-col("mention_count"), "spelling"))
    grouped = _with_group_totals(spellings, node_keys, most_frequent.alias("commonest"))
    canonical = coalesce("commonest", "spelling").alias("canonical")
    return grouped.select("spelling", "mention_count", canonical, "group_size")


def _single_edit_keys(text: Column) -> Column:
    """Build keys that two strings share if and only if their edit distance is at most one.

    Each key concatenates the prefix and suffix digests around a split, which either falls between
    two code points or skips one. A substitution matches when both strings skip the same position;
    an insertion matches when the longer string skips the inserted code point. Strings shorter than
    `MIN_TYPO_LENGTH` are not split and only match exactly.
    """

    def concat_digests(prefix: Column, suffix: Column) -> Column:
        return concat(prefix, suffix)

    def build_keys(digests: Column) -> Column:
        prefixes, suffixes = digests[0], digests[1]
        shifted_suffixes = F.slice(suffixes, 2, length(text))
        keys = (
            zip_with(prefixes, suffix_array, concat_digests)
            for suffix_array in (suffixes, shifted_suffixes)
        )
        return array_compact(concat(*keys))

    digests = array(_prefix_digests(text), reverse(_prefix_digests(reverse(text))))
    is_short = length(text) < MIN_TYPO_LENGTH
    return when(is_short, array(_digest(text))).otherwise(
        evaluate_once(digests, build_keys)
    )


def _prefix_digests(text: Column) -> Column:
    """Compute a digest of each prefix, starting with the empty prefix.

    The text before a block is hashed once and reused for all prefixes ending in that block, which
    keeps the cost low even for very long strings.
    """

    def hash_block_prefixes(block: Column) -> Column:
        lengths = sequence(lit(0), length(block[1]))
        return transform(
            lengths, lambda n: _digest(concat(block[0], left(block[1], n)))
        )

    def build_block(start: Column) -> Column:
        block_text = substr(text, start + 1, lit(DIGEST_BLOCK_CHARS - 1))
        return array(md5(left(text, start)), block_text)

    offsets = sequence(lit(0), length(text), lit(DIGEST_BLOCK_CHARS))
    return flatten(transform(transform(offsets, build_block), hash_block_prefixes))


def _digest(text: Column) -> Column:
    return unhex(md5(text))


def _with_group_totals(
    nodes: DataFrame, node_keys: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add `component`, `group_size` and `aggregates`. Isolated nodes get null `aggregates`."""
    members = nodes.join(group_by_shared_keys(node_keys), "node", "left")
    members = stage(members.withColumn("component", coalesce("component", "node")))
    groups = members.groupBy("component").agg(
        count("*").alias("group_size"), *aggregates
    )
    multi_node_groups = groups.filter("group_size > 1")
    with_totals = lookup_join(
        members, multi_node_groups, ["component"], "left", spread_by=["node"]
    )
    return with_totals.fillna(1, "group_size")
