"""Exact search over texts in oversized LSH buckets, for matches a deepened forest may have missed.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency,
two matching texts must share one early enough for the remaining shingles to reach the required
overlap. Pairs within a known component are never generated, so a large cluster takes linear work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    least,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from vitrine.llm.near_duplicates.similarity import SimilarityConfig
from vitrine.operators.columns import rename_columns
from vitrine.operators.joins import many_to_many_join
from vitrine.scratch import stage

POSTING_GROUP_COLUMNS = ["shingle", "other_size", "other_remaining"]
OTHER_COLUMN_NAMES = {"node": "other"} | {
    name: f"other_{name}" for name in ("component", "size", "parity", "remaining")
}


def find_cross_component_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all candidate pairs of `members` that belong to different components.

    `members` has `node`, `component`, `size`, `parity` and `text`. The result has `node`, `other`,
    `component` and `other_component`.
    """
    postings = _prefix_postings(members, similarity)
    other_postings = rename_columns(postings, OTHER_COLUMN_NAMES)

    # Every cross-component pair has a node outside its shingle's largest component, so only those
    # nodes need to probe.
    largest_components = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(max_by("component", "count").alias("largest"))
    )
    # Postings with the same shingle, size and remaining count all pass or all fail the positional
    # filter, so evaluate it per group rather than per posting.
    posting_groups = stage(
        other_postings.select(*POSTING_GROUP_COLUMNS)
        .distinct()
        .join(largest_components, "shingle")
    )
    max_overlap = least("remaining", "other_remaining")
    can_reach_threshold = similarity.is_enough(
        max_overlap, col("size"), col("other_size")
    )
    probes = stage(
        postings.join(posting_groups, "shingle")
        .filter("component != largest")
        .filter(can_reach_threshold)
    )

    candidate_pairs = many_to_many_join(
        probes,
        other_postings,
        POSTING_GROUP_COLUMNS,
        spread_left_by=["node"],
        spread_right_by=["other"],
    )
    is_canonical_pair = (col("other_component") == col("largest")) | expr(
        "node < other"
    )
    return (
        candidate_pairs.filter(
            expr("component != other_component")
            & is_canonical_pair
            & similarity.may_link()
        )
        .select("node", "other", "component", "other_component")
        .distinct()
    )


def _prefix_postings(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per member and prefix `shingle` that could be the first shared with a match.

    `remaining` counts that shingle and the more frequent ones after it. Shingles unique to one
    member are excluded, so a text with too many unique shingles produces no rows.
    """
    members = stage(
        members.withColumn("shingles", similarity.shingles("text")).drop("text")
    )
    node_shingles = members.select("node", explode("shingles").alias("shingle"))
    frequencies = stage(node_shingles.groupBy("shingle").count().filter("count > 1"))
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared_shingles = (
        node_shingles.join(frequencies, "shingle")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )

    prefix_length = (
        array_size("shared") - ceil(col("size") * similarity.percent / 100) + 1
    )
    prefixes = stage(
        members.join(shared_shingles, "node")
        .filter(prefix_length > 0)
        .withColumns(
            {
                "prefix": F.slice("shared", 1, prefix_length),
                "shared": array_size("shared"),
            }
        )
        .drop("shingles")
    )
    postings = prefixes.select("*", posexplode("prefix").alias("place", "shingle"))
    remaining = (col("shared") - col("place")).cast("bigint").alias("remaining")
    return postings.select("node", "component", "size", "parity", "shingle", remaining)
