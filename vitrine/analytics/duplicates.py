"""Find and score likely duplicate artifacts for curator review.

A score combines the evidence for and against a match. It can exceed 0.5 only with a strong match
key or similar text, so these are used for blocking and all pairs within a block are scored. Similar
text is found among distinct descriptions using MinHash LSH, with an exact search in large buckets.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from vitrine.functions.conditions import all_matching_labels
from vitrine.functions.text import words
from vitrine.operators.columns import union_all
from vitrine.operators.dedupe import keep_last
from vitrine.operators.joins import lookup_join, many_to_many_join
from vitrine.operators.nested import unpivot_arrays
from vitrine.schema import RECORD_ORDER
from vitrine.scratch import stage
from vitrine.session import ensure_min_partitions

# Weights are in log odds. The penalty for dissimilar text is included in the prior.
PRIOR_LOG_ODDS = -4.5
MATCH_KEY_WEIGHTS = {"accession": 3.5, "picture": 2.75, "signature": 1.0}
TEXT_SIMILARITY_WEIGHT = 8.0
# (match, mismatch) weights, applied only when the field is non-null for both ids.
FIELD_WEIGHTS = {
    "plain_title": (1.0, -1.0),
    "maker": (0.5, -0.5),
    "number": (0.0, -0.5),
}
MIN_SCORE = 0.5

TEXT_KEY_TYPE = "wording"
# Ids that share one of these keys form a group and are all treated as the same artifact.
IDENTITY_KEY_TYPES = ("description", "accession_and_picture")
MATCH_KEY_TYPES = (*MATCH_KEY_WEIGHTS, *IDENTITY_KEY_TYPES, TEXT_KEY_TYPE)
MATCH_KEY_COLUMNS = ["value", "field"]
# A value shared by more descriptions than this is a placeholder or boilerplate. It is uninformative
# on its own and counts only between ids with the same title and maker.
COMMON_KEY_THRESHOLD = 100
# Texts whose bigrams have a Jaccard similarity of 0.6 share a band with 98% probability.
BANDS = 16
HASHES_PER_BAND = 3
# Added to the Jaccard denominator so that two title-only records don't score as a full match.
SIMILARITY_SMOOTHING = 4
# Prevents rounding errors from pruning a pair whose score is exactly the threshold.
EPSILON = 1e-9


def match_duplicates(artifacts: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return likely duplicate pairs with `id` < `other_id`, comparing each id's latest version.

    Includes both titles, the shared match keys (`clues`), and the text `similarity` and `score`,
    both in [0, 1]. If both ids are in the same group, `group_id` is its lowest id. Groups of more
    than `COMMON_KEY_THRESHOLD` ids are not expanded into all pairs: each member is paired with the
    lowest id. Across two such groups, each member is paired with the other's lowest matching id.
    """
    profiles = stage(_build_profiles(artifacts))
    descriptions = stage(_distinct_descriptions(profiles))
    members = profiles.select("id", "description")
    match_keys = stage(
        _find_shared_match_keys(stage(_build_match_keys(profiles)), descriptions)
    )
    similar_pairs = stage(
        _find_similar_descriptions(
            match_keys, descriptions, _min_required_similarity(min_score)
        )
    )
    pairs = stage(
        _generate_candidate_pairs(match_keys, similar_pairs, members, descriptions)
    )

    keys_per_id = match_keys.groupBy("id").agg(
        collect_list(struct(*MATCH_KEY_COLUMNS, "group_id")).alias("held")
    )
    features = stage(
        profiles.select("id", "title", "shingles", *FIELD_WEIGHTS).join(
            keys_per_id, "id"
        )
    )
    flags = {name: array_contains("shared.field", name) for name in MATCH_KEY_TYPES}
    pair_columns = ["id", "other_id", "title", "other_title"]
    scored = (
        _join_pair_details(pairs, features, "id")
        .withColumn("shared", array_intersect("held", "other_held"))
        .withColumns(flags | {TEXT_KEY_TYPE: flags[TEXT_KEY_TYPE] | col("is_alike")})
        .withColumn("group_id", array_min("shared.group_id"))
        .withColumn("similarity", _smoothed_jaccard("shingles", "other_shingles"))
        .withColumn(
            "clues", all_matching_labels({name: col(name) for name in MATCH_KEY_TYPES})
        )
        .withColumn("score", _score())
        .select(*pair_columns, "clues", "similarity", "score", "group_id")
    )
    # Stage before filtering, or Spark would push the predicate into the join and score twice.
    return stage(scored).filter(col("score") >= min_score)


def _build_profiles(artifacts: DataFrame) -> DataFrame:
    """Build one row per id with its comparison fields and shingles (hashed word bigrams).

    Adds `heading`, a hash of the title and maker, and `description`, a hash of the full text. An id
    with no title has a null heading, and an id with no words gets a unique description hash.
    """

    def normalize_text(text: Column | str) -> Column:
        return nullif(array_join(words(text), " "), lit(""))

    def hash_bigram(word: Column, index: Column) -> Column:
        return F.hash(word, get("words", index + 1))

    version_columns = ["lasttimeupdated", *RECORD_ORDER]
    tokens = words("title", "notes.content", "physicalDescription.content")
    tokenized = ensure_min_partitions(artifacts.dropna(subset="id")).withColumn(
        "words", tokens
    )
    profiles = tokenized.select(
        "id",
        "title",
        "docsignature",
        normalize_text("title").alias("plain_title"),
        normalize_text(get("name.content", 0)).alias("maker"),
        normalize_text("identifier").alias("number"),
        array_remove(array_distinct("media.guid"), "").alias("pictures"),
        array_distinct(transform("words", hash_bigram)).alias("shingles"),
        *version_columns,
    )
    heading = xxhash64("plain_title", "maker")
    empty_text_id = when(array_size("shingles") > 0, None).otherwise(col("id"))
    return (
        keep_last(profiles, ["id"], version_columns)
        .drop(*version_columns)
        .withColumn("heading", when(col("plain_title").isNotNull(), heading))
        .withColumn("description", xxhash64(heading, "shingles", empty_text_id))
    )


def _distinct_descriptions(profiles: DataFrame) -> DataFrame:
    """Return one row per `description`, with its `shingles` and its id count as `copies`."""
    shingles = first("shingles").alias("shingles")
    copy_count = count("*").alias("copies")
    return profiles.groupBy("description").agg(shingles, copy_count)


def _build_match_keys(profiles: DataFrame) -> DataFrame:
    """Build one row per `id` and match key, with the key type as `field` and hash as `value`."""

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return xxhash64(*(F.min(xxhash64("shingle", lit(seed))) for seed in seeds))

    def prefix_with_accession(picture: Column) -> Column:
        return concat("number", lit("/"), picture)

    id_columns = ["id", "heading", "description"]
    key_arrays = {
        "accession": array("number"),
        "picture": col("pictures"),
        "signature": array("docsignature"),
        "description": array(when(array_size("shingles") > 0, F.hex("description"))),
        "accession_and_picture": transform("pictures", prefix_with_accession),
    }
    bands = (
        profiles.select(*id_columns, explode("shingles").alias("shingle"))
        .groupBy(*id_columns)
        .agg(array(*map(hash_band, range(BANDS))).alias("bands"))
    )
    raw_keys = unpivot_arrays(profiles, key_arrays, *id_columns)
    hashed_keys = raw_keys.filter("value != ''").withColumn("value", xxhash64("value"))
    return hashed_keys.union(
        unpivot_arrays(bands, {TEXT_KEY_TYPE: col("bands")}, *id_columns)
    )


def _find_shared_match_keys(
    match_keys: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Find match keys shared by multiple ids, sub-blocking common weighted keys by `heading`."""
    key_stats = match_keys.groupBy(*MATCH_KEY_COLUMNS).agg(
        when(col("field").isin(*IDENTITY_KEY_TYPES), F.min("id")).alias("group_id"),
        count("*").alias("holders"),
        (count_distinct("description") > COMMON_KEY_THRESHOLD).alias("is_common"),
    )
    needs_split = col("is_common") & col("field").isin(*MATCH_KEY_WEIGHTS)
    value = when(needs_split, xxhash64("value", "heading")).otherwise(col("value"))
    shared_keys = lookup_join(
        match_keys,
        key_stats.filter("holders > 1"),
        MATCH_KEY_COLUMNS,
        "inner",
        spread_by=["id"],
    )
    shared_keys = shared_keys.filter(
        ~needs_split | col("heading").isNotNull()
    ).withColumn("value", value)
    return _with_copy_counts(stage(shared_keys), descriptions)


def _with_copy_counts(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    copy_counts = descriptions.select("description", "copies")
    return lookup_join(df, copy_counts, ["description"], "inner", spread_by=["id"])


def _min_required_similarity(min_score: float) -> float:
    """Return the lowest similarity at which a pair with no other match key can reach the score."""
    probability = min(max(min_score, EPSILON), 1 - EPSILON)
    best_log_odds = PRIOR_LOG_ODDS + sum(
        match_weight for match_weight, _ in FIELD_WEIGHTS.values()
    )
    log_odds_gap = math.log(probability / (1 - probability)) - best_log_odds
    return math.sqrt(max(log_odds_gap, 0) / TEXT_SIMILARITY_WEIGHT) - EPSILON


def _find_similar_descriptions(
    match_keys: DataFrame, descriptions: DataFrame, min_similarity: float
) -> DataFrame:
    """Find (`description`, `other_description`) pairs that meet `min_similarity`."""
    bands = match_keys.filter(col("field") == TEXT_KEY_TYPE).select(
        "value", "description", "is_common"
    )
    small_buckets = stage(bands.filter("NOT is_common").drop("is_common").distinct())
    large_bucket_members = descriptions.join(
        bands.filter("is_common"), "description", "left_semi"
    )
    candidates = [
        _join_within_blocks(small_buckets, small_buckets, ["value"], "description"),
        _prefix_filter_pairs(large_bucket_members, min_similarity),
    ]
    pairs = stage(_canonicalize_pairs(union_all(candidates), "description").distinct())
    pair_details = _join_pair_details(pairs, descriptions.drop("copies"), "description")
    return pair_details.filter(
        _smoothed_jaccard("shingles", "other_shingles") >= min_similarity
    ).select(*pairs.columns)


def _prefix_filter_pairs(descriptions: DataFrame, min_similarity: float) -> DataFrame:
    """Find all description pairs that could meet `min_similarity`, using an exact prefix filter.

    Shingles are ranked by ascending frequency. Two sets' overlap is bounded by the shorter suffix
    (`rest`) starting at their first shared shingle, so that shingle must rank early in both.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap / (total_size - overlap + SIMILARITY_SMOOTHING) >= min_similarity

    size = col("size")
    suffix_size = col("rest")
    other_size = col("other_size")
    with_sizes = descriptions.withColumn("size", array_size("shingles"))
    shingles = stage(
        with_sizes.select("description", "size", explode("shingles").alias("shingle"))
    )
    counts = shingles.groupBy("shingle").count()
    rank = row_number().over(
        Window.partitionBy("description").orderBy("count", "shingle")
    )
    probe_prefixes = stage(
        lookup_join(shingles, counts, ["shingle"], "inner", spread_by=["description"])
        .select("shingle", "description", "size", (size - rank + 1).alias("rest"))
        .filter(meets_threshold(suffix_size, size + suffix_size))
    )
    index_prefixes = probe_prefixes.filter(meets_threshold(suffix_size, 2 * size))
    return _join_within_blocks(
        index_prefixes, probe_prefixes, ["shingle"], "description"
    ).filter(
        (size <= other_size)
        & meets_threshold(least("rest", "other_rest"), size + other_size)
    )


def _generate_candidate_pairs(
    match_keys: DataFrame,
    similar_pairs: DataFrame,
    members: DataFrame,
    descriptions: DataFrame,
) -> DataFrame:
    """Generate the id pairs to score, flagging those with similar descriptions as `is_alike`."""

    def select_representatives(
        df: DataFrame, block_keys: list[str], group_key: Column
    ) -> DataFrame:
        min_ids = df.groupBy(*block_keys, group_key.alias("unit")).agg(
            F.min("id").alias("id")
        )
        return stage(min_ids.drop("unit"))

    # Pair ids with representatives. A large group uses its lowest id; others represent themselves.
    description_group = struct(
        "description", when(col("copies") <= COMMON_KEY_THRESHOLD, col("id"))
    )
    block_group = struct(
        when(col("holders") <= COMMON_KEY_THRESHOLD, col("id")),
        when(~col("field").isin(*IDENTITY_KEY_TYPES), description_group),
    )
    blocks = match_keys.filter(col("field") != TEXT_KEY_TYPE)
    key_pairs = _join_within_blocks(
        select_representatives(blocks, MATCH_KEY_COLUMNS, block_group),
        blocks.select(*MATCH_KEY_COLUMNS, "id"),
        MATCH_KEY_COLUMNS,
        "id",
    )

    representatives = select_representatives(
        _with_copy_counts(members, descriptions), ["description"], description_group
    )
    symmetric_pairs = similar_pairs.union(
        similar_pairs.select(*reversed(similar_pairs.columns))
    )
    representative_matches = lookup_join(
        symmetric_pairs,
        representatives,
        ["description"],
        "inner",
        spread_by=["other_description"],
    )
    representative_matches = stage(
        representative_matches.selectExpr("id", "other_description AS description")
    )
    text_pairs = _join_within_blocks(
        representative_matches, members, ["description"], "id"
    ).withColumn("is_alike", lit(True))
    return (
        _canonicalize_pairs(union_all([key_pairs, text_pairs]), "id", "is_alike")
        .groupBy("id", "other_id")
        .agg((count("is_alike") > 0).alias("is_alike"))
    )


def _join_within_blocks(
    left: DataFrame, right: DataFrame, block_keys: list[str], key: str
) -> DataFrame:
    """Generate all row pairs within each block using a salted many-to-many join."""
    right = _add_other_prefix(right, *block_keys)
    other_key = f"other_{key}"
    return many_to_many_join(
        left, right, block_keys, spread_left_by=[key], spread_right_by=[other_key]
    )


def _canonicalize_pairs(pairs: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Drop self-pairs and put the lower key first in each pair."""
    other_key = f"other_{key}"
    ordered_keys = least(key, other_key).alias(key), greatest(key, other_key).alias(
        other_key
    )
    return pairs.filter(col(key) != col(other_key)).select(
        *ordered_keys, *extra_columns
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame, key: str) -> DataFrame:
    other_key = f"other_{key}"
    with_left_details = lookup_join(
        pairs, details, [key], "left", spread_by=[other_key]
    )
    return lookup_join(
        with_left_details,
        _add_other_prefix(details),
        [other_key],
        "left",
        spread_by=[key],
    )


def _add_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _smoothed_jaccard(left: str, right: str) -> Column:
    """Compute the Jaccard similarity of two sets, smoothed to penalize small sets."""
    overlap = array_size(array_intersect(left, right))
    return overlap / (
        array_size(left) + array_size(right) - overlap + SIMILARITY_SMOOTHING
    )


def _score() -> Column:
    """Compute the match probability from the summed log odds."""

    def score_match_key(name: str) -> Column:
        composite_match = col("accession_and_picture") & (name != "signature")
        return when(col(name) | composite_match, MATCH_KEY_WEIGHTS[name]).otherwise(0)

    def score_field(name: str) -> Column:
        is_equal, (match_weight, mismatch_weight) = (
            col(name) == col(f"other_{name}"),
            FIELD_WEIGHTS[name],
        )
        return (
            when(is_equal, match_weight).when(~is_equal, mismatch_weight).otherwise(0)
        )

    text_score = TEXT_SIMILARITY_WEIGHT * F.pow("similarity", 2)
    log_odds = (
        PRIOR_LOG_ODDS
        + text_score
        + sum(map(score_match_key, MATCH_KEY_WEIGHTS))
        + sum(map(score_field, FIELD_WEIGHTS))
    )
    return 1 / (1 + exp(-log_odds))
