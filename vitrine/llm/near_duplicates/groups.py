"""Grouping near duplicates, and keeping one document of each group.

Documents with equal shingle sets first collapse into one node. The forest proposes pairs of nodes,
each pair is confirmed on its two whole sets, and connected components form the groups. An exact
search among the crowded nodes then joins whatever groups the forest left apart.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from vitrine.llm.near_duplicates.crowds import find_cross_component_pairs
from vitrine.llm.near_duplicates.forest import search_forest
from vitrine.llm.near_duplicates.similarity import SimilarityConfig
from vitrine.operators.components import connected_components
from vitrine.operators.joins import lookup_join
from vitrine.operators.skew import find_hot_keys
from vitrine.scratch import stage

ROW_KEY = ["text_hash", "id_hash"]
# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `doc_id` and `text` to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the lowest id in the row's connected component)
    and `kept` (whether that is the row's own id). A null text, or one without words, matches
    nothing. Rows with duplicate or null ids are each grouped by their own text; a group with only
    null ids gets a null `component_id`. Other columns are ignored.
    """
    sketches = _sketch(documents, similarity)
    nodes = stage(_group_nodes(documents, sketches, similarity))
    component_ids = nodes.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labelled_nodes = lookup_join(
        nodes, component_ids, ["component"], "inner", spread_by=["fingerprint"]
    )
    labelled_docs = lookup_join(
        sketches, labelled_nodes, ["fingerprint"], "inner", spread_by=ROW_KEY
    )
    return labelled_docs.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` group.

    The row with the lowest id is kept. Ties on both id and text are broken arbitrarily.
    """
    nodes = _group_nodes(documents, _sketch(documents, similarity), similarity)
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    retained_keys = stage(representatives.select("first.*").select(*ROW_KEY))
    rows = documents.select(*_row_key(), struct("*").alias("row"))
    return (
        rows.join(retained_keys, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _row_key() -> list[Column]:
    return [xxhash64("text").alias("text_hash"), xxhash64("doc_id").alias("id_hash")]


def _sketch(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with_sketch = documents.select(
        "doc_id", *_row_key(), similarity.sketch("text").alias("sketch")
    )
    sketches = with_sketch.select("doc_id", *ROW_KEY, "sketch.*")
    # Empty shingle sets are equal but must not match, so use the row key as their fingerprint.
    empty_set_fingerprint = when(
        col("size") == 0, concat_ws(" ", *ROW_KEY).cast("binary")
    )
    return stage(
        sketches.withColumn(
            "fingerprint", coalesce(empty_set_fingerprint, "fingerprint")
        )
    )


def _group_nodes(
    documents: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `fingerprint`, `first` document and `component` of each distinct shingle set."""
    first_doc = F.min(struct(isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY))
    nodes = stage(
        sketches.groupBy("fingerprint", "size", "high", "low")
        .agg(first_doc.alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    pairs, crowded_nodes = search_forest(nodes.filter("size > 0"), similarity)
    paired_nodes = pairs.select(explode(array("node", "other")).alias("node"))
    candidate_nodes = nodes.join(paired_nodes.union(crowded_nodes).distinct(), "node")
    texts = _fetch_texts(
        documents, stage(candidate_nodes.select("node", "size", "first.*")), similarity
    )

    components = connected_components(_verify_pairs(pairs, texts, similarity))
    crowded_texts = _with_component(
        texts.join(crowded_nodes, "node", "left_semi"), components
    )
    missed_edges = _verify_pairs(
        stage(find_cross_component_pairs(crowded_texts, similarity)), texts, similarity
    )
    component_edges = missed_edges.selectExpr(
        "component AS node", "other_component AS other"
    )
    labelled_nodes = _with_component(nodes, components).selectExpr(
        "fingerprint", "first", "component AS node"
    )
    return _with_component(labelled_nodes, connected_components(component_edges)).drop(
        "node"
    )


def _fetch_texts(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rescan the corpus for the `text` and `parity` bitmap of each candidate node."""
    matched_docs = _apply_bloom_filter(
        documents.select(*_row_key(), "text"), nodes
    ).join(nodes, ROW_KEY)
    texts = matched_docs.select("node", "size", "text").dropDuplicates(["node"])
    return stage(texts.withColumn("parity", similarity.parity("text")))


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter `df` with a broadcast Bloom filter built from the row keys in `keys_df`.

    This avoids shuffling most texts. A very large key set only raises the false positive rate.
    """
    word_index = pmod(xxhash64(*ROW_KEY), lit(BLOOM_FILTER_WORDS)).alias("word")
    bit_exprs = (f"shiftleft(1L, int(pmod({name}, 64)))" for name in ROW_KEY)
    key_mask = expr(" | ".join(bit_exprs))
    bloom = broadcast(keys_df.groupBy(word_index).agg(bit_or(key_mask).alias("bits")))
    might_contain = key_mask.bitwiseAND(col("bits")) == key_mask
    return (
        df.select("*", word_index)
        .join(bloom, "word")
        .filter(might_contain)
        .select(*df.columns)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. The bitmap filter runs before both texts are joined."""
    if pairs.isEmpty():
        return pairs
    hot_keys = find_hot_keys(pairs, ["other"])
    other_texts = texts.selectExpr(
        "node AS other",
        "size AS other_size",
        "parity AS other_parity",
        "text AS other_text",
    ).withColumn("salt", hot_keys.every_salt())
    text_pairs = (
        pairs.withColumn("salt", hot_keys.own_salt(["node"]))
        .join(other_texts.drop("other_text"), ["other", "salt"])
        .join(texts, "node")
        .filter(similarity.may_link())
        .join(other_texts.select("other", "salt", "other_text"), ["other", "salt"])
    )
    with_overlap = text_pairs.withColumn(
        "shared", similarity.shared_shingles("text", "other_text")
    )
    is_match = similarity.is_enough(col("shared"), col("size"), col("other_size"))
    flagged_pairs = stage(
        with_overlap.select(*pairs.columns, is_match.alias("is_link"))
    )
    return flagged_pairs.filter("is_link").drop("is_link")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, defaulting to the node's own id if it has none."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
