"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the texts by their signature, read from a different offset, so texts with a long
common prefix become neighbours. For each text, the prefix is extended until its bucket holds only
a few other texts, which become its candidates. Range partitioning spreads even a single huge
bucket over many tasks.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    max_by,
    rpad,
    substring,
    xxhash64,
)

from vitrine.llm.batches import Batches, as_objects
from vitrine.llm.near_duplicates.similarity import SimilarityConfig
from vitrine.operators.joins import lookup_join
from vitrine.scratch import stage

BRANCH_DEPTH = 8
SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "other", "root", "depth"], pa.int64())
)


class Candidates(NamedTuple):
    """The candidate `pairs` (`node`, `other`) and the `crowded` nodes from oversized buckets.

    A crowded node shares a root bucket with nodes it wasn't paired with, all of them also crowded.
    """

    pairs: DataFrame
    crowded: DataFrame


def search_forest(sketches: DataFrame, similarity: SimilarityConfig) -> Candidates:
    """Pair each `node` with its neighbours in every tree and the hubs of its oversized buckets."""
    sorted_leaves = (
        _build_leaves(sketches, similarity)
        .repartitionByRange("root", "branch", "node")
        .sortWithinPartitions("root", "branch", "node")
    )
    schema = ", ".join(f"{name} bigint" for name in SEARCH_RESULT_SCHEMA.names)
    scan_results = stage(
        sorted_leaves.mapInArrow(
            partial(_scan_sorted_leaves, similarity.region_size), schema
        )
    )
    neighbours = scan_results.filter("other IS NOT NULL").select("node", "other")
    crowded_nodes = stage(
        scan_results.filter("other IS NULL")
        .groupBy("node")
        .agg(F.sum("depth").alias("centrality"), collect_list("root").alias("roots"))
    )
    pairs = (
        neighbours.union(_hub_pairs(crowded_nodes)).filter("node != other").distinct()
    )
    return Candidates(stage(pairs), crowded_nodes.select("node"))


def _build_leaves(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and tree. `root` hashes the prefix that candidates must share."""
    depth = similarity.root_depth
    start = col("tree") * depth + 1
    root = xxhash64(
        "tree", substring("high", start, depth), substring("low", start, depth)
    )
    wrapped = rpad("low", similarity.trees * depth + BRANCH_DEPTH, col("low"))
    branch = substring(wrapped, start + depth, BRANCH_DEPTH)
    trees = sketches.withColumn("tree", explode(lit(list(range(similarity.trees)))))
    return trees.select("node", root.alias("root"), branch.alias("branch"))


def _hub_pairs(crowded_nodes: DataFrame) -> DataFrame:
    """Pair the members of each oversized root bucket with its hub, the most central member.

    The original that the other texts derive from stays in oversized buckets to the greatest depth
    in every tree. Comparing against it connects a large cluster with about one pair per member.
    """
    members = crowded_nodes.select("node", "centrality", explode("roots").alias("root"))
    hubs = members.groupBy("root").agg(max_by("node", "centrality").alias("other"))
    return lookup_join(members, hubs, ["root"], "inner", spread_by=["node"]).select(
        "node", "other"
    )


def _scan_sorted_leaves(max_bucket_size: int, batches: Batches) -> Batches:
    """Yield the neighbour pairs in each sorted batch, and the root and depth of each crowded leaf.

    The first and last root may span a batch boundary, so their leaves are treated as crowded.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        roots = batch["root"].to_numpy()
        branches = np.frombuffer(b"".join(as_objects(batch["branch"])), np.uint8)
        labels = np.column_stack([roots, branches.reshape(-1, BRANCH_DEPTH)])
        prefix_lengths = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1)

        depths = np.ones(len(nodes), np.int64)
        for depth in range(1, labels.shape[1] + 1):
            bucket_ids = np.append(0, np.cumsum(prefix_lengths < depth))
            depths += np.bincount(bucket_ids)[bucket_ids] > max_bucket_size
        is_crowded = (depths > 1) | (roots == roots[0]) | (roots == roots[-1])
        yield _make_result_batch(
            node=nodes[is_crowded], root=roots[is_crowded], depth=depths[is_crowded]
        )

        for offset in range(1, min(max_bucket_size, len(nodes))):
            match_indices = np.flatnonzero(prefix_lengths >= depths[:-offset])
            endpoints = nodes[match_indices], nodes[match_indices + offset]
            yield _make_result_batch(
                node=np.maximum(*endpoints), other=np.minimum(*endpoints)
            )
            prefix_lengths = np.minimum(prefix_lengths[:-1], prefix_lengths[1:])


def _make_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["node"]), pa.int64())
    return pa.record_batch(
        [columns.get(name, nulls) for name in SEARCH_RESULT_SCHEMA.names],
        schema=SEARCH_RESULT_SCHEMA,
    )
