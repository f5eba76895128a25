import random
from itertools import pairwise

import pyarrow as pa

from tests.support import rows
from vitrine.operators.components import connected_components, group_by_shared_keys


def test_components_are_labelled_with_minimum_node_id(spark):
    nodes = random.Random(3).sample(range(-5_000, 5_000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    pair_nodes = nodes[600:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2], strict=True))
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), *pairs, *pairs]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["node", "other"])
    )

    expected = sorted(
        (node, min(group)) for group in (chain, star, *pairs) for node in group
    )
    assert rows(connected_components(edges_df)) == expected


def test_shared_keys_group_nodes_transitively(spark):
    node_keys_df = spark.sql(
        """VALUES (3L, 'a'), (2L, 'a'), (3L, 'b'), (1L, 'b'), (4L, 'own'), (4L, 'own')
        AS t(node, key)"""
    )
    assert rows(group_by_shared_keys(node_keys_df)) == [(1, 1), (2, 1), (3, 1)]


def test_graph_with_only_self_loops_has_no_components(spark):
    assert rows(connected_components(spark.sql("SELECT 1L AS node, 1L AS other"))) == []
