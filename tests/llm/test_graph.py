"""Tests for connected components."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.llm.graph import (
    EDGE_SCHEMA,
    label_connected_components,
    reduce_to_star_edges,
)
from tests.llm.corpora import naive_connected_components
from tests.rows import create_df, values


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
@settings(deadline=None, database=None)
def test_star_edges_point_to_minimum_node_in_component(edges):
    nodes, roots = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == naive_connected_components(sum(edges, ()), edges)


@pytest.mark.parametrize("edges_per_task", [1000, 15])
def test_path_and_star_components_get_their_minimum_label(spark, edges_per_task):
    path_edges = [(node, node + 1) for node in range(100)]
    star_edges = [(200, node) for node in range(150, 250)]
    edges = [*path_edges, *star_edges, *star_edges[:5], (300, 301)]
    labels = random.Random(1).sample(range(1000), 310)
    nodes_df = create_df("node long, label long", list(enumerate(labels)))
    result_df = label_connected_components(
        nodes_df, create_df(EDGE_SCHEMA, edges), edges_per_task
    )
    min_labels = naive_connected_components(
        labels, [(labels[src], labels[dst]) for src, dst in edges]
    )
    assert values(result_df) == [
        (node, min_labels[label]) for node, label in enumerate(labels)
    ]
