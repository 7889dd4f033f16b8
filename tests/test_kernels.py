"""Property-based tests that compare executor-side kernels with naive reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tastewatch.kernels.graphs import label_components, peel_low_degree_nodes
from tests.compare import rows_of

property_test_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
edge_sets = st.sets(
    st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1, max_size=40
)


def matrices(elements):
    return st.lists(
        st.tuples(elements, elements, elements), min_size=1, max_size=40
    ).map(np.array)


# Use few distinct values to produce tied scores and duplicate vectors.
discrete_matrices = matrices(st.sampled_from([-1.0, 0.0, 0.5, 2.0]))
finite_matrices = matrices(st.floats(width=32, allow_nan=False, allow_infinity=False))


@property_test_settings
@given(edge_sets)
def test_labels_match_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    labels = dict(rows_of(label_components(pa.table(list(zip(*edges)), ["a", "b"]))))
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == component_by_node


@property_test_settings
@given(edge_sets, st.integers(1, 4))
def test_peeling_full_graph_removes_nodes_outside_k_core(pairs, min_degree):
    edges = [(("user", str(user)), ("item", str(item))) for user, item in pairs]
    degrees = Counter(node for edge in edges for node in edge)
    core = set(degrees)
    for _ in degrees:
        core_degrees = Counter(
            node for edge in edges if core.issuperset(edge) for node in edge
        )
        core = {node for node in core if core_degrees[node] >= min_degree}
    rows = [(user[1], item[1], degrees[user], degrees[item]) for user, item in edges]
    table = pa.table(
        list(zip(*rows)), ["user_key", "item_key", "user_degree", "item_degree"]
    )
    assert set(rows_of(peel_low_degree_nodes(min_degree, table))) == set(degrees) - core
