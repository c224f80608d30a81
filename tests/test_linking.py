"""Tests for connected components of linked patient codes on graphs too large for one task."""

import random

import pytest

from labscreen.operators import components, linking
from labscreen.operators.columns import create_literal_df
from tests.support.compare import assert_rows
from tests.support.sessions import CLUSTER_LIKE_CONF, create_isolated_session

_rng = random.Random(3)
_cards = _rng.sample(range(-(10**6), 10**6), 1500)

GRAPH_SHAPES = {
    "chain in order": [(node, node + 1) for node in range(1500)],
    "shuffled ring": list(zip(_cards, _cards[1:] + _cards[:1], strict=True)),
    "star and tangle": [(node, 10**7) for node in _cards[:500]]
    + [tuple(_rng.choices(_cards[450:], k=2)) for _ in range(700)],
}


def find_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return [(node, min(component)) for node, component in component_by_node.items()]


@pytest.mark.parametrize("shape", GRAPH_SHAPES)
def test_connected_components_converge_in_few_passes(spark, monkeypatch, shape):
    calls = []
    original_gather = components._gather_neighbours
    monkeypatch.setattr(
        components,
        "_gather_neighbours",
        lambda *args: calls.append(args) or original_gather(*args),
    )
    session = create_isolated_session(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": "false"}
    )
    links_df = create_literal_df(
        session, GRAPH_SHAPES[shape], "pat_code long, same_as long"
    )
    assert_rows(
        linking.resolve_person_codes(links_df, links_per_task=100),
        find_connected_components(GRAPH_SHAPES[shape]),
    )
    assert 1 < len(calls) <= 10
