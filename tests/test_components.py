"""Test connected components against a brute-force Python implementation that merges sets."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from partyloom.operators import components
from tests.support import assert_same_rows, collect_multiset


def brute_force(memberships: list[tuple]) -> Counter:
    nodes_by_link = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[("alone", node) if link is None else link].add(node)
    merged: list[set] = []
    for nodes in nodes_by_link.values():
        overlapping = [component for component in merged if component & nodes]
        merged = [component for component in merged if not component & nodes] + [
            nodes.union(*overlapping)
        ]
    return Counter(
        (node, min(component), len(component))
        for component in merged
        for node in component
    )


def make_random_graph() -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.randrange(900), rng.choice([None, *range(700)])) for _ in range(1000)
    ] * 2


GRAPHS = {
    "random": make_random_graph(),
    "sorted chain": [(node + step, node) for node in range(2000) for step in (0, 1)],
    "hot link": [(node, 0) for node in range(2000)]
    + [(1999, 1), (5000, 1), (5001, None)],
    "hot node": [(member, link) for link in range(2000) for member in (9999, link)],
    "no links": [(1, None), (2, 5), (2, 5)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_brute_force_and_converge_quickly(spark, monkeypatch, shape):
    final_labels_spy = Mock(wraps=components._final_labels)
    monkeypatch.setattr(components, "_final_labels", final_labels_spy)
    memberships = spark.createDataFrame(GRAPHS[shape], "node int, link int")

    assert_same_rows(
        collect_multiset(components.connected_components(memberships)),
        brute_force(GRAPHS[shape]),
    )
    (steps,) = final_labels_spy.call_args.args
    assert len(steps) <= 15
