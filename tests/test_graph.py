import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from airside.operators import markov
from airside.operators.graph import connected_components
from airside.operators.markov import compute_expected_remaining_cost
from airside.sources.literals import create_literal_df
from tests.support import collect_sorted_tuples


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_nodes = random.Random(0).sample(range(1000), 1000)
    star_edges = [(2000, leaf) for leaf in range(2001, 2300)]
    degenerate_edges = [
        (3000, 3001),
        (3001, 3000),
        (3000, 3001),
        (4000, 4000),
        (5000, None),
    ]
    edges_df = create_literal_df(
        spark, [*pairwise(chain_nodes), *star_edges, *degenerate_edges], "a int, b int"
    )

    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        nodes_by_component[component].append(node)

    assert sorted(nodes_by_component.values()) == [
        list(range(1000)),
        list(range(2000, 2300)),
        [3000, 3001],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


TRANSITION_SCHEMA = "state string, next_state string, times bigint, cost double"


@pytest.mark.parametrize("block_states", [10, 1], ids=["one block", "several rounds"])
def test_expected_cost_with_self_loop_and_cycle(spark, block_states):
    transitions = [
        ("in", "sorter", 100, 200.0),
        ("sorter", "sorter", 900, 900.0),
        ("sorter", "in", 1, 3.0),
        ("sorter", "out", 99, 297.0),
        ("out", None, 99, 0.0),
    ]

    costs = dict(
        collect_sorted_tuples(
            compute_expected_remaining_cost(
                create_literal_df(spark, transitions, TRANSITION_SCHEMA), block_states
            )
        )
    )

    # The expected costs satisfy: in = 2 + sorter, and sorter = 12 + in / 100.
    assert costs == pytest.approx(
        {"in": 14 / 0.99, "sorter": 14 / 0.99 - 2, "out": 0}, rel=1e-8, abs=0
    )


def test_large_markov_chain_with_long_cycle_is_solved_in_few_iterations(
    spark, monkeypatch
):
    belt_states = [f"belt {n}" for n in range(2_500)]
    paths = [
        [*belt_states, *["north", "south"] * 200],
        belt_states[::50],
        belt_states[:900:7][::-1],
    ]
    edge_counts = Counter(edge for path in paths for edge in pairwise([*path, None]))
    transitions = [
        (*edge, count, float(count if edge[1] else 0))
        for edge, count in edge_counts.items()
    ]
    solve_spy = Mock(wraps=markov._solve_blocks)
    monkeypatch.setattr(markov, "_solve_blocks", solve_spy)

    costs = dict(
        collect_sorted_tuples(
            compute_expected_remaining_cost(
                create_literal_df(spark, transitions, TRANSITION_SCHEMA)
            )
        )
    )

    assert (
        solve_spy.call_count < 12
        and len(costs) == 2_502
        and costs["north"] == pytest.approx(399)
    )
    residuals = Counter()
    for state, next_state, count, cost in transitions:
        residuals[state] += cost + count * (costs.get(next_state, 0) - costs[state])
    assert max(map(abs, residuals.values())) < 1e-6
