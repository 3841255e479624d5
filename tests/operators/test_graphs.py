"""Check that pointer jumping gives the same results as sequential traversal."""

from random import Random

import pytest

from tallybeam.operators import graphs
from tests.frames import create_df, collect_sorted_tuples


def random_parent_map(seed):
    """Build a parent map over shuffled ids: a long chain, a long cycle with a tail, a star and random edges."""
    rng = Random(seed)
    ids = rng.sample(range(1000), 400)
    chain = ids[:130]
    cycle = ids[130:200]
    tail = ids[200:240]
    star = ids[240:340]
    rest = ids[340:]
    return {
        **dict(zip(chain, [None, *chain])),
        **dict(zip(cycle, [cycle[-1], *cycle])),
        **dict(zip(tail, [cycle[5], *tail])),
        **{node: None if node == star[0] else star[0] for node in star},
        **{
            node: rng.choice([None, *(other for other in rest if other != node)])
            for node in rest
        },
    }


def ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("seed", range(2))
def test_find_roots_matches_sequential_traversal(spark, seed):
    parents = random_parent_map(seed)

    def find_root_and_depth(node):
        path = ancestor_path(parents, node)
        cycle_entry = parents[path[-1]]
        return (
            (path[-1], len(path) - 1)
            if cycle_entry is None
            else (min(path[path.index(cycle_entry) :]), None)
        )

    roots_df = graphs.find_roots(
        create_df(spark, "node int, parent int", parents.items())
    )
    assert collect_sorted_tuples(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_sum_descendant_weights_counts_each_node_once_even_in_a_cycle(spark):
    parents = random_parent_map(7)
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in ancestor_path(parents, node)[1:]:
            expected[ancestor] += node

    nodes_df = create_df(
        spark,
        "node int, parent int, weight bigint",
        ((node, parent, node) for node, parent in parents.items()),
    )
    assert (
        dict(collect_sorted_tuples(graphs.sum_descendant_weights(nodes_df, ["weight"])))
        == expected
    )


def test_connected_components_with_multiple_edges_per_node(spark):
    rng = Random(3)
    path = rng.sample(range(1000, 2000), 60)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [*zip(path, path[1:]), *zip(path[1:], path), (5000, 5000)]
    component_by_node = {}
    for src, dst in edges:
        if src != dst:
            merged = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    components_df = graphs.connected_components(
        create_df(spark, "one int, other int", edges)
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_find_roots_converges_in_few_iterations_on_a_long_chain(spark, monkeypatch):
    iterations = []
    original_climb = graphs._climb
    monkeypatch.setattr(
        graphs,
        "_climb",
        lambda state: iterations.append(state) or original_climb(state),
    )
    chain_df = spark.range(4000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    assert graphs.find_roots(chain_df).where("top = 0 AND depth = node").count() == 4000
    assert len(iterations) == 6


def test_nullify_invalid_parents_clears_unknown_parents_and_self_references(spark):
    nodes_df = create_df(
        spark, "node int, parent int", [(1, 1), (2, 1), (3, 99), (4, None)]
    )
    assert collect_sorted_tuples(graphs.nullify_invalid_parents(nodes_df)) == [
        (1, None),
        (2, 1),
        (3, None),
        (4, None),
    ]
