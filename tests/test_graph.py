import random
from itertools import pairwise

import pytest

from eventkeep.operators import graph
from tests.support import collect_rows


def test_resolve_roots_handles_long_chains(spark):
    chain = random.Random(1).sample(range(1000), 300)
    edges = [*pairwise(chain), (-1, chain[-2]), (-2, -3)]
    expected = [(node, chain[-1], 299 - index) for index, node in enumerate(chain[:-1])]
    roots_df = graph.resolve_roots(
        spark.createDataFrame(edges, "node long, target long")
    )
    assert collect_rows(roots_df) == sorted(
        [*expected, (-1, chain[-1], 2), (-2, -3, 1)]
    )


def test_resolve_roots_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_PASSES", 2)
    with pytest.raises(ValueError, match="cycle"):
        graph.resolve_roots(
            spark.createDataFrame([(1, 2), (2, 1)], "node long, target long")
        )


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(2)
    path_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(999, leaf) for leaf in range(100, 200)]
    sparse_edges = [tuple(rng.sample(range(200, 400), 2)) for _ in range(120)]
    edges = path_edges + star_edges + sparse_edges + sparse_edges[:5]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame([*edges, (500, 500)], "a long, b long")
    expected = sorted((node, min(component)) for node, component in components.items())
    assert collect_rows(graph.connected_components(edges_df)) == expected
