from random import Random

import pytest

from skyvigil.operators.components import connected_components
from skyvigil.settings import FINAL_STEP_LINKS
from tests.support import find_connected_components, create_df, collect_rows


def build_graph() -> tuple[list[int], list[tuple[int, int]]]:
    """Build a graph with a long chain, a star, random edges, self-loops, duplicate edges and isolated nodes."""
    rng = Random(5)
    edges = [(n, n + 1) for n in range(-60, 60)] + [(199, n) for n in range(100, 150)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    return list(range(-60, 310)), [*edges, (305, 305), (1, 0), (0, 1)]


@pytest.mark.parametrize(
    ("kind", "name", "final_step_links"),
    [("bigint", int, 1000), ("bigint", int, 0), ("string", "ñ {}".format, 60)],
    ids=["final step only", "contraction only", "both, on names"],
)
def test_components_match_brute_force(spark, kind, name, final_step_links):
    spark = spark.newSession()
    spark.conf.set(FINAL_STEP_LINKS.key, final_step_links)
    node_ids, id_pairs = build_graph()
    weights = {name(n): n % 3 for n in node_ids}
    edges = [(name(a), name(b)) for a, b in id_pairs]
    result = connected_components(
        create_df(spark, {"node": kind, "weight": "int"}, weights.items()),
        create_df(spark, {"x": kind, "y": kind}, edges),
    )
    assert sorted(collect_rows(result, "node", "component", "total_weight")) == sorted(
        (node, min(component), sum(map(weights.get, component)))
        for node, component in find_connected_components(weights, edges).items()
    )
