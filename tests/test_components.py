from __future__ import annotations

from random import Random

from tests.helpers import values
from tillwire.operators.components import connected_components


def test_path_and_star_graphs_each_form_one_component(spark, as_on_a_cluster):
    path_nodes = Random(0).sample(range(-5, 35), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((500, node) for node in range(100, 300)),
        (100, 500),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (900, 900), (901, None)], "a bigint, b bigint"
    )
    assert values(connected_components(edges_df, "a", "b"), "node", "component") == [
        *((node, -5) for node in range(-5, 35)),
        *((node, 100) for node in [*range(100, 300), 500]),
    ]
