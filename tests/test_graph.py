import random

from eventflow.operators.graph import components


def test_long_path_in_random_order_is_one_component(spark):
    names = list(range(300))
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in [*names, 900]], "node long")
    got = {r.node: r.label for r in components(nodes, edges).collect()}
    assert got == {**{n: 0 for n in names}, 900: 900}


def test_no_edges_nulls_and_loops(spark):
    edges = spark.createDataFrame([("a", "a"), (None, "b"), ("c", "b"), ("b", "c")], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "node string")
    assert {r.node: r.label for r in components(nodes, edges).collect()} == {"a": "a", "b": "b", "c": "b"}
    assert {r.node: r.label for r in components(nodes, edges.limit(0)).collect()} == {n: n for n in "abc"}
