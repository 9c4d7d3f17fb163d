from vaultline.operators.components import connected_components


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(10, 400)]
    links = spark.createDataFrame([*chain, (3, 1), (1, 3), (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {i: 10 for i in range(10, 401)} | {1: 1, 3: 1}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
