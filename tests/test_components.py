"""Connected components of link tables."""

from blotter.operators.components import connected_components


def test_components_of_a_long_chain_a_star_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 40)] + [(5, 5), (None, 3), (20, 7), (20, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(20, 40))}
