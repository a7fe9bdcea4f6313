"""Connected components of small link tables."""

from cardlens.functions import components


def test_smallest_reachable_follows_long_chains(spark):
    links = [(n, n + 1) for n in range(300)] + [(1000, 1002), (1002, 1001), (5000, 5000), (None, 4)]
    found = {r.node: r.root for r in components.smallest_reachable(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {n: 0 for n in range(301)} | {n: 1000 for n in (1000, 1001, 1002)}
