"""Connected components against a plain union of sets, on shapes that contract at different speeds."""

from itertools import combinations

from playmart.operators.components import connected_components


def _by_hand(links):
    groups = {}
    for a, b in links:
        if a != b:
            one = groups.get(a, {a}) | groups.get(b, {b})
            groups.update(dict.fromkeys(one, one))
    return {frozenset(g) for g in groups.values()}


def test_chains_stars_and_cliques(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, 100 + i) for i in range(1, 80)]
    clique = [*combinations(range(300, 312), 2)]
    hubs = [(400 + i, 500 + j) for i in range(3) for j in range(9)]
    odd = [(7, 7), (900, 900), (1, 0), (0, 1), (-5, -6)]
    links = chain + star + clique + hubs + odd
    groups = {}
    for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        groups.setdefault(r.root, set()).add(r.node)
    assert all(root in nodes for root, nodes in groups.items())
    assert {frozenset(g) for g in groups.values()} == _by_hand(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
