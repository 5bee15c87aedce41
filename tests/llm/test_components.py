"""Connected components against a plain search over small random graphs."""

import random

from crashlake.llm.components import connected_components


def _plain(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {(x, find(x)) for x in parent if find(x) != x}


def test_chains_stars_and_random_graphs_reach_their_smallest_node(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1040), 40)
    pairs = list(zip(chain, chain[1:]))
    pairs += [(2000, x) for x in range(2001, 2060)] + [(2999, x) for x in range(2960, 2999)]
    pairs += [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(7, 7), (2001, 2000)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == _plain(pairs)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
