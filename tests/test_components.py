"""Connected components of chains, stars and random graphs."""

import random

from tagtrail.operators.components import connected_components


def _labels(edges):
    label = {}

    def root(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {x: root(x) for x in list(label)}


def test_labels_are_smallest_nodes(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    zigzag = [(2000 + (i * 37) % 101, 2000 + ((i + 1) * 37) % 101) for i in range(100)]
    star = [(9000, i) for i in range(3000, 3400)] + [(3399, 4000), (5, 5)]
    loose = [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)]
    edges = chain + zigzag + star + loose + [(b, a) for a, b in loose[:20]]
    rng.shuffle(edges)
    table = spark.createDataFrame(edges, "src long, dst long")
    assert {r.node: r.label for r in connected_components(table).collect()} == _labels(edges)
    assert connected_components(table.limit(0)).count() == 0
