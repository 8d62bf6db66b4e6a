"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from solestat.functions.graph import connected_components


def components(links):
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        for node in merged:
            group[node] = merged
    return {node: min(members) for node, members in group.items()}


def graphs():
    draw = random.Random(5)
    yield "chain", [(i, i + 1) for i in range(300)]
    yield "star", [(900, i) for i in range(200)]
    yield "random", [(draw.randrange(400), draw.randrange(400)) for _ in range(300)]
    yield "negative ids, repeats and self links", [(-5, 7), (7, -5), (7, 7), (3, 3), (-(2**62), 2**62)]
    yield "empty", []


@pytest.mark.parametrize("name,links", list(graphs()), ids=[name for name, _ in graphs()])
def test_components_are_labelled_by_their_smallest_node(spark, name, links):
    table = spark.createDataFrame(links + [(None, 4), (4, None)], "u bigint, v bigint")
    found = connected_components(table, "u", "v").collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.component for row in found} == components(links)
