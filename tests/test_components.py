"""Test connected components against a flood-fill reference implementation."""

import random
from collections import defaultdict

import pytest

from shelfline.operators.components import connected_components
from tests.support import assert_same_rows


def flood_fill(edges: list[tuple[int, int]]) -> list[tuple]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        rows += [(node, min(component), len(component)) for node in component]
    return rows


@pytest.mark.parametrize(
    "finish_edges", [0, 100, 10_000], ids=["only contraction", "both", "only finishing"]
)
def test_matches_flood_fill_on_chain_star_and_random_graphs(spark, finish_edges):
    rng = random.Random(4)
    chain_edges = [(2**40 + node, 2**40 + node + 1) for node in range(150)]
    star_edges = [(-1, -node) for node in range(1, 300)]
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges = chain_edges + star_edges + random_edges + random_edges[:20]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), finish_edges
    )
    assert_same_rows(result_df, flood_fill(edges))
