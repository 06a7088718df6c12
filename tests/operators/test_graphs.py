"""Test connected components, greedy selection and ranking, especially across partitions."""

import random
from itertools import pairwise

from tests.support.frames import frame
from tests.support.graphs import components
from tests.support.rows import assert_same_rows, group_by, collect_rows
from tilewright.operators.graphs import connected_components, select_claims_greedily
from tilewright.operators.ranking import with_group_rank


def assert_components(spark, edges, locality_keys):
    src, dst = zip(*edges)
    components_df = connected_components(
        frame(spark, node_a=src, node_b=dst, x=locality_keys), ["x"]
    )
    assert_same_rows(
        collect_rows(components_df), components({*src, *dst}, edges).items()
    )


def test_long_chain_is_one_component(spark, any_scale):
    edges = list(pairwise(random.Random(15).sample(range(3000), 3000)))
    assert_components(spark, edges, range(len(edges)))


def test_each_node_appears_once_with_random_locality_keys(spark, any_scale):
    rng = random.Random(16)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(0, node) for node in range(300, 400)] + edges[:50]
    assert_components(spark, edges, [rng.random() for _ in edges])


def test_greedy_selection_matches_sequential_reference(spark, any_scale):
    rng = random.Random(17)
    required = {
        item: {item // 2 + rng.randrange(4) for _ in range(3)} for item in range(200)
    }
    # Add a dependency chain in which each item determines whether the next is selected.
    required |= {item: {item, item + 1} for item in range(1000, 1150)}
    order = rng.sample(range(200), 200) + list(range(1000, 1150))
    allocated, expected = set(), []
    for item in order:
        if allocated.isdisjoint(required[item]):
            allocated |= required[item]
            expected += [(item, resource) for resource in required[item]]

    claims = [
        (item, resource, priority)
        for priority, item in enumerate(order)
        for resource in required[item]
    ]
    items, resources, priorities = zip(*claims)
    claims_df = frame(
        spark, item=items, resource=resources, priority=priorities, x=items
    )
    assert_same_rows(
        collect_rows(
            select_claims_greedily(claims_df, ["x"]).select("item", "resource")
        ),
        expected,
    )


def test_greedy_selection_terminates_when_many_iterations_are_needed(
    spark, monkeypatch
):
    def repartition_by_x(df, *_):
        return df.repartitionByRange(2, "x")

    # Adjacent items are always in different partitions, so each iteration resolves only two items.
    monkeypatch.setattr("tilewright.operators.graphs._in_stretches", repartition_by_x)
    claims_df = spark.range(56).selectExpr(
        "id AS item",
        "explode(array(id, id + 1)) AS resource",
        "id AS priority",
        "id % 2 AS x",
    )
    selected = collect_rows(
        select_claims_greedily(claims_df, ["x"]).select("item").distinct()
    )
    assert sorted(selected) == [(item,) for item in range(0, 56, 2)]


def test_group_ranks_are_consecutive_across_partitions(spark, any_scale):
    rng = random.Random(18)
    rows = list(zip(rng.choices("aaaaaabbc", k=500), rng.sample(range(10**6), 500)))
    expected = [
        (*row, rank, len(members))
        for members in group_by(sorted(rows), lambda row: row[0]).values()
        for rank, row in enumerate(members)
    ]
    keys, values = zip(*rows)
    ranked_df = with_group_rank(
        frame(spark, key=keys, value=values), ["key"], ["value"]
    )
    assert_same_rows(collect_rows(ranked_df), expected)
