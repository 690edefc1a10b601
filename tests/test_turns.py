"""Block-wise resource allocation must match sequential processing, regardless of block boundaries."""

import random
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.operators import turns
from shelfline.operators.turns import USED_UP, find_rejected_turns
from tests.one_by_one import group_by_key
from tests.support import assert_same_rows

CLAIM_SCHEMA = "turn bigint, resource bigint, amount bigint, supply bigint"


def find_rejections_sequentially(claims: list[tuple]) -> list[tuple]:
    allocated, rejections = Counter(), []
    for turn, rows in group_by_key(claims, 0).items():
        failed_resources = [
            resource
            for _, resource, amount, supply in rows
            if (
                supply > allocated[resource]
                if amount == USED_UP
                else supply - allocated[resource] < amount
            )
        ]
        if failed_resources:
            rejections.append((turn, min(failed_resources)))
        else:
            allocated.update({resource: amount for _, resource, amount, _ in rows})
    return rejections


def assert_matches_sequential(spark, claims: list[tuple], block_claims: int) -> None:
    assert_same_rows(
        find_rejected_turns(spark.createDataFrame(claims, CLAIM_SCHEMA), block_claims),
        find_rejections_sequentially(claims),
    )


@pytest.mark.parametrize("block_claims", [60, 10_000])
def test_random_overlapping_claims_match_sequential(spark, block_claims):
    rng = random.Random(5)
    supplies = [rng.choice([-1, 1, 1, 6, 15, 1000]) for _ in range(40)]
    claims = [
        (
            turn * 2**33,
            resource,
            rng.choice([USED_UP, 1, 1, 1, 2, 3]),
            supplies[resource],
        )
        for turn in range(-60, 60)
        for resource in rng.sample(range(40), rng.randint(1, 3))
    ]
    assert_matches_sequential(spark, claims, block_claims)


def test_dependency_chain_rejects_alternate_turns_without_repartitioning_per_block(
    spark, monkeypatch
):
    split_spy = Mock(wraps=turns._cut_into_blocks)
    monkeypatch.setattr(turns, "_cut_into_blocks", split_spy)
    claims = [
        (turn, resource, 1, 1) for turn in range(48) for resource in (turn, turn + 1)
    ]
    assert [turn for turn, _ in find_rejections_sequentially(claims)] == list(
        range(1, 48, 2)
    )
    assert_matches_sequential(spark, claims, block_claims=24)
    assert split_spy.call_count == 2


def test_later_allocation_does_not_satisfy_earlier_used_up_claim(spark):
    # Resource 1 leaves turn 3 unresolved for one pass, while turn 4 consumes the resource in turn 3's USED_UP claim.
    initial_claims = [(1, 0, 9, 1), (1, 1, 1, 1), (2, 0, 9, 1)]
    claims = [
        *initial_claims,
        (3, 1, 1, 1),
        (3, 2, USED_UP, 1),
        (4, 2, 1, 1),
        (5, 2, USED_UP, 1),
    ]
    assert find_rejections_sequentially(claims) == [(1, 0), (2, 0), (3, 2)]
    assert_matches_sequential(spark, claims, block_claims=3)


@pytest.mark.usefixtures("as_if_large")
def test_oversized_turns_and_skewed_resource_are_split(spark):
    oversized_claims = [
        (turn, resource, 1, 1) for turn in (7, 9) for resource in range(600)
    ]
    skewed_claims = [(turn, -1, 1, 250) for turn in range(10, 610)]
    assert_matches_sequential(spark, oversized_claims + skewed_claims, block_claims=100)
    blocks = turns._cut_into_blocks(
        spark.createDataFrame(oversized_claims + skewed_claims, CLAIM_SCHEMA), 100
    )
    assert (
        blocks.groupBy("block", "piece").count().agg(F.max("count")).first()[0] <= 130
    )


@settings(
    max_examples=500,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 3), st.integers(0, 3), min_size=1),
        min_size=1,
        max_size=10,
    ),
    st.lists(st.integers(-1, 6), min_size=4, max_size=4),
    st.data(),
)
def test_block_results_are_consistent_with_sequential(requests, supplies, data):
    claims = [
        (turn, key, amount, supplies[key])
        for turn, request in enumerate(requests)
        for key, amount in request.items()
    ]
    start = data.draw(st.integers(0, len(requests) - 1))
    prior_demand = sum(map(Counter, requests[:start]), Counter())
    columns = ("turn", "resource", "amount", "supply", "asked_earlier")
    block = [
        dict(zip(columns, (*claim, prior_demand[claim[1]])))
        for claim in claims
        if claim[0] >= start
    ]
    expected = dict(find_rejections_sequentially(claims))
    for result in turns._evaluate_block(pa.Table.from_pylist(block)).to_pylist():
        if result["is_refused"] or result["resource"] is None:
            assert result["resource"] == expected.get(result["turn"])
        else:
            assert start > 0
