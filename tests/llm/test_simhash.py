"""Tests for SimHash fingerprints against a reference implementation, and pigeonhole search against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from shelfline.llm import queries, simhash
from shelfline.llm.hamming_links import find_spanning_edges
from shelfline.llm.pigeonhole import allocate_thresholds, choose_part_count, plan_search
from shelfline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from shelfline.session import temporary_settings
from shelfline.workspace import checkpoint
from tests.llm.corpora import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, records


def compute_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        labels
        != (
            new_labels := np.where(
                adjacency | adjacency.T, labels, labels[:, None]
            ).min(axis=1)
        )
    ).any():
        labels = new_labels
    return labels


def cluster_by_brute_force(fingerprints: list[int], max_distance: int) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return label_connected_components(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def stored(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    return checkpoint(spark.createDataFrame(zip(signed.tolist()), "fingerprint bigint"))


@pytest.mark.parametrize(
    ("max_distance", "parts"), [(4, None), (4, 2), (4, 3), (4, 8), (0, None), (7, 4)]
)
def test_spanning_edge_components_match_brute_force(spark, max_distance, parts):
    rng = random.Random(2)

    def flip_bits(value: int, distance: int, bits=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, distance))

    centres = [rng.getrandbits(rng.choice([24, 64])) for _ in range(150)]
    boundary_values = [
        flip_bits(centre, max_distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(2**64 - 1, rng.randint(0, 6), range(0, 64, 3)) for _ in range(150)
    ]
    values = sorted({0, *centres, *boundary_values, *dense_cluster})

    adjacency = np.zeros((len(values), len(values)), bool)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ):
        for a, b in find_spanning_edges(
            stored(spark, values), max_distance, parts, tile_rows=16
        ).collect():
            adjacency[values.index(a % 2**64), values.index(b % 2**64)] = True
    assert np.array_equal(
        label_connected_components(adjacency),
        cluster_by_brute_force(values, max_distance),
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    dense_cluster = sorted({1 << a | 1 << b for a in range(64) for b in range(64)})
    assert (
        len(dense_cluster) - 1
        <= find_spanning_edges(stored(spark, dense_cluster), 4).count()
        < 20 * len(dense_cluster)
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1) ** 3
    candidates = [
        limits for limits in product(range(-1, 5), repeat=3) if sum(limits) == 4 - 3 + 1
    ]
    for i, actual in enumerate(allocate_thresholds(costs).T.tolist()):
        total_costs = {
            limits: sum(
                costs[part, limit, i] for part, limit in enumerate(limits) if limit >= 0
            )
            for limits in candidates
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_correlated_bits_are_grouped_into_one_skipped_part(spark):
    rng = random.Random(4)
    correlated_bits = tuple(range(0, 64, 5))
    mask = sum(1 << bit for bit in correlated_bits)
    values = [rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(3000)]
    plan = plan_search(stored(spark, values), max_distance=4)
    assert tuple(sorted(plan.parts[0].bits)) == correlated_bits
    assert set(plan.thresholds(np.array(values, np.uint64))[0]) == {-1}
    assert [choose_part_count(size, 4) for size in (10**4, 10**8, 10**11)] == [5, 3, 2]


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_are_grouped_and_deduplicated_to_one_row_per_group(
    odd_docs, no_docs
):
    hashes = [compute_simhash(text) for _, text in EDGE_CASE_ROWS]
    actual = [
        (doc_id, value % 2**64, group_id)
        for doc_id, value, group_id in near_duplicate_groups(odd_docs).collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, value, doc_id if value else 0)
            for (doc_id, _), value in zip(EDGE_CASE_ROWS, hashes)
        ],
    )
    first_row_by_hash = {
        value: row for row, value in reversed(list(zip(EDGE_CASE_ROWS, hashes)))
    }
    extra_values = ("mine",) * len(COLLIDING_COLUMN_NAMES)
    assert_same_rows(
        drop_near_duplicates(odd_docs),
        [row + extra_values for row in first_row_by_hash.values()],
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_drops_near_duplicates_with_full_graph_contraction(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FINISH_LINKS", 0)
    texts = [
        *(f"{prose(0, 5000)} edit {i}" for i in range(40)),
        *map(prose, range(1, 20)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert_same_rows(deduped_df.select("doc_id"), zip([0, *range(40, 59)]))


def test_query_matches_brute_force(spark, sample):
    doc_ids, hashes = zip(
        *sorted(
            (row["doc_id"], compute_simhash(row["text"]))
            for row in records(sample, "documents")
        )
    )
    groups = cluster_by_brute_force(hashes, 4)
    expected = [
        (doc_ids[i], f"{hashes[i]:016x}", doc_ids[min_index])
        for i, min_index in enumerate(groups)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample), expected)
