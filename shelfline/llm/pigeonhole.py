"""Plan the bucket probes needed to find all 64-bit fingerprints within a given Hamming distance of a query.

Follows Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into ``m`` parts and give each a
threshold of at least -1, such that the thresholds sum to ``distance - m + 1``. Two fingerprints within the distance
then differ by no more than the threshold in at least one part. Any such allocation finds every neighbour, so each
fingerprint uses its own lowest-cost one: it skips a part (-1) where its value is frequent and searches a larger
radius in another. Correlated bits are grouped into the same part, which confines skew to parts that can be skipped.
The estimates affect only the cost, never the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import spans

BITS = 64
# Parts are split into blocks of at most this many bits, each with a full histogram of its values.
BLOCK_BITS = 13
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 30
_ENTRIES_PER_BATCH = 2**18

Bits = tuple[int, ...]


@dataclass(frozen=True)
class Part:
    """A group of bit positions, split into ``blocks``.

    ``shares[b][d, v]`` is the fraction of fingerprints at Hamming distance ``d`` from value ``v`` in block ``b``.
    """

    blocks: tuple[Bits, ...]
    shares: tuple[np.ndarray, ...]

    @property
    def bits(self) -> Bits:
        """All bit positions in the part."""
        return sum(self.blocks, ())

    def share_within(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of candidates per threshold and fingerprint, assuming independent blocks."""
        total, *others = (
            table[:, _extract_bits(fingerprints, bits)]
            for bits, table in zip(self.blocks, self.shares)
        )
        for other in others:
            total = np.array(
                [(total[: d + 1] * other[d::-1]).sum(axis=0) for d in range(len(total))]
            )
        return total.cumsum(axis=0)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning used to search ``size`` distinct fingerprints within ``max_distance``."""

    size: int
    max_distance: int
    parts: tuple[Part, ...]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds, indexed by part and fingerprint."""
        costs = []
        for part in self.parts:
            probes = np.array(
                [
                    [_hamming_ball_size(len(part.bits), radius)]
                    for radius in range(self.max_distance + 1)
                ]
            )
            costs.append(
                self.size * part.share_within(fingerprints) + PROBE_COST * probes
            )
        return allocate_thresholds(np.array(costs))

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        """Yield batches of index and probe entries as ``(part_index, signatures, fingerprints, is_probe)``."""
        for part_index, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(fingerprints))
        ):
            mask = np.uint64(_bit_mask(part.bits))
            yield part_index, fingerprints & mask, fingerprints, False
            for distance in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _bit_mask(flipped)
                        for flipped in combinations(part.bits, distance)
                    ],
                    np.uint64,
                )
                queries = fingerprints[thresholds >= distance]
                for span in spans(
                    np.full(len(queries), len(flip_masks)), _ENTRIES_PER_BATCH
                ):
                    signatures = (queries[span, None] & mask) ^ flip_masks
                    yield part_index, signatures.ravel(), queries[span].repeat(
                        len(flip_masks)
                    ), True


def plan_search(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> SearchPlan:
    """Build a plan by profiling all distinct ``fingerprint`` values in two passes that collect only fixed-size counts.

    By default, ``num_parts`` is derived from the number of fingerprints.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must lie between 0 and {BITS - 1}")
    size = fingerprints.count()
    cooccurrence = _sum_over_batches(
        fingerprints, _bit_cooccurrence_counts, (BITS, BITS)
    ) / max(size, 1)
    groups = group_correlated_bits(
        cooccurrence, num_parts or choose_part_count(size, max_distance)
    )
    layout = [_split_evenly(bits, math.ceil(len(bits) / BLOCK_BITS)) for bits in groups]
    blocks = sum(layout, ())

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(values, bits), minlength=2**BLOCK_BITS)
                for bits in blocks
            ]
        )

    histograms = _sum_over_batches(
        fingerprints, count_values, (len(blocks), 2**BLOCK_BITS)
    ) / max(size, 1)
    shares = {
        bits: _shares_by_distance(hist, len(bits), max_distance)
        for bits, hist in zip(blocks, histograms)
    }
    return SearchPlan(
        size,
        max_distance,
        tuple(Part(part, tuple(map(shares.get, part))) for part in layout),
    )


def choose_part_count(size: int, max_distance: int) -> int:
    """Return the number of parts that minimizes the cost for uniformly distributed fingerprints.

    A larger corpus gets fewer, wider parts, trading more probes for much smaller buckets.
    """

    def estimate_cost(num_parts: int) -> float:
        radii = [
            len(chunk) - 1
            for chunk in _split_evenly(range(max_distance + 1), num_parts)
        ]
        return sum(
            _hamming_ball_size(BITS // num_parts, radius) for radius in radii
        ) * (PROBE_COST + size / 2 ** (BITS / num_parts))

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[Bits]:
    """Greedily build equal-sized parts, each time adding the unassigned bit most correlated with the current part.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set.
    """
    means = np.diag(cooccurrence)
    stddev = np.sqrt(means * (1 - means)) + 1e-9
    correlation = (
        np.abs(cooccurrence - np.outer(means, means))
        / np.outer(stddev, stddev)
        * (1 - np.eye(BITS))
    )
    unassigned, groups = list(range(BITS)), []
    for slots in _split_evenly(range(BITS), num_parts):
        group = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Choose thresholds by dynamic programming, given ``costs[part, threshold, fingerprint]`` for thresholds from 0.

    A threshold of ``t`` uses ``t + 1`` units and a skipped part uses none. The total must be ``max_distance + 1``.
    """
    num_parts, budget, num_fingerprints = costs.shape
    min_costs = np.full((budget + 1, num_fingerprints), np.inf)
    min_costs[0] = 0
    allocations = np.zeros((num_parts, budget + 1, num_fingerprints), np.int64)
    for part, part_costs in enumerate(np.pad(costs, ((0, 0), (1, 0), (0, 0)))):
        for total in range(budget, 0, -1):
            candidate_costs = part_costs[: total + 1] + min_costs[total::-1]
            allocations[part, total], min_costs[total] = candidate_costs.argmin(
                axis=0
            ), candidate_costs.min(axis=0)

    thresholds = np.empty((num_parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, budget)
    for part in reversed(range(num_parts)):
        thresholds[part] = allocations[part, remaining, np.arange(num_fingerprints)] - 1
        remaining -= thresholds[part] + 1
    return thresholds


def _sum_over_batches(
    fingerprints: DataFrame, count_fn, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting count matrices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy().view(np.uint64))
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.take(cells)})

    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    partials = (
        fingerprints.select("fingerprint")
        .coalesce(parallelism)
        .mapInArrow(count_partition, "cell bigint, count bigint")
    )
    totals = partials.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _bit_cooccurrence_counts(fingerprints: np.ndarray) -> np.ndarray:
    bits = (fingerprints[:, None] >> np.arange(BITS, dtype=np.uint64) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64)


def _shares_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width)
    shares = np.zeros((max_distance + 1, len(values)), np.float32)
    shares[0] = histogram[values]
    for bit in range(width):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _split_evenly(items: Sequence[int], num_chunks: int) -> tuple[Bits, ...]:
    return tuple(tuple(chunk.tolist()) for chunk in np.array_split(items, num_chunks))


def _hamming_ball_size(width: int, radius: int) -> float:
    return float(sum(math.comb(width, distance) for distance in range(radius + 1)))


def _bit_mask(bits: Bits) -> int:
    return sum(1 << bit for bit in bits)
