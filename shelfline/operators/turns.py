"""Distributed first-come, first-served (FCFS) allocation of limited resources to atomic requests.

Each request is identified by its ``turn`` and has one claim per resource. Its outcome depends on all earlier
granted requests, so the result must match sequential processing. Two optimizations keep the work distributed:

* Most resources have enough supply for their total demand. Their claims cannot fail and are filtered out first.
* The contended claims are partitioned into blocks of consecutive turns, which are evaluated in parallel. Each
  block uses lower and upper bounds on what earlier blocks allocate. It resolves the turns that have the
  same outcome under both bounds, and defers the rest to the next iteration.

The first block has no predecessors, so every iteration resolves at least that block. If an iteration makes
little further progress, the turns form a dependency chain and the remaining blocks are processed sequentially.
"""

import math
import sys
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from shelfline.functions.numbers import null_to_zero
from shelfline.operators.frames import union_all
from shelfline.operators.joins import aggregate_by_key
from shelfline.operators.ranking import running_totals
from shelfline.workspace import checkpoint, make_scratch_path

# Pickle this module by value so executors can run the UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CLAIMS = 250_000
# Sentinel amount: the claim allocates nothing and requires earlier turns to have exhausted the resource.
USED_UP = 0


def find_rejected_turns(
    claims: DataFrame, block_claims: int = BLOCK_CLAIMS
) -> DataFrame:
    """Return each rejected ``turn`` with the lowest ``resource`` whose claim failed.

    ``claims`` has one row per ``turn`` (a bigint) and ``resource``, with the requested ``amount`` and the
    resource's initial ``supply``. In ascending order, a turn is allocated all its amounts if each is still
    available, and nothing otherwise. Each task holds at most roughly ``block_claims`` claims.
    """
    rejected_dfs = []
    pending = checkpoint(_filter_contended_claims(claims))
    previous_count = math.inf
    while (pending_count := pending.count()) > block_claims:
        blocks = _cut_into_blocks(pending, block_claims)
        if previous_count - pending_count < 2 * block_claims:
            rejected_dfs.append(_resolve_blocks_sequentially(blocks))
            break
        decisions = checkpoint(_merge_partial_verdicts(_evaluate_claims(blocks)))
        rejected_dfs.append(decisions.filter("is_refused"))
        pending = checkpoint(_get_pending_claims(pending, decisions))
        previous_count = pending_count
    else:
        last_block = pending.withColumns(
            {"block": lit(0), "piece": lit(0), "asked_earlier": lit(0)}
        )
        rejected_dfs.append(_evaluate_claims(last_block).filter("is_refused"))
    return union_all(rejected_dfs).select("turn", "resource")


def _filter_contended_claims(claims: DataFrame) -> DataFrame:
    can_fail = (F.sum("amount") > F.min("supply")) | bool_or(col("amount") == USED_UP)
    contended_resources = aggregate_by_key(
        claims, "resource", can_fail.alias("can_fail")
    ).filter("can_fail")
    return claims.join(contended_resources, "resource", "left_semi").select(
        "turn", "resource", "amount", "supply"
    )


def _cut_into_blocks(claims: DataFrame, block_claims: int) -> DataFrame:
    """Add each claim's ``block`` and ``piece``, and the cumulative demand for its resource in earlier blocks.

    Even-numbered blocks hold the turns between two multiples of ``block_claims``. A turn that crosses a boundary
    gets its own block, so an oversized turn can be hash-partitioned by resource across several tasks.
    """
    turn_sizes = running_totals(
        claims.groupBy("turn").count(), ["turn"], {"end": col("count")}
    )
    first_offset = col("end") - col("count")
    last_offset = col("end") - 1
    blocks = turn_sizes.select(
        "turn",
        (floor(first_offset / block_claims) + floor(last_offset / block_claims)).alias(
            "block"
        ),
        ceil(col("count") / block_claims).alias("pieces"),
    )
    hash_bucket = pmod(xxhash64("resource"), col("pieces"))
    assigned_claims = checkpoint(
        claims.join(blocks, "turn").withColumn("piece", hash_bucket).drop("pieces")
    )
    prior_window = (
        Window.partitionBy("resource")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_demand = assigned_claims.groupBy("resource", "block").agg(
        null_to_zero(F.sum(F.sum("amount")).over(prior_window)).alias("asked_earlier")
    )
    return assigned_claims.join(prior_demand, ["resource", "block"])


def _resolve_blocks_sequentially(blocks: DataFrame) -> DataFrame:
    """Return the rejected turns, reading one block at a time and carrying forward allocations later blocks need."""
    spark = blocks.sparkSession
    scratch_path = make_scratch_path(spark, "turns")
    last_use = aggregate_by_key(blocks, "resource", F.max("block").alias("last_block"))
    partitioned = blocks.join(last_use, "resource").repartition("block", "piece")
    partitioned.write.parquet(f"{scratch_path}/claims", partitionBy="block")
    staged = spark.read.parquet(f"{scratch_path}/claims").withColumn(
        "asked_earlier", lit(0)
    )

    allocated = staged.select(
        "resource", "last_block", col("amount").alias("taken")
    ).limit(0)
    for block in sorted(staged.agg(collect_set("block")).first()[0]):
        claims = staged.filter(col("block") == block)
        joined = claims.join(allocated.drop("last_block"), "resource", "left")
        decisions = checkpoint(
            _merge_partial_verdicts(
                _evaluate_claims(
                    joined.withColumn("supply", col("supply") - null_to_zero("taken"))
                )
            )
        )
        decisions.filter("is_refused").write.parquet(
            f"{scratch_path}/refusals", mode="append"
        )
        granted = claims.join(decisions.filter(~col("is_refused")), "turn", "left_semi")
        carryover = allocated.union(
            granted.select("resource", "last_block", "amount")
        ).filter(col("last_block") > block)
        allocated = checkpoint(
            carryover.groupBy("resource", "last_block").agg(
                F.sum("taken").alias("taken")
            )
        )
    return spark.read.parquet(f"{scratch_path}/refusals")


def _evaluate_claims(claims: DataFrame) -> DataFrame:
    resource_type = claims.schema["resource"].dataType.simpleString()
    output_schema = f"turn bigint, resource {resource_type}, is_refused boolean"
    return claims.groupBy("block", "piece").applyInArrow(_evaluate_block, output_schema)


def _evaluate_block(block: pa.Table) -> pa.Table:
    """Return each turn's first resource whose claim may fail, and whether that failure is certain.

    A turn with no such resource is granted.
    """
    block = block.sort_by([("turn", "ascending"), ("resource", "ascending")])
    turns, resources, amounts, supplies, prior_demand = (
        block[name].to_pylist()
        for name in ("turn", "resource", "amount", "supply", "asked_earlier")
    )
    min_allocated = dict.fromkeys(resources, 0)
    max_allocated = dict(zip(resources, prior_demand))

    decisions = []
    for turn, rows in groupby(zip(turns, resources, amounts, supplies), itemgetter(0)):
        claims = list(rows)
        blocking_resource, is_rejected = None, False
        for _, resource, amount, supply in claims:
            fails_at_bounds = [
                remaining > 0 if amount == USED_UP else remaining < amount
                for remaining in (
                    supply - max_allocated[resource],
                    supply - min_allocated[resource],
                )
            ]
            if any(fails_at_bounds):
                blocking_resource = resource
                is_rejected = all(fails_at_bounds)
                break
        for _, resource, amount, _ in claims:
            max_allocated[resource] += 0 if is_rejected else amount
            min_allocated[resource] += amount if blocking_resource is None else 0
        decisions.append(
            {"turn": turn, "resource": blocking_resource, "is_refused": is_rejected}
        )
    fields = {
        "turn": pa.int64(),
        "resource": block["resource"].type,
        "is_refused": pa.bool_(),
    }
    return pa.Table.from_pylist(decisions, pa.schema(fields))


def _merge_partial_verdicts(decisions: DataFrame) -> DataFrame:
    is_rejected = coalesce(min_by("is_refused", "resource"), lit(False))
    return decisions.groupBy("turn").agg(
        F.min("resource").alias("resource"), is_rejected.alias("is_refused")
    )


def _get_pending_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the claims of pending turns, with granted amounts deducted from their supply.

    A granted turn may follow a pending one, but it was granted only because the supply covers both,
    so deducting its amounts first does not change any outcome. The exception is a ``USED_UP`` claim,
    which must not be satisfied by a later turn's allocation.
    """
    is_granted = col("resource").isNull()
    granted = claims.join(decisions.filter(is_granted), "turn", "left_semi")
    allocated = aggregate_by_key(
        granted,
        "resource",
        F.sum("amount").alias("taken"),
        F.max("turn").alias("taker"),
    )
    skip_deduction = (col("amount") == USED_UP) & (col("taker") > col("turn"))
    remaining_supply = col("supply") - null_to_zero(when(~skip_deduction, col("taken")))
    return (
        claims.join(
            decisions.filter(~is_granted & ~col("is_refused")), "turn", "left_semi"
        )
        .join(allocated, "resource", "left")
        .select("turn", "resource", "amount", remaining_supply.alias("supply"))
    )
