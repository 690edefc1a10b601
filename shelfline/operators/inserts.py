"""Determine which atomic insert transactions a database would accept if it ran them serially."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, substring_index, when

from shelfline.operators.cleaning import find_duplicate_keys
from shelfline.operators.constraints import (
    TableRules,
    Tables,
    check_violations,
    foreign_key_violations,
)
from shelfline.operators.frames import union_all
from shelfline.operators.joins import checkpoint_keys, prepare_join_keys
from shelfline.operators.turns import BLOCK_CLAIMS, USED_UP, find_rejected_turns
from shelfline.workspace import checkpoint

Inserts = Mapping[TableRules, DataFrame]


def find_rejected_inserts(
    tables: Tables, inserts: Inserts, txn_col: str, block_claims: int = BLOCK_CLAIMS
) -> DataFrame:
    """Return each rejected ``unit`` with one ``reason``, such as ``email: already_stored``.

    The rows of ``inserts`` that share a value of ``unit`` succeed or fail together, across tables, and
    units take effect in ascending order. A rejected unit reserves nothing. A foreign key may refer to a
    stored row, to a row of an earlier accepted unit or to a row of its own unit.

    Most faults show without looking at other units. Only the units that are sound by themselves go on
    to compete for their keys, each of which is a resource with a supply of one.
    """
    violations, key_claims = zip(
        *(_validate_table_inserts(tables, inserts, rules, txn_col) for rules in inserts)
    )
    invalid_txns = checkpoint(
        union_all(violations).groupBy(txn_col).agg(F.min("reason").alias("reason"))
    )
    # A transaction that both inserts and references a key only needs to acquire it, hence the maximum.
    claims = checkpoint(
        union_all(key_claims)
        .join(invalid_txns, txn_col, "left_anti")
        .groupBy(col(txn_col).alias("turn"), "resource")
        .agg(F.max("amount").alias("amount"), lit(1).alias("supply"))
    )
    rejected_claims = claims.join(
        find_rejected_turns(claims, block_claims), ["turn", "resource"]
    )
    violation_type = when(col("amount") == USED_UP, "foreign_key").otherwise(
        "taken_earlier"
    )
    reason = concat_ws(": ", substring_index("resource", "\n", 1), violation_type)
    return checkpoint_keys(
        union_all(
            [
                invalid_txns,
                rejected_claims.select("turn", reason).toDF(txn_col, "reason"),
            ]
        )
    )


def _validate_table_inserts(
    tables: Tables, inserts: Inserts, rules: TableRules, txn_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the violations that one table's new rows have in isolation, and the keys they insert or reference."""
    new_rows = inserts[rules]
    row_count = new_rows.count()

    def tag_violations(invalid_rows: DataFrame, reason: str) -> DataFrame:
        return invalid_rows.select(txn_col, lit(reason).alias("reason"))

    checks = {f"{check.column}: {check.rule}": check for check in rules.row_checks}
    violations = [
        check_violations(new_rows, checks, "reason").select(txn_col, "reason")
    ]
    key_claims = []
    for key in rules.keys:
        keyed_rows = new_rows.dropna(subset=[key])
        conflicts = keyed_rows.join(
            prepare_join_keys(tables[rules.name], new_rows, key, row_count),
            key,
            "left_semi",
        )
        violations.append(tag_violations(conflicts, f"{key}: already_stored"))
        violations.append(
            tag_violations(
                find_duplicate_keys(keyed_rows, [txn_col, key]), f"{key}: repeated"
            )
        )
        key_claims.append(
            keyed_rows.select(
                txn_col, _resource_key(rules, key), lit(1).alias("amount")
            )
        )
    for parent in rules.parents:
        key = parent.primary_key
        unmatched = foreign_key_violations(
            new_rows,
            prepare_join_keys(tables[parent.name], new_rows, key, row_count),
            key,
        )
        if parent in inserts:
            key_claims.append(
                unmatched.select(
                    txn_col, _resource_key(parent, key), lit(USED_UP).alias("amount")
                )
            )
        else:
            violations.append(tag_violations(unmatched, f"{key}: foreign_key"))
    return union_all(violations), union_all(key_claims)


def _resource_key(rules: TableRules, key: str) -> Column:
    """Concatenate column, table and value with newlines, so that equal values of different keys do not collide."""
    return concat(lit(f"{key}\n{rules.name}\n"), col(key).cast("string")).alias(
        "resource"
    )
