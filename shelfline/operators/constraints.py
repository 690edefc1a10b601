"""Declarative table constraints and the checks that find violating rows.

Parquet does not enforce constraints, so each one is validated with a query. SQL semantics apply: a check
passes unless it is false, a unique column allows multiple nulls, and a null foreign key is not a violation.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, char_length, col, count_if, explode, lit, when

from shelfline.functions.columns import named
from shelfline.operators.cleaning import find_duplicate_keys
from shelfline.operators.frames import union_all
from shelfline.operators.joins import checkpoint_keys
from shelfline.workspace import run_concurrently

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A row-level constraint on a single column."""

    rule: str
    column: str
    holds: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return ~self.holds(named(self.column))


def not_null(column: str) -> Check:
    """Build a check that the column is not null. Empty strings pass."""
    return Check("not_null", column, lambda value: value.isNotNull())


def max_length(column: str, max_code_points: int) -> Check:
    """Build a check that the string has at most ``max_code_points`` code points, including whitespace."""
    return Check(
        "max_length", column, lambda text: char_length(text) <= max_code_points
    )


def positive(column: str) -> Check:
    """Build a check that the value is greater than zero."""
    return Check("positive", column, lambda number: number > 0)


@dataclass(frozen=True)
class TableRules:
    """The constraints of one table.

    For each of its ``parents`` the table has a foreign key with the same name as that parent's primary key.
    """

    name: str
    primary_key: str
    unique: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    parents: tuple["TableRules", ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that must be unique, including the primary key."""
        return (self.primary_key, *self.unique)

    @property
    def row_checks(self) -> tuple[Check, ...]:
        """All row-level checks, including the not-null check on the primary key."""
        return (not_null(self.primary_key), *self.checks)


class ConstraintError(ValueError):
    """Raised when the input violates a constraint that the job requires."""


def require(df: DataFrame, check: Check) -> None:
    """Raise :class:`ConstraintError` if any row violates the check."""
    violation_count = df.filter(check.is_broken()).count()
    if violation_count:
        raise ConstraintError(
            f"{violation_count} rows break {check.rule} on {check.column}"
        )


def check_violations(
    df: DataFrame, checks: Mapping[str, Check], label_col: str = "rule"
) -> DataFrame:
    """Return each row once per failed check, with that check's key in ``label_col``. Scans the input once."""
    failed_checks = array(
        *(when(check.is_broken(), name) for name, check in checks.items())
    )
    return df.withColumn(label_col, explode(failed_checks)).filter(
        col(label_col).isNotNull()
    )


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with a duplicate non-null value in ``column``.

    The duplicate values are found first. There are usually few, in which case only that column is shuffled.
    """
    duplicate_keys = find_duplicate_keys(df.dropna(subset=[column]), [column]).select(
        column
    )
    return df.join(checkpoint_keys(duplicate_keys), column, "left_semi")


def primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose primary key is null or duplicated."""
    return union_all(
        [df.filter(not_null(column).is_broken()), unique_violations(df, column)]
    )


def foreign_key_violations(
    children: DataFrame, parents: DataFrame, column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent."""
    return children.filter(named(column).isNotNull()).join(
        parents.select(column), column, "left_anti"
    )


def key_usage(
    existing: DataFrame, incoming: DataFrame, column: str, *aggs: Column
) -> DataFrame:
    """Count the existing (``stored_rows``) and incoming (``new_rows``) rows per key value, including null."""
    combined = union_all(
        [
            existing.withColumn("_new", lit(False)),
            incoming.withColumn("_new", lit(True)),
        ]
    )
    return combined.groupBy(column).agg(
        count_if(~col("_new")).alias("stored_rows"),
        count_if("_new").alias("new_rows"),
        *aggs,
    )


@dataclass(frozen=True)
class Violations:
    """The rows that violate one constraint."""

    table: TableRules
    column: str
    rule: str
    rows: DataFrame


def audit(tables: Tables, schema: Sequence[TableRules]) -> list[Violations]:
    """Return the violations of every constraint in a schema. Tables are checked concurrently."""
    spark = tables[schema[0].name].sparkSession
    results = run_concurrently(
        spark, [partial(_audit_table, tables, rules) for rules in schema]
    )
    return [
        violations for table_violations in results for violations in table_violations
    ]


def _audit_table(tables: Tables, rules: TableRules) -> list[Violations]:
    df, key = tables[rules.name], rules.primary_key
    violations = [
        Violations(rules, key, "primary_key", primary_key_violations(df, key))
    ]
    for column in rules.unique:
        violations.append(
            Violations(rules, column, "unique", unique_violations(df, column))
        )
    for check in rules.checks:
        violations.append(
            Violations(rules, check.column, check.rule, df.filter(check.is_broken()))
        )
    for parent in rules.parents:
        orphans = foreign_key_violations(df, tables[parent.name], parent.primary_key)
        violations.append(Violations(rules, parent.primary_key, "foreign_key", orphans))
    return violations
