"""Star schema for the store's order lines: a fact table with customer, product and place dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import null_safe_join_condition
from shelfline.operators.ranking import number_rows


@dataclass(frozen=True)
class Dimension:
    """A dimension ``table`` with a surrogate ``key`` per distinct combination of ``columns``, including nulls."""

    table: str
    key: str
    columns: tuple[str, ...]

    def members(self, lines: DataFrame) -> DataFrame:
        """Build the dimension table. Keys start at 1 and follow the lowest ``row_id``, so they are stable on append."""
        distinct_members = lines.groupBy(*self.columns).agg(
            F.min("row_id").alias("first_row_id")
        )
        return number_rows(distinct_members, ["first_row_id"], self.key).select(
            self.key, *self.columns
        )


DIMENSIONS = (
    Dimension("customers", "customer_key", ("customer_name",)),
    Dimension("products", "product_key", ("product_name", "category")),
    Dimension("places", "place_key", ("state", "region")),
)


def build_fact_table(
    lines: DataFrame, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return deduplicated order lines with dimension attributes replaced by surrogate keys."""
    for dimension, members in dimension_tables.items():
        joined = lines.alias("line").join(
            members.alias("member"),
            null_safe_join_condition("line", "member", dimension.columns),
        )
        lines = joined.select("line.*", dimension.key).drop(*dimension.columns)
    keys = [dimension.key for dimension in dimension_tables]
    return lines.select(
        "row_id", "order_id", "order_date", *keys, "discount", "sales", "profit"
    ).distinct()
