"""Removing the lines that many different sites share, from built-in functions only.

Cookie notices, licences and menus give themselves away by their spread over sites, and not by their frequency: a
line that one site repeats a million times stays. The sites of each line are counted by a HyperLogLog sketch, which
tasks merge before the shuffle and whose size is fixed however common the line is. Only the lines whose estimate is
too close to the threshold to trust are counted exactly.

Lines end at line feeds and are compared by a 64-bit hash, without their outer white space.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shelfline.functions.columns import as_column, let, unique_column_name
from shelfline.llm.corpus import WHITE_SPACE, row_key
from shelfline.operators.joins import broadcast_if_small, checkpoint_keys
from shelfline.workspace import checkpoint

MIN_SITES = 5
# A sketch has 2 ** precision registers.
PRECISION = 12
# An estimate is trusted when it is this many standard errors away from the threshold.
CONFIDENCE_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    precision: int = PRECISION,
    spare_copies: bool = False,
    count: str = "n_lines_removed",
) -> DataFrame:
    """Every row, without the lines of its ``text`` that ``min_sites`` or more sites hold, and with their ``count``.

    Such a line goes wherever it occurs, so a text made of nothing else becomes empty. Blank lines stay, and a text
    that loses no line is unchanged, null included. A null site counts as no site, but its texts are cleaned too.
    Repeated rows all stay and add no site, and other columns pass through whatever their names.

    With ``spare_copies``, a text that ``min_sites`` or more sites hold whole is left as it is, so that a later
    deduplication can keep one copy of it. Copies have the same filled lines in the same order.
    """
    texts = _hash_lines(docs, site)
    boilerplate = checkpoint_keys(
        _find_frequent_lines(_explode_line_hashes(texts), min_sites, precision).select(
            "line_hash"
        )
    )
    to_clean = _drop_boilerplate_texts(texts, min_sites) if spare_copies else texts
    doomed = _explode_line_hashes(to_clean).join(boilerplate, "line_hash", "left_semi")

    row, removed = (unique_column_name(docs, name) for name in ("row", "removed"))
    removals = doomed.groupBy(col("row").alias(row)).agg(
        collect_set("line_no").alias(removed)
    )
    marked = docs.withColumn(row, row_key()).join(removals, row, "left")
    shortened = when(col(removed).isNotNull(), _remove_lines(col("text"), col(removed)))
    cleaned = {
        "text": shortened.otherwise(col("text")),
        count: when(col(removed).isNotNull(), size(removed))
        .otherwise(0)
        .cast("bigint"),
    }
    return marked.withColumns(cleaned).drop(row, removed)


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    precision: int = PRECISION,
) -> DataFrame:
    """The ``line_hash`` of each line that would be removed, its ``n_sites``, and whether that number ``is_exact``."""
    return _find_frequent_lines(
        _explode_line_hashes(_hash_lines(docs, site)), min_sites, precision
    )


def line_hash(line: Column) -> Column:
    """The hash by which a line is compared, or null for a blank line."""
    return let(
        btrim(line, lit(WHITE_SPACE)),
        lambda content: when(content != "", xxhash64(content)),
    )


def _hash_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Each document's ``row``, ``site`` and line ``hashes``, from one pass over the texts."""
    hashed = docs.select(
        row_key().alias("row"),
        when(as_column(site).isNotNull(), xxhash64(as_column(site))).alias("site"),
        transform(split("text", "\n"), line_hash).alias("hashes"),
    )
    return checkpoint(hashed)


def _drop_boilerplate_texts(texts: DataFrame, min_sites: int) -> DataFrame:
    """The hashed texts that fewer than ``min_sites`` sites hold whole, by an exact count."""
    keyed = texts.withColumn("text_hash", xxhash64(array_compact("hashes")))
    spread = keyed.groupBy("text_hash").agg(count_distinct("site").alias("n_sites"))
    copied = checkpoint_keys(
        spread.filter(col("n_sites") >= min_sites).select("text_hash")
    )
    return keyed.join(copied, "text_hash", "left_anti").drop("text_hash")


def _explode_line_hashes(texts: DataFrame) -> DataFrame:
    """Each filled line's ``row``, ``site``, ``line_no`` and ``line_hash``."""
    lines = texts.select(
        "row", "site", posexplode("hashes").alias("line_no", "line_hash")
    )
    return lines.filter(col("line_hash").isNotNull())


def _find_frequent_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    margin = max(
        1, math.ceil(min_sites * CONFIDENCE_SIGMAS * 1.04 / math.sqrt(2**precision))
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("n_sites")
    likely = checkpoint(
        occurrences.groupBy("line_hash")
        .agg(estimate)
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_sure = col("n_sites") >= min_sites + margin

    doubtful = likely.filter(~is_sure).select("line_hash")
    counted = (
        occurrences.join(
            broadcast_if_small(doubtful, doubtful.count()), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return counted.unionByName(
        likely.filter(is_sure).withColumn("is_exact", lit(False))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def rejoined(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(staying, lambda at: lines[at]), "\n")

    return let(split(text, "\n"), rejoined)
