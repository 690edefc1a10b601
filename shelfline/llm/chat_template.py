"""A ChatML template with lossless round-trip parsing.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text is escaped by
inserting a backslash between ``<`` and ``|`` wherever they are adjacent or separated only by backslashes. Escaped
text contains no special tokens, so it cannot inject a turn, and removing one backslash restores the original. Roles
are percent-encoded, which leaves standard role names unchanged.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from shelfline.functions.columns import as_column, let, named
from shelfline.llm.corpus import or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLES = ("assistant",)
_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def escape(text: Column) -> Column:
    """Escape ChatML special tokens in the text."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def render(
    turns: DataFrame, keys: Sequence[str], trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Render each key's turns (``role`` and ``text``) as one ChatML string, ordered by their unique ``position``.

    Returns the keys, ``n_turns``, the ``formatted`` text and a ``loss_mask`` with one span per message from a trained
    role. Each span has a zero-based ``start`` and a ``length`` in code points, and their UTF-8 equivalents
    ``byte_start`` and ``byte_length``. A null role or text is treated as an empty string.
    """
    parts = turns.select(
        struct(*map(named, keys)).alias("key"),
        "position",
        concat(lit(TURN_START), url_encode(or_empty("role")), lit("\n")).alias("head"),
        escape(or_empty()).alias("body"),
        col("role").isin(*trained_roles).alias("is_trained"),
    )
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def body_span(length_fn: Callable[[str], Column], prefix: str) -> list[Column]:
        tail_length = length_fn("body") + len(TURN_END)
        start = F.sum(length_fn("head") + tail_length).over(window) - tail_length
        return [
            start.cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]

    span = when(
        col("is_trained"),
        struct(*body_span(length, ""), *body_span(octet_length, "byte_")),
    )
    rendered_turns = parts.withColumns(
        {"turn": concat("head", "body", lit(TURN_END)), "span": span}
    )
    conversations = rendered_turns.groupBy("key").agg(
        count("*").alias("n_turns"),
        concat_ws(
            "", sort_array(collect_list(struct("position", "turn")))["turn"]
        ).alias("formatted"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )
    return conversations.select("key.*", "n_turns", "formatted", "loss_mask")


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse a ChatML string into an array of turns with their original ``role`` and ``text``."""
    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_masked_texts(
    formatted: Column | str = "formatted", loss_mask: Column | str = "loss_mask"
) -> Column:
    """Extract the original text of each loss mask span. Byte offsets avoid rescanning the string for every span."""

    def extract(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["byte_start"] + 1, span["byte_length"]).cast("string")
        )

    return let(
        as_column(formatted).cast("binary"),
        lambda data: transform(loss_mask, lambda span: extract(data, span)),
    )
