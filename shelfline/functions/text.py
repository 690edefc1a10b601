"""Text normalization for comparisons."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    trim,
    upper,
)

from shelfline.functions.columns import as_column


def comparable(text: Column | str) -> Column:
    """Trim and lowercase text. Blank text becomes null so that it never matches."""
    return nullif(lower(trim(as_column(text))), lit(""))


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words made of Unicode letters and digits.

    Uppercasing first makes a word match its uppercase form, as with ß and SS.
    """
    # Without the trim between them, the optimizer would simplify lower(upper(x)) to lower(x).
    case_folded = lower(trim(upper(as_column(text))))
    return array_distinct(
        regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
