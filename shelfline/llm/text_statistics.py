"""Counts of words, characters, lines and repetition in a text, from built-in functions only.

Each row is measured on its own, without a shuffle and in time near proportional to its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfline.functions.columns import let
from shelfline.llm.corpus import or_empty

REPEAT_WINDOW = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add these bigint counts, all 0 for a null or empty text. Words are runs without ASCII white space.

    * ``n_words``, ``n_distinct_words``, and ``n_letterless_words``, which hold no letter;
    * ``word_chars``, the code points in words, and among them ``n_letters``, ``n_capitals``,
      ``n_exclamations`` (``!?``) and ``n_symbols`` (``#*$%&|<>``);
    * ``n_lines`` that hold a word, and among them ``n_dup_lines``, which equal an earlier line, and
      ``n_finished_lines``, which end as a sentence does;
    * ``n_repeat_words``, the words in any run of three that occurs twice or more, its first occurrence included.
    """
    text = or_empty()
    all_words = array_remove(split(text, r"\s+"), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = let(
        all_words,
        lambda words: let(all_lines, lambda lines: _text_counts(text, words, lines)),
    )
    measured = inline(array(counts))
    return docs.drop(*docs.select(measured).columns).select("*", measured)


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    def characters(kind: str) -> Column:
        return length(regexp_replace(text, f"[^{kind}]+", ""))

    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": size(words) - regexp_count(text, lit(r"\p{L}\S*")),
        "word_chars": length(concat_ws("", words)),
        "n_letters": characters(r"\p{L}\p{M}"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_exclamations": characters("!?"),
        "n_symbols": characters("#*$%&|<>"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_finished_lines": regexp_count(
            text, lit(r"""[.!?"'”»。][ \t\x0B\f\r]*+(?:\n|\z)""")
        ),
        "n_repeat_words": let(_window_hashes(words), _words_in_repeated_windows),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of each run of words. They are compared within one text only, where none will collide."""
    firsts = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        firsts,
        lambda word, at: xxhash64(
            word, *(words[at + i] for i in range(1, REPEAT_WINDOW))
        ),
    )


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Sorting brings equal windows together. Most texts repeat none and are spared the sort."""

    def covered(ordered: Column) -> Column:
        def has_twin(window: Column, rank: Column) -> Column:
            return window["hash"].isin(
                get(ordered, rank - 1)["hash"], get(ordered, rank + 1)["hash"]
            )

        starts = F.filter(ordered, has_twin)["at"]
        places = transform(
            starts, lambda at: array(*(at + i for i in range(REPEAT_WINDOW)))
        )
        return size(array_distinct(flatten(places)))

    windows = transform(
        hashes, lambda value, at: struct(value.alias("hash"), at.alias("at"))
    )
    has_repeats = size(array_distinct(hashes)) < size(hashes)
    return when(has_repeats, let(sort_array(windows), covered)).otherwise(0)
