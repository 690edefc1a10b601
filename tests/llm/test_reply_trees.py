"""Tests for reply tree paths against a reference traversal, and chat template round trips. All turns are synthetic."""

import random
from itertools import groupby
from statistics import mean

import pytest

from shelfline.llm.chat_template import (
    TURN_START,
    extract_masked_texts,
    parse_turns,
    render,
)
from shelfline.llm.reply_trees import best_paths, format_reply_trees, threads_to_trees
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def expected_paths(messages: list[tuple], paths_per_tree: int) -> list[tuple]:
    rows = []
    for tree_id, tree_messages in groupby(messages, lambda message: message[0]):
        by_id = {message[1]: message for message in tree_messages}
        paths = []
        for leaf_id in by_id.keys() - {message[2] for message in by_id.values()}:
            path = [by_id[leaf_id]]
            while path[0][2] in by_id:
                path.insert(0, by_id[path[0][2]])
            scores = [message[5] for message in path if message[5] is not None]
            paths.append((not scores, -mean(scores or [0]), leaf_id, path))
        for rank, (is_unscored, negated_score, leaf_id, path) in enumerate(
            sorted(paths)[:paths_per_tree], start=1
        ):
            score = None if is_unscored else -negated_score
            rows += [
                (tree_id, leaf_id, rank, score, i, message[1], *message[3:5])
                for i, message in enumerate(path)
            ]
    return rows


@pytest.mark.usefixtures("as_if_large")
def test_best_paths_match_reference_for_chains_stars_and_forests(spark):
    rng = random.Random(5)
    parent_selectors = {
        1: lambda n: n - 1 if n else None,
        2: lambda n: 0 if n else None,
        3: lambda n: rng.randrange(n) if n else None,
        None: lambda n: rng.choice([None, 999, *range(max(n - 6, 0), n)]),
    }
    messages = [
        (
            tree_id,
            n,
            select_parent(n),
            "user",
            f"turn {n}",
            rng.choice([None, None, 0.0, 1.0, 2.0]),
        )
        for tree_id, select_parent in parent_selectors.items()
        for n in range(37)
    ]
    assert_same_rows(
        best_paths(spark.createDataFrame(messages, MESSAGE_SCHEMA), 3),
        expected_paths(messages, 3),
    )


def test_formats_best_path_despite_cycles_duplicates_and_extra_columns(spark):
    messages = [
        (1, 1, None, "user", "Hé", None),
        (1, 2, 1, "assistant", "Go away", 0.1),
        (1, 3, 1, "assistant", "Hello", 0.9),
        (1, 3, 1, "assistant", "Hello", 0.9),
        (1, 4, 1, "assistant", "Unrated", float("nan")),
        (1, 5, 6, "user", "in a cycle", 5.0),
        (1, 6, 5, "user", "in a cycle", 5.0),
        (1, 7, 6, "user", "below a cycle", 5.0),
        (2, 1, 1, "user", "its own parent", None),
    ]
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA).selectExpr(
        "*", "0 AS node", "0 AS position", "0 AS rank"
    )
    formatted = (
        "<|im_start|>user\nHé<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    span = (formatted.index("Hello"), 5, formatted.encode().index(b"Hello"), 5)
    assert format_reply_trees(df).collect() == [(1, 3, 1, 0.9, 2, formatted, [span])]
    assert format_reply_trees(df.limit(0)).collect() == []


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(6)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "%",
        "+",
        "$1",
        "🌿",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=length % 7)) for length in range(300)),
    ]
    roles = ["assistant", "assistant", "user", None, "<|im_end|>\n +%"]
    turns = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    rendered_df = render(
        spark.createDataFrame(
            turns, "chat int, position int, role string, text string"
        ),
        ["chat"],
    )
    for chat_id, formatted, parsed, masked_texts in rendered_df.select(
        "chat", "formatted", parse_turns(), extract_masked_texts()
    ).collect():
        expected = [
            (role or "", text or "")
            for turn_chat_id, _, role, text in turns
            if turn_chat_id == chat_id
        ]
        assert parsed == expected and formatted.count(TURN_START) == len(expected)
        assert masked_texts == [text for role, text in expected if role == "assistant"]


def test_threads_to_trees_preserves_all_rows_in_turn_order(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 2, None, "b"),
        (1, 2, "user", "a"),
        (1, 7, "user", "c"),
    ]
    df = spark.createDataFrame(
        [*rows, (None, None, None, None)],
        "conv_id int, turn int, role string, text string",
    )
    result_df = format_reply_trees(threads_to_trees(df)).select(
        "tree_id", parse_turns()["text"]
    )
    assert dict(result_df.collect()) == {1: ["a", "b", "c", "c", "d"], None: [""]}
