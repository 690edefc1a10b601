"""Extract conversations from reply trees, where a message may have multiple replies.

Each leaf identifies one root-to-leaf path. Paths are scored by pointer jumping: each self-join doubles the distance
to a message's ancestor, so paths of ``d`` messages take ``log2(d)`` iterations. The same jump tables, applied from
longest to shortest, then expand the selected paths into messages. The iterations shuffle only ids and sums. Texts
are joined once, at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shelfline.functions.numbers import null_to_zero
from shelfline.llm.chat_template import TRAINED_ROLES, render
from shelfline.operators.cleaning import keep_first, nan_to_null
from shelfline.operators.ranking import top_per_group
from shelfline.workspace import staged

PATH_COLUMNS = ("tree_id", "leaf_id", "rank", "score")
_SUM_COLUMNS = ("messages", "scored", "total")


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Render each of the :func:`best_paths` as one conversation, with ``PATH_COLUMNS`` and the chat template columns.

    Null roles and texts are treated as empty, and long ones are not truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    return render(best_paths(messages, paths_per_tree), PATH_COLUMNS, trained_roles)


def best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Return the messages on each tree's highest-scoring root-to-leaf paths.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The result has the
    ``PATH_COLUMNS``, and each message's zero-based ``position``, ``message_id``, ``role`` and ``text``. A path's
    score is the mean of its messages' scores, ignoring null and NaN. Unscored paths rank last, and ties are broken
    by lowest leaf id.

    A message whose parent is null or missing is a root. Messages whose ancestors form a cycle are excluded. Messages
    are deduplicated by id, keeping the first ordered by parent, role, text and score. Null is a valid tree id or
    message id.
    """
    nodes = messages.select(
        _node_key("message_id").alias("node"),
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("parent"),
        "role",
        "text",
        col("score").cast("double"),
    )
    nodes = staged(
        keep_first(nan_to_null(nodes), ["node"], ["parent", "role", "text", "score"]),
        "messages",
    )
    *jump_tables, full_paths = _build_jump_tables(nodes)

    parents = nodes.select(col("parent").alias("node")).distinct()
    leaves = full_paths.filter(col("ancestor").isNull()).join(
        parents, "node", "left_anti"
    )
    scored_paths = leaves.select(
        "node",
        "node.tree_id",
        col("node.message_id").alias("leaf_id"),
        try_divide("total", "scored").alias("score"),
        (col("messages") - 1).alias("position"),
    )
    path_nodes = top_per_group(
        scored_paths,
        ["tree_id"],
        [desc_nulls_last("score"), "leaf_id"],
        paths_per_tree,
        "rank",
    )
    for jump_table in reversed(jump_tables):
        path_nodes = _with_ancestors(path_nodes, jump_table)
    contents = nodes.select("node", "node.message_id", "role", "text")
    return path_nodes.join(contents, "node").select(
        *PATH_COLUMNS, "position", "message_id", "role", "text"
    )


def threads_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees of unscored messages.

    Every row becomes a message, including duplicates. Ties on turn are broken by role and text, with nulls last.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    row_number = F.row_number().over(turn_window)
    return conversations.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def _node_key(id_column: str) -> Column:
    """Build a message's composite join key. Structs match in joins even when their fields are null."""
    return struct("tree_id", col(id_column).alias("message_id"))


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build tables mapping each ``node`` to its ``ancestor`` 1, 2, 4, ... levels up, or null past the root.

    Each row also holds sums over the messages from the node up to, but excluding, that ancestor. Iteration stops
    when no more nodes can reach a root, so the last table covers every full path.
    """
    jump_tables = [
        nodes.select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("bigint").alias("messages"),
            col("score").isNotNull().cast("bigint").alias("scored"),
            null_to_zero(col("score")).alias("total"),
        )
    ]
    has_ancestor = col("ancestor").isNotNull()
    previous_count = None
    while (pending_count := jump_tables[-1].filter(has_ancestor).count()) not in (
        0,
        previous_count,
    ):
        current = jump_tables[-1]
        previous_count = pending_count
        next_hop = current.select(
            col("node").alias("ancestor"),
            struct("ancestor", *_SUM_COLUMNS).alias("onward"),
        )
        sums = [
            (col(name) + null_to_zero(col("onward")[name])).alias(name)
            for name in _SUM_COLUMNS
        ]
        doubled = (
            current.filter(has_ancestor)
            .join(next_hop, "ancestor", "left")
            .select("node", "onward.ancestor", *sums)
        )
        jump_tables.append(
            staged(doubled.unionByName(current.filter(~has_ancestor)), "jumps")
        )
    return jump_tables


def _with_ancestors(path_nodes: DataFrame, jump_table: DataFrame) -> DataFrame:
    """Extend each path with the ancestors one jump above its current nodes."""
    node = struct("node", "position")
    ancestor = struct(
        col("ancestor").alias("node"),
        (col("position") - col("messages")).alias("position"),
    )
    joined = path_nodes.join(
        jump_table.filter(col("ancestor").isNotNull()), "node", "left"
    )
    return joined.select(*PATH_COLUMNS, inline(array(node, ancestor))).filter(
        col("position") >= 0
    )
