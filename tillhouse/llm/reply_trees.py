"""Convert reply trees to formatted conversations using only DataFrame operations.

Paths are resolved by pointer jumping: each self-join doubles the distance to a message's ancestor,
so paths of depth D take log D joins over ids and scores. The leaves are then ranked, the same jump
tables expand the selected paths, and message text is joined only to those paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    length,
    lit,
    nullifzero,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.frames import estimate_num_partitions
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.session import materialize

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "leaf_id", "branch", "score"]


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Format the top `max_branches` branches of each tree as conversations; None keeps them all.

    `messages` needs `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. A branch is
    the path from a root to the leaf `leaf_id`, and its `score` is the mean message score. `branch`
    is its 1-based rank within the tree, with ties broken by the smaller leaf id. The result also
    has `n_turns`, the `formatted` text, and `loss_spans`: the 0-based, end-exclusive code point
    offsets of each message text from the trained role.

    A null role or text defaults to empty, and a null score to 0. A message whose parent is null or
    missing is a root. Messages with null ids, in a cycle or descended from one are dropped. Rows
    with the same ids are deduplicated, keeping the maximum by score, parent, role and text. Other
    columns are ignored.
    """
    content = struct(
        zeroifnull(col("score").cast("double")).alias("score"),
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    nodes = materialize(
        messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL")
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(content).alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )
    root_paths, jump_tables = _compute_root_paths(nodes)
    path_nodes = _expand_branches(
        _select_best_leaves(nodes, root_paths, max_branches), jump_tables
    )
    return _format_branches(
        lookup_join(
            path_nodes, nodes.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY
        ),
        template,
    )


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to single-branch reply trees.

    Each row's parent is the previous row in turn order. Null turns sort last, and ties are broken
    by role and text, treating nulls as empty. Duplicate rows are preserved.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number().over(turn_window).alias("message_id"),
        "role",
        "text",
    ).withColumns({"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)})


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the `depth` and `total` score of each root-to-message path, and the jump tables.

    Jump table k maps each message to its `ancestor` 2**k levels up, if it has one.
    """
    parents = nodes.selectExpr(
        "tree_id", "message_id AS parent_id", "message_id AS ancestor"
    )
    n_partitions = estimate_num_partitions(nodes.sparkSession, nodes.count())
    paths = materialize(
        lookup_join(nodes, parents, ["tree_id", "parent_id"], "left")
        .selectExpr(*_MESSAGE_KEY, "ancestor", "1L AS depth", "score AS total")
        .coalesce(n_partitions)
    )
    resolved = paths.filter("ancestor IS NULL")
    jump_tables = []
    prev_n_pending = None
    while True:
        pending = paths.filter("ancestor IS NOT NULL")
        n_pending = pending.count()
        # Each iteration resolves at least one path to its root, unless only cycles remain.
        if n_pending in (0, prev_n_pending):
            return resolved, jump_tables
        ancestor_paths = union_all([resolved, pending]).selectExpr(
            "tree_id",
            "message_id AS ancestor",
            "struct(ancestor, depth, total) AS above",
        )
        sum_exprs = (f"{name} + above.{name} AS {name}" for name in ("depth", "total"))
        paths = materialize(
            lookup_join(pending, ancestor_paths, ["tree_id", "ancestor"])
            .selectExpr(*_MESSAGE_KEY, "above.ancestor", *sum_exprs)
            .coalesce(n_partitions)
        )
        resolved = union_all([resolved, paths.filter("ancestor IS NULL")])
        prev_n_pending = n_pending
        jump_tables.append(pending.select(*_MESSAGE_KEY, "ancestor"))


def _select_best_leaves(
    nodes: DataFrame, paths: DataFrame, max_branches: int | None
) -> DataFrame:
    parents = nodes.selectExpr("tree_id", "parent_id AS message_id").distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(desc("score"), "leaf_id")
    ranked = (
        lookup_join(paths, parents, _MESSAGE_KEY, "left_anti")
        .selectExpr("tree_id", "message_id AS leaf_id", "total / depth AS score")
        .withColumn("branch", row_number().over(rank_window))
    )
    # With a rank limit, each task shuffles only its local top leaves per tree.
    return (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )


def _expand_branches(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each branch to one row per message, with the message's `height` above the leaf."""
    path_nodes = leaves.selectExpr(
        *_BRANCH_COLUMNS, "leaf_id AS message_id", "0L AS height"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        node_and_ancestor = expr(
            f"stack(2, message_id, height, ancestor, height + {2**level})"
        )
        path_nodes = (
            lookup_join(path_nodes, jump_table, _MESSAGE_KEY, "left")
            .select(*_BRANCH_COLUMNS, node_and_ancestor.alias("message_id", "height"))
            .filter("message_id IS NOT NULL")
        )
    return path_nodes


def _format_branches(path_nodes: DataFrame, template: ChatTemplate) -> DataFrame:
    header = template.header(col("role"))
    branch_window = Window.partitionBy("tree_id", "leaf_id").orderBy(desc("height"))
    turns = path_nodes.select(
        *_BRANCH_COLUMNS,
        "height",
        (col("role") == template.trained_role).alias("trained"),
        length(header).alias("header_chars"),
        concat(header, template.escape(col("text")), lit(template.closing)).alias(
            "turn"
        ),
    ).withColumn("end", F.sum(length("turn")).over(branch_window))
    loss_span = struct(
        (col("end") - length("turn") + col("header_chars")).alias("start"),
        (col("end") - len(template.closing)).alias("end"),
    )
    sorted_turns = sort_array(collect_list(struct("end", "turn")))
    return turns.groupBy(*_BRANCH_COLUMNS).agg(
        count("*").alias("n_turns"),
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), loss_span))).alias("loss_spans"),
    )
