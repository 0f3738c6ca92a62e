"""Build chat training data from reply trees: find every root-to-leaf path, rank the branches, and format the best.

A turn is serialized as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Message text is
escaped by adding one backslash between any ``<`` and ``|`` separated by zero or more backslashes. This prevents
special-token injection, and ``unescape`` reverses it exactly. Roles are URL-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.operators.joins import join_on, semi_join, anti_join
from lakewright.operators.rows import latest, union_by_name
from lakewright.runtime.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
_MESSAGE_KEYS = ("conv_id", "message_id")
# Deduplication order: among rows with the same message id, keep the one that sorts highest on these columns.
_PRECEDENCE_COLUMNS = ("precedence", "role", "text")


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array of turns with their original ``role`` and ``text``."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.arrays_zip(
        F.transform(roles, F.url_decode).alias("role"),
        F.transform(texts, unescape).alias("text"),
    )


def extract_loss_texts(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: encoded.substr(span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return F.transform(
        F.transform(F.array(as_column(formatted).cast("binary")), extract_spans)[0],
        unescape,
    )


def _node_key(id_col: str) -> Column:
    """Build a null-safe join key for a message. Null struct fields compare equal, so ``conv_id`` may be null."""
    return F.struct("conv_id", F.col(id_col).alias("id"))


def _build_jump_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return binary lifting tables (each node's ancestor 1, 2, 4, ... levels up) and the nodes with no root.

    Each table is a self-join of the previous one. Every doubling drops at least one node while any rooted
    node remains, so a table that stops shrinking contains only nodes in or below a cycle.
    """
    tables, row_count = [], edges.count()
    while row_count:
        tables.append(edges)
        two_hop = edges.toDF("node", "via").join(edges.toDF("via", "ancestor"), "via")
        edges = materialize(two_hop.select("node", "ancestor"))
        prev_count = row_count
        if (row_count := edges.count()) == prev_count:
            break
    return tables, edges.select("node")


def build_reply_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per leaf and message on its path: ``leaf``, ``node`` and ``height`` (distance from the leaf).

    Each height has a unique binary representation, so optionally applying each jump once reaches every ancestor
    exactly once. A tree of depth ``d`` requires ``2 * log2(d)`` key-only joins.
    """
    node_keys = nodes.select(F.col("node").alias("ancestor"))
    edges = materialize(
        nodes.join(node_keys, "ancestor", "left_semi").select("node", "ancestor")
    )
    jump_tables, rootless = _build_jump_tables(edges)
    non_leaves = (
        edges.select(F.col("ancestor").alias("node")).union(rootless).distinct()
    )
    paths = nodes.join(non_leaves, "node", "left_anti").selectExpr(
        "node AS leaf", "node", "0L AS height"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = (
            f"stack(2, node, height, ancestor, height + {2**level}) AS (node, height)"
        )
        paths = (
            paths.join(jump_table, "node", "left")
            .selectExpr("leaf", stack_expr)
            .filter("node IS NOT NULL")
        )
    return materialize(paths)


def select_top_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return one row per message on each tree's top-ranked branches.

    Reads only ``conv_id``, ``message_id``, ``parent_id`` and ``score``, not the message text.
    Returns ``conv_id``, ``message_id``, ``leaf_id``, ``branch_rank``, ``branch_score`` and ``height``.
    """
    ancestor = F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))
    keyed = messages.select(
        _node_key("message_id").alias("node"), ancestor.alias("ancestor"), "score"
    )
    nodes = materialize(latest(keyed, ["node"], ["score", "ancestor"]))
    paths = build_reply_paths(nodes)
    # Decimal sums are order-independent, so branches with the same scores tie exactly.
    mean = F.try_avg(F.col("score").try_cast("decimal(28, 9)")).cast("double")
    scored = (
        paths.join(nodes, "node")
        .groupBy("leaf")
        .agg(mean.alias("branch_score"), F.count("*").alias("depth"))
    )
    window = Window.partitionBy("leaf.conv_id").orderBy(
        F.desc("branch_score"), F.desc("depth"), "leaf.id"
    )
    selected = scored.withColumn("branch_rank", F.row_number().over(window)).filter(
        F.col("branch_rank") <= branches
    )
    return paths.join(selected, "leaf").selectExpr(
        "leaf.conv_id",
        "node.id AS message_id",
        "leaf.id AS leaf_id",
        "branch_rank",
        "branch_score",
        "height",
    )


def _join_message_texts(
    branch_nodes: DataFrame, texts: DataFrame, tree_rows: int
) -> DataFrame:
    """Attach role and text to each branch message, partitioning by tree with a single shuffle of the texts.

    To limit skew, trees with more than ``tree_rows`` rows are first deduplicated and filtered by message key
    to their selected branches.
    """
    position = F.struct("leaf_id", "branch_rank", "branch_score", "height")
    positions = materialize(
        branch_nodes.groupBy(*_MESSAGE_KEYS).agg(
            F.collect_list(position).alias("places")
        )
    )
    hot_keys = materialize(
        texts.groupBy("conv_id")
        .count()
        .filter(F.col("count") > tree_rows)
        .select("conv_id")
    )
    pruned = join_on(
        latest(semi_join(texts, hot_keys), _MESSAGE_KEYS, _PRECEDENCE_COLUMNS),
        positions,
        _MESSAGE_KEYS,
        "left_semi",
    )
    combined = union_by_name(
        [positions, pruned, anti_join(texts, hot_keys)]
    ).repartition("conv_id")
    # A message's positions row sorts directly before its highest-precedence text row, so lag() matches only that row.
    window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        F.isnull("places"), *map(F.desc, _PRECEDENCE_COLUMNS)
    )
    matched = combined.withColumn("places", F.lag("places").over(window))
    return matched.select("conv_id", "role", "text", F.inline("places"))


def _format_branches(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    """Aggregate turns into one row per branch. A turn's byte offset is the total length of the preceding turns."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    branch_window = Window.partitionBy("conv_id", "branch_rank").orderBy(
        F.desc("height")
    )
    length = F.octet_length("text").alias("length")
    end = F.sum(F.octet_length("head") + length + len(TURN_END)).over(
        branch_window
    ) - len(TURN_END)
    span = F.struct((end - length).cast("int").alias("start"), length)
    formatted_turn = F.struct(
        -F.col("height"), F.concat("head", "text", F.lit(TURN_END)).alias("written")
    )
    return (
        turns.withColumns({"head": header, "text": escape(text)})
        .withColumn("span", F.when(role.isin(list(trained_roles)), span))
        .groupBy("conv_id", "leaf_id", "branch_rank", "branch_score")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(formatted_turn))["written"], ""
            ).alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
    tree_rows: int = 10_000,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Returns ``conv_id``, ``leaf_id``, ``branch_rank`` (1-based), ``branch_score``, ``n_turns``, ``text`` and
    ``loss_spans``, the UTF-8 byte offset and length of each message text whose role is in ``trained_roles``.

    Branches are ranked by the mean of their finite scores, and those with no finite score rank last. Ties are
    broken by longest branch, then smallest leaf id. A message with a null or missing parent is a root.
    Messages in or below a cycle have no root and are dropped. Rows are deduplicated by message id, keeping the
    highest by score, parent, role and text. Null roles and texts become empty strings, texts are never
    truncated, and empty input produces empty output. Trees can be any size, but each branch must fit in a row.
    ``tree_rows`` is the threshold for skew handling and does not affect the result.
    """
    texts = messages.select(
        *_MESSAGE_KEYS,
        F.struct("score", "parent_id").alias("precedence"),
        "role",
        "text",
    )
    return _format_branches(
        _join_message_texts(select_top_branches(messages, branches), texts, tree_rows),
        trained_roles,
    )


def format_turns(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    tree_rows: int = 10_000,
) -> DataFrame:
    """Format linear conversations of ``conv_id``, ``turn``, ``role`` and ``text``, as in ``format_reply_trees``.

    Every row is a turn, including duplicates. Null ``turn`` values sort last, and ties are broken by a hash of
    role and text. That hash is also a surrogate key for the text while the paths are built.
    """
    content_hash = F.xxhash64(F.isnull("role"), "role", "text")
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "content"
    )
    chain = (
        turns.select("conv_id", "turn", content_hash.alias("content"))
        .withColumn(
            "message_id",
            F.struct(F.row_number().over(turn_window).alias("place"), "content"),
        )
        .withColumns(
            {"parent_id": F.lag("message_id").over(turn_window), "score": F.lit(0.0)}
        )
    )
    branch_nodes = select_top_branches(chain).withColumn(
        "message_id", F.col("message_id.content")
    )
    texts = turns.select(
        "conv_id",
        content_hash.alias("message_id"),
        F.lit(0).alias("precedence"),
        "role",
        "text",
    )
    return _format_branches(
        _join_message_texts(branch_nodes, texts, tree_rows), trained_roles
    ).drop("leaf_id", "branch_score")
