"""Turn trees of replies into conversations for training, with DataFrame operations only.

Each message names the message it replies to. Joining the table of ancestors with itself
doubles its reach every time, so a handful of joins covers threads of any length. It
gives every branch (the path from the root to a message without replies) its score; the
best branches are then walked with the same tables and written as one text each.

A text looks like `<|turn user|>Hello<|end|>` with a line break after each turn. Where a
message itself holds `<|`, a backslash is put in between, and one more where there are
some already, so every message can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import saved

_OPEN, _SHUT, _END = "<|turn ", "|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"\|(\\*)>", r"|\\$1>")


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|\\(\\*)>", r"|$1>"))


def _ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Tables (tree_id, id, up, total, passed): the k-th has ancestors 2^k replies above.

    total and passed add up the scores and number of messages from `id` up to, but
    without, `up`; where `up` is NULL, the whole way to the root is added up.
    """
    above = messages.select("tree_id", F.col("id").alias("parent_id"), F.lit(True).alias("known"))
    step = saved(
        messages.join(above, ["tree_id", "parent_id"], "left").select(
            "tree_id", "id", F.when(F.col("known"), F.col("parent_id")).alias("up"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
            F.lit(1).cast("long").alias("passed"),
        ),
        "reply-steps",
    )
    tables, longest = [step], messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(tables) - 1) <= longest and not step.where("up is not null").isEmpty():
        further = step.select(
            "tree_id", F.col("id").alias("up"), F.col("up").alias("next"),
            F.col("total").alias("more"), F.col("passed").alias("also"),
        )
        # Messages that have reached their root stay as they are.
        step = saved(
            step.where("up is null").unionByName(
                step.where("up is not null").join(further, ["tree_id", "up"]).select(
                    "tree_id", "id", F.col("next").alias("up"),
                    (F.col("total") + F.col("more")).alias("total"),
                    (F.col("passed") + F.col("also")).alias("passed"),
                )
            ),
            "reply-steps",
        )
        tables.append(step)
    return tables


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Messages of each tree's `branches` best branches: (tree_id, leaf_id, place, id).

    A branch scores the mean of its messages' scores, NULL as 0; ties go to the smaller
    leaf id. place counts from 1 at the root.
    """
    tables = _ancestor_tables(messages)
    parents = messages.select("tree_id", F.col("parent_id").alias("id")).where("id is not null")
    rank = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("passed")), "id")
    )
    walked = (
        tables[-1].where("up is null").join(parents, ["tree_id", "id"], "left_anti")
        .withColumn("rank", rank).where(F.col("rank") <= branches)
        .select("tree_id", F.col("id").alias("leaf_id"), "id", F.col("passed").alias("place"))
    )
    # Each distance is one sum of powers of two, so every ancestor is reached once.
    for k in range(len(tables) - 1, -1, -1):
        jump = tables[k].where("up is not null").select("tree_id", "id", "up")
        walked = saved(
            walked.unionByName(
                walked.join(jump, ["tree_id", "id"]).select(
                    "tree_id", "leaf_id", F.col("up").alias("id"), (F.col("place") - 2**k).alias("place")
                )
            ),
            "reply-paths",
        )
    return walked


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One text for each of the best branches: (tree_id, leaf_id, n_turns, formatted, loss_spans).

    `messages` has tree_id, id, parent_id (NULL for a root), role, text and score. loss_spans
    are the start (from 0) and length, in code points, of the texts of role `learn`.
    A reply to a message that isn't there starts a tree of its own within its tree_id.
    NULL roles and texts count as empty. Of rows that share tree_id and id one is used,
    the smallest. Rows without tree_id or id, and replies that go in circles, belong to no
    branch. An empty table gives no rows.
    """
    content = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "parent_id", "score",
    )
    messages = saved(
        messages.where("tree_id is not null and id is not null")
        .groupBy("tree_id", "id").agg(F.min(content).alias("m")).select("tree_id", "id", "m.*"),
        "reply-messages",
    )
    head = F.concat(F.lit(_OPEN), _escape_role(F.col("role")), F.lit(_SHUT))
    turns = (
        best_branches(messages, branches).join(messages, ["tree_id", "id"])
        .select("tree_id", "leaf_id", "place", "role", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(_END + "\n")))
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + F.char_length("head")
    span = F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length"))
    return (
        turns.withColumn("span", span)
        .groupBy("tree_id", "leaf_id")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"),
            F.array_sort(F.collect_list(F.when(F.col("role") == learn, F.col("span")))).alias("loss_spans"),
        )
        .select("tree_id", "leaf_id", "n_turns", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    turns = F.split(formatted, r"<\|end\|>\n", -1)

    def read(turn: Column) -> Column:
        rest = F.substr(turn, F.lit(len(_OPEN) + 1))
        role = F.substring_index(rest, _SHUT, 1)
        return F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substr(rest, F.char_length(role) + len(_SHUT) + 1)).alias("text"),
        )

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as the messages had it."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
        ),
        "",
    )


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each a reply to the one before.

    Rows of a conversation are taken in the order of turn (NULL last), role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("id"), "role", "text",
        F.lit(None).cast("double").alias("score"),
    ).withColumn("parent_id", F.when(F.col("id") > 1, F.col("id") - 1))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and sum up what reading the result gives back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, a line break after
    either), loss_chars and loss_sha256 (text under the loss mask), and formatted_chars.
    """
    done = format_conversations(linear_messages(conversations))
    turns = read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return done.select(
        F.col("tree_id").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
