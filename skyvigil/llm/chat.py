"""Convert conversations into training examples, one per assistant reply.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. An example
contains all turns up to and including one reply, and only that reply's text contributes to the loss.

Each example includes its full context, so long conversations produce very large examples. To limit row
size, conversations are split into parts by turn number, and an example has one row per part that it spans.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from skyvigil.llm.jobs import sanitize_text
from skyvigil.operators.joins import salted_join, skew_join
from skyvigil.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"

# Replies per salt bucket in a long conversation. The context is replicated to each bucket.
_REPLIES_PER_BUCKET = 16


def escape(text: Column) -> Column:
    r"""Escape special tokens in `text` by inserting an extra backslash between each `<` and `|`."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with their original `role` and `text`."""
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


def loss_text() -> Column:
    """Return the unescaped text of the loss span in an `expand_replies` output row."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def expand_replies(
    turns: DataFrame,
    *,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 128,
) -> DataFrame:
    """Build one example per `trained_role` turn from rows of `conv_id`, `turn`, `role` and `text`.

    An example is keyed by `conv_id`, `reply_part` and `reply_no`. A conversation's examples grow longer
    in key order, and `is_last` marks the longest. Concatenating an example's `text` values in `part` order
    gives the formatted example, and characters `loss_start` to `loss_end` of each row are trainable. A
    conversation whose turn numbers are all below `turns_per_part` has one row per example.

    Turns after the last reply are dropped. With `keep_unanswered`, they end one extra example with an
    empty loss span, so that every conversation can be fully reconstructed.

    Null texts and roles are treated as empty, and long texts are not truncated. Turns are sorted by number
    (nulls first), then by role and text. Duplicate rows are kept as separate turns. Rows with a null
    `conv_id` are dropped.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    turn = struct(
        col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        sanitize_text().alias("text"),
    )

    def format_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn.role), lit("\n"))
        return struct(
            concat(header, escape(turn.text), lit(TURN_END)).alias("text"),
            when(turn.role == trained_role, length(escape(turn.text))).alias("trained"),
        )

    parts = materialize(
        turns.filter("conv_id IS NOT NULL")
        .select("conv_id", turn.alias("turn"))
        .groupBy(
            "conv_id", expr(f"greatest(turn.turn div {turns_per_part}, 0) AS part")
        )
        .agg(transform(sort_array(collect_list("turn")), format_turn).alias("turns"))
    )
    # Most conversations end in part 0 and need no row in this lookup.
    last_parts = (
        parts.filter("part > 0")
        .groupBy("conv_id")
        .agg(F.max("part").alias("last_part"))
    )
    keep_last = (
        f"{keep_unanswered} AND part = ifnull(last_part, 0) AND no = size(turns)"
    )
    replies = skew_join(parts, materialize(last_parts), ["conv_id"], "left").withColumn(
        "replies",
        expr(
            f"filter(sequence(1, size(turns)), no -> turns[no - 1].trained IS NOT NULL OR {keep_last})"
        ),
    )
    later_replies = materialize(
        replies.filter("part > 0").selectExpr(
            "conv_id", "part AS reply_part", "explode(replies) AS reply_no"
        )
    )
    last_reply = materialize(
        later_replies.groupBy("conv_id").agg(
            expr("max(struct(reply_part, reply_no)) AS last")
        )
    )

    reply_rows = (
        skew_join(replies, last_reply, ["conv_id"], "left")
        .selectExpr("*", "part AS reply_part", "explode(replies) AS reply_no")
        .withColumn(
            "is_last",
            expr(
                "reply_part = ifnull(last.reply_part, 0) AND reply_no = array_max(replies)"
            ),
        )
        .withColumn("text", expr("array_join(slice(turns.text, 1, reply_no), '')"))
        .withColumn("loss_end", length("text") - len(TURN_END))
        .withColumn(
            "loss_start", expr("loss_end - ifnull(turns[reply_no - 1].trained, 0)")
        )
    )
    context = parts.selectExpr("conv_id", "part", "array_join(turns.text, '') AS text")
    context = skew_join(context, last_reply, ["conv_id"]).hint("merge")
    context_rows = (
        salted_join(
            later_replies, context, ["conv_id"], rows_per_share=_REPLIES_PER_BUCKET
        )
        .filter("part < reply_part")
        .selectExpr(
            "*",
            "struct(reply_part, reply_no) = last AS is_last",
            "0 AS loss_start",
            "0 AS loss_end",
        )
    )
    columns = [
        "conv_id",
        "reply_part",
        "reply_no",
        "is_last",
        "part",
        "text",
        "loss_start",
        "loss_end",
    ]
    return reply_rows.select(*columns).union(context_rows.select(*columns))
