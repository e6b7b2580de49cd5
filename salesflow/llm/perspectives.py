"""Chat training messages from dialogues of several people, one rendering per participant.

Every participant of a conversation is cast as the assistant once. Their own messages become
assistant turns and count for the loss; everyone else becomes a named user; system messages stay
as they are. Markup inside texts and names is broken up (``<|`` becomes ``< |``, and a name stays on one
line), so nobody's message can pass for another turn. The result has one row per message and perspective, so the longest conversation is
spread over many tasks; writing it sorted by conversation, assistant and turn gives the dialogues.

Nulls and odd rows: a null speaker is called "unknown"; a null text is an empty message; rows with
a null conversation id form one conversation; null turns come first when sorted; repeated rows
are repeated messages; an empty table gives no rows. Conversations that hold nothing but system
messages have no participant and give no rows. Only the four named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"


def _plain(text: Column | str) -> Column:
    """``text`` without anything that reads as chat markup."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per message and participant: ``conversation, assistant, turn, role, name, content,
    rendered, loss_start, loss_end``.

    ``rendered`` is the message in chat markup. The characters from ``loss_start`` up to
    ``loss_end`` are to be learnt: the text and end mark of the assistant's messages, and nothing
    (two zeros) of the others'.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("content"),
    )
    cast = (
        said.where(F.col("speaker") != SYSTEM)
        .select(F.col("conversation").alias("of"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    own = F.col("speaker") == F.col("assistant")
    system = F.col("speaker") == SYSTEM
    role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
    name = F.when(~system & ~own, F.col("speaker"))
    rows = said.join(cast, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", "assistant", "turn", role.alias("role"), name.alias("name"), "content"
    )
    label = F.when(F.col("name").isNull(), F.col("role")).otherwise(F.concat("role", F.lit(" name="), _plain(F.regexp_replace("name", "\\s+", " "))))
    head = F.concat(F.lit("<|im_start|>"), label, F.lit("\n"))
    learnt = F.col("role") == "assistant"
    body = _plain("content")
    return rows.select(
        "*",
        F.concat(head, body, F.lit("<|im_end|>\n")).alias("rendered"),
        F.when(learnt, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(learnt, F.length(head) + F.length(body) + len("<|im_end|>")).otherwise(0).alias("loss_end"),
    ).withColumnRenamed("conversation", conversation)
