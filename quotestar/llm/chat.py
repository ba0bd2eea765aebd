"""Chat conversations as training text, proven to read back as the turns they came from.

The grammar of a formatted conversation, where ``role`` is URL-encoded::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"
    text         = characters without a control string

A text may itself hold a control string of this or another common template. Each turn is
therefore rendered, parsed again and compared with its source; where they differ, the text's
control strings are escaped by a backslash after their first character (strings that look
escaped already get one more), which the parser takes away. Escaped text holds no control
string, so the second comparison always succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings: <|...|> marks, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>, with any
# number of backslashes after the first character.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, by the grammar above."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, F.greatest(F.lit(0), F.size(F.split(formatted, r"<\|im_start\|>")) - 1))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part))
        text = F.substring_index(body, "<|im_end|>", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation.

    ``segments`` cut ``formatted`` into consecutive parts (``text``, ``loss``); loss is trained on
    those marked, which are exactly the assistants' texts. Turns come in the order of ``turn``
    (null first), then of role and text. A null role or text is empty; repeated rows are repeated
    turns; rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    same = (parse_turns(render_turn(F.col("role"), F.col("text"))) == source) & ~F.col("text").rlike(CONTROL)
    rows = rows.withColumn("safe", F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    proven = F.assert_true(
        parse_turns(render_turn(F.col("role"), F.col("safe"))) == source, "a turn does not read back as its source"
    )
    rows = rows.where(proven.isNull())
    whole = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "safe")))
    mark = F.lit(False).alias("loss")

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.array(
            F.struct(head.alias("text"), mark),
            F.struct(turn["safe"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END).alias("text"), mark),
        )

    grouped = rows.groupBy("conv_id").agg(whole.alias("turns"))
    cut = grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_back(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of formatted conversations, as their readers see them."""
    trained = F.filter("segments", lambda segment: segment["loss"])["text"]
    return conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(trained, unescape), "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and report what reads back: counts and SHA-256 digests."""
    back = read_back(format_conversations(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
