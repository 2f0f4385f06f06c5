"""Write conversations in a chat template, with attachments as placeholders and a mask for the loss.

A message is a list of typed parts.  Text parts are written as they are, each
image, audio clip or document becomes a placeholder, and its reference and the
tokens that it will take up are listed in the same order.

A turn is ``<|role|>``, a line feed, the content and ``</s>`` with a line feed.
Control strings inside texts get a backslash after their first character, which
reading removes, so no text can open or end a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>\n"
#: Control strings of this and other common templates: a first character, backslashes
#: from escaping, and an ending, which never holds such a first character itself.
OPENING, ENDINGS = r"[<\[]", r"(?=/?s>|/?INST\]|/?SYS>>|\|)"
#: Tokens that one unit of an attachment takes up: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
PART_TYPE = "struct<kind: string, text: string, ref: string, units: double>"


def escape(text: Column) -> Column:
    """Break control strings in a text with one more backslash than they have."""
    return F.regexp_replace(text, rf"({OPENING}\\*){ENDINGS}", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"({OPENING}\\*)\\{ENDINGS}", "$1")


def _role_mark(role: Column) -> Column:
    """Opening of a turn; ``%`` and ``|`` in a role are written as in a URL."""
    safe = F.replace(F.replace(F.coalesce(role, F.lit("")), F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))
    return F.concat(F.lit("<|"), safe, F.lit("|>\n"))


def text_part(text: Column) -> Column:
    """Content that consists of one text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("units")).cast(PART_TYPE))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"].isin(list(TOKENS_PER_UNIT)), F.lit(False))


def flatten_content(content: Column) -> Column:
    """The parts of a message as one text: escaped texts, and ``<|kind|>`` for each attachment.

    Parts of any other kind, or of none, are written as text; null texts are empty.
    """
    def visit(part: Column) -> Column:
        mark = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(_is_attachment(part), mark).otherwise(escape(F.coalesce(part["text"], F.lit(""))))

    return F.coalesce(F.array_join(F.transform(content, visit), ""), F.lit(""))


def attachments(content: Column) -> Column:
    """Kind, reference and token count of each attachment, in the order of the placeholders."""
    def tokens(part: Column) -> Column:
        rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
        return F.ceil(F.coalesce(part["units"], F.lit(1.0)) * F.try_element_at(rates, part["kind"])).cast("bigint")

    def entry(part: Column) -> Column:
        return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), tokens(part).alias("n_tokens"))

    return F.coalesce(F.transform(F.filter(content, _is_attachment), entry), F.array())


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from messages (conv_id, turn, role, content).

    ``segments`` are pieces of text that joined give the formatted conversation;
    ``loss`` marks those to learn from, the contents of assistant turns.
    ``attachments`` and ``attachment_tokens`` cover all turns.

    Messages go by turn, nulls first, and those that share a turn by role and
    content; repeated messages all stay.  A null role is written as an empty
    one.  A conversation is one training text, so it must fit in a row.
    """
    content = F.col("content").cast(f"array<{PART_TYPE}>")
    rows = messages.select("conv_id", F.struct(
        "turn", "role", flatten_content(content).alias("text"), attachments(content).alias("attachments")
    ).alias("message"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn(message: Column) -> Column:
        learned = F.coalesce(message["role"] == "assistant", F.lit(False))
        return F.array(segment(_role_mark(message["role"]), F.lit(False)), segment(message["text"], learned), segment(F.lit(END), F.lit(False)))

    found = F.flatten("messages.attachments")
    return ordered.select(
        "conv_id", F.flatten(F.transform("messages", turn)).alias("segments"), found.alias("attachments"),
        F.aggregate(found, F.lit(0).cast("bigint"), lambda n, a: n + a["n_tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn of a formatted conversation, placeholders left in place."""
    def read(turn: Column) -> Column:
        text = F.regexp_replace(turn, r"^<\|[^|]*\|>\n", "")
        role = F.substring(turn, F.lit(3), F.length(turn) - F.length(text) - 5)
        role = F.replace(F.replace(role, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    turns = F.split(formatted, END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def round_trip_report(messages: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the result.

    ``turns_sha256`` covers role and text of all turns, ``loss_chars`` and
    ``loss_sha256`` what the loss mask covers.
    """
    written = format_conversations(messages).select(
        "*", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    back = written.withColumn("turns", read_turns(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"), "attachment_tokens",
    )
