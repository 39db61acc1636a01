"""Formatting conversations as training text, with DataFrame functions only.

A message consists of typed parts.  Text parts stay text; image, audio and
document parts become numbered placeholders, whose references and token counts
are listed beside the text.  The template is

    <|turn|>ROLE<|text|>CONTENT<|end|>

per message.  Control strings inside roles and texts, those of this template and
of other common ones, are broken up by a backslash, and backslashes are doubled;
``unescaped`` undoes both.

The result keeps the formatted text in segments.  ``loss`` marks those that a
model is trained to write: the content of assistant messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Starts of control strings: <| of this template, <s> and </s>, [INST] and [/INST], <<SYS>> and <</SYS>>.
#: What may begin one at the end of a text counts as well, since the next part could complete it.
CONTROL = r"(<)(?=\||/?s>|</?SYS>>|[</SYs>]*\z)|(\[)(?=/?INST\]|[/INST]*\z)"

PARTS = ("array<struct<type: string, text: string, reference: string, width: int, height: int, "
         "seconds: double, pages: int>>")

#: Tokens that stand for an attachment: image tiles of 28 x 28 pixels, audio frames of 40 ms, pages.
TILE_PIXELS, FRAMES_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, "$1$2\\\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """A plain message as typed parts; null counts as empty."""
    rest = [F.lit(None).cast(t).alias(n) for n, t in (("reference", "string"), ("width", "int"), ("height", "int"),
                                                      ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *rest))


def attachment_tokens(part: Column) -> Column:
    """Tokens that an attachment takes once expanded; 1 where its size is unknown."""
    tiles = F.ceil(part["width"] / TILE_PIXELS) * F.ceil(part["height"] / TILE_PIXELS)
    size = (F.when(part["type"] == "image", tiles)
            .when(part["type"] == "audio", F.ceil(part["seconds"] * FRAMES_PER_SECOND))
            .when(part["type"] == "document", part["pages"].cast("bigint") * TOKENS_PER_PAGE))
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("bigint")


def format_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts") -> DataFrame:
    """One row per conversation: its ``segments``, ``attachments`` and ``attachment_tokens``.

    Messages go by turn, equal turns by role and content.  A null role counts as
    empty, null parts as none; messages with a null id form one conversation.
    Attachments are numbered from 0 in the order of their placeholders.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                       F.coalesce(F.col(parts), F.array().cast(PARTS)).alias("parts"))
    chats = messages.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(message)).alias("_messages"))
    is_text = lambda part: F.coalesce(part["type"], F.lit("text")) == "text"
    attached = F.filter(F.flatten(F.transform("_messages", lambda m: m["parts"])), lambda p: ~is_text(p))
    before = F.aggregate(  # attachments in the messages before each
        F.transform("_messages", lambda m: F.size(F.filter(m["parts"], lambda p: ~is_text(p)))),
        F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
    chats = chats.withColumns({
        "attachments": F.transform(attached, lambda p, i: F.struct(
            i.alias("number"), p["type"].alias("type"), p["reference"].alias("reference"),
            attachment_tokens(p).alias("tokens")))})
    has_attachments = F.size("attachments") > 0
    chats = chats.withColumn("_before", F.when(has_attachments, before))

    def visited(message: Column, position: Column) -> Column:
        """The message's parts as text, attachments as placeholders."""
        def visit(part: Column, at: Column) -> Column:
            number = (F.get("_before", position)
                      + F.size(F.filter(F.slice(message["parts"], 1, at), lambda p: ~is_text(p))))
            return F.when(is_text(part), escaped(F.coalesce(part["text"], F.lit("")))).otherwise(
                F.concat(F.lit("<|"), escaped(part["type"]), F.lit(":"), number.cast("string"), F.lit("|>")))
        plain = F.transform(message["parts"], lambda p: escaped(F.coalesce(p["text"], F.lit(""))))
        return F.array_join(F.when(has_attachments, F.transform(message["parts"], visit)).otherwise(plain), "")

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("_messages", lambda m, i: F.array(
        segment(F.concat(F.lit(TURN), escaped(m["role"]), F.lit(TEXT)), F.lit(False)),
        segment(visited(m, i), m["role"] == "assistant"), segment(F.lit(END), F.lit(False)))))
    return chats.select(F.col(conversation), segments.alias("segments"), "attachments", F.coalesce(F.aggregate(
        "attachments", F.lit(0).cast("bigint"), lambda total, a: total + a["tokens"]), F.lit(0)).alias("attachment_tokens"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """What the model learns to write, as it was before escaping."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(text: Column) -> Column:
    """The (role, text) of every message of a formatted text."""
    turns = F.split(text, F.lit(r"<\|end\|>"))
    inner = F.transform(F.slice(turns, 1, F.size(turns) - 1),
                        lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), F.lit(r"<\|text\|>"), F.lit(2)))
    return F.transform(inner, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows and digest what can be read back from the result."""
    messages = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    chats = format_conversations(messages).select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                                  trained_text(F.col("segments")).alias("trained"))
    turns = chats.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))
