r"""Conversations as training text, with typed content parts and a loss mask.

A message holds text, images, audio and documents in order. A visitor turns
each part into text: text is escaped, an attachment becomes a placeholder, its
reference is recorded in order, and the tokens it will expand to are counted.
Turns are framed by control strings. Inside texts a backslash is put into
anything that looks like a control string, and backslashes are doubled, so the
output can be read back exactly.

A conversation is one row of output, so its turns meet in one task; no other
rows do. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one attachment of a kind expands to, unless the part states its own number.
EXPANDED = {"image": 576, "audio": 250, "document": 1000}


def text_parts(text: Column) -> Column:
    """A plain text as the parts of a message."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss, attachments, attachment_tokens), one row per conversation.

    ``messages`` has conv_id, turn, role and parts, an array of (kind, text,
    ref, tokens). ``loss`` lists the (start, end) of each assistant text in
    code points of ``formatted``. Null texts and roles are empty; null parts
    and kinds are left out; rows are ordered by turn (null first), then role
    and content, and repeated rows stay. Other columns are ignored.
    """
    kinds = F.array(*map(F.lit, ("text", *EXPANDED)))
    parts = F.filter(F.coalesce("parts", F.array().cast(messages.schema["parts"].dataType)),
                     lambda p: F.array_contains(kinds, p["kind"]))
    visited = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id", F.struct("turn", "role", _body(F.col("parts")).alias("body"),
                            F.transform(F.filter("parts", lambda p: p["kind"] != "text"),
                                        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
                            .alias("attached")).alias("message"))
    grouped = visited.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    framed = grouped.select("conv_id", "messages", F.transform("messages", lambda m: F.concat(
        F.lit(TURN), escape(m["role"]), F.lit(TEXT), m["body"], F.lit(END))).alias("turns"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        after = acc["at"] + F.length(pair["turns"])
        end = after - len(END)
        span = F.struct((end - F.length(pair["messages"]["body"])).alias("start"), end.alias("end"))
        return F.struct(after.alias("at"), F.when(pair["messages"]["role"] == "assistant", F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    attached = F.flatten(F.transform("messages", lambda m: m["attached"]))
    return framed.select(
        "conv_id", F.array_join("turns", "").alias("formatted"),
        F.aggregate(F.arrays_zip("messages", "turns"), begin, step)["spans"].alias("loss"), attached.alias("attachments"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn, read back from formatted text."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t, i: i > 0)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def escape(text: Column) -> Column:
    """Double backslashes and break up anything like a control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")),
                            r"([<\[])(?=\||/?s>|/?INST\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _body(parts: Column) -> Column:
    """All parts as text. Texts that follow each other are escaped together, so none of them can finish a control string."""
    text = F.lit("").cast("string")

    def step(acc: Column, part: Column) -> Column:
        placed = F.concat(acc["done"], escape(acc["open"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"] == "text", F.struct(
            acc["done"].alias("done"), F.concat(acc["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))).otherwise(
            F.struct(placed.alias("done"), text.alias("open")))

    return F.aggregate(parts, F.struct(text.alias("done"), text.alias("open")), step,
                       lambda acc: F.concat(acc["done"], escape(acc["open"])))


def _tokens(part: Column) -> Column:
    default = F.lit(0)
    for kind, tokens in EXPANDED.items():
        default = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(default)
    return F.coalesce(part["tokens"], default).cast("long")
