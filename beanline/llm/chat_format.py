r"""Training texts from chat logs, with the assistant's words marked for the loss.

The turns of a conversation are collected and sorted, neighbours of one role share a block, and the
blocks are joined to one text:

    <|user|>first message<|next|>second message<|end|><|assistant|>answer<|end|>

``<|`` starts a mark. Inside messages, the strings that steer common chat models (``<|``, ``<s>``,
``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``) get a backslash after their first character, and so
does ``<`` or ``[`` before a backslash; removing it gives back the message exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beanline.llm.expressions import with_value


_CONTROL = r"([<\[])(?=\\|\||/?s>|</?SYS>>|/?INST\])"
_ESCAPED = r"([<\[])\\"
NEXT = "<|next|>"
END = "<|end|>"
LEARNED_ROLE = "assistant"
NO_ROLE = "none"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss`` (byte spans of it: ``start``, ``length``).

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows stay. A null text
    is empty, and a null role is written as ``none``. The loss covers the messages of the
    assistant, without any marks. An empty table gives an empty result.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NO_ROLE)).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    ).repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    opens = ~F.lag("role").over(order).eqNullSafe(F.col("role"))
    closes = ~F.lead("role").over(order).eqNullSafe(F.col("role"))
    pieces = said.select(
        "conv_id", "turn", "role", "text",
        F.when(opens, F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))).otherwise("").alias("before"),
        F.when(closes, END).otherwise(NEXT).alias("after"),
    )
    # Places are running sums over the turns. Every piece has a mark, so no two begin at one place.
    size = F.octet_length("before") + F.octet_length("text") + F.octet_length("after")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumn("at", F.sum(size).over(so_far) - size)
    piece = F.struct(
        "at",
        F.concat("before", "text", "after").alias("text"),
        F.when(
            F.col("role") == LEARNED_ROLE,
            F.struct(
                (F.col("at") + F.octet_length("before")).alias("start"), F.octet_length("text").cast("bigint").alias("length")
            ),
        ).alias("learned"),
    )
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), F.array_compact("pieces.learned").alias("loss"))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns (``role``, ``text``) and the ``learned`` text, recovered from formatted chats."""
    blocks = F.transform(
        F.filter(F.split("formatted", r"<\|end\|>", -1), lambda b: b != ""),
        lambda b: F.struct(
            unescape(F.regexp_extract(b, r"^<\|(.*?)\|>", 1)).alias("role"),
            F.split(F.regexp_replace(b, r"^<\|.*?\|>", ""), r"<\|next\|>", -1).alias("texts"),
        ),
    )
    turns = F.transform(
        blocks, lambda b: F.transform(b["texts"], lambda t: F.struct(b["role"].alias("role"), unescape(t).alias("text")))
    )
    learned = with_value(
        F.col("formatted").cast("binary"),
        lambda raw: F.transform(
            "loss", lambda s: unescape(F.substring(raw, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))
        ),
    )
    return chats.select("conv_id", "formatted", F.flatten(turns).alias("turns"), F.array_join(learned, "").alias("learned"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digest of every formatted conversation as read back from its text, and of its loss text."""
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
