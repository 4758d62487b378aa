"""Chat formatting with one training example for each assistant turn.

A conversation becomes one text in which every turn is marked:
``<|im_start|>role``, a line feed, the turn's text and ``<|im_end|>`` with a line
feed. Control strings inside roles and texts get a backslash after their first
character, and one more if they have some there already, so that they can't be taken
for marks and come back unchanged.

Each assistant turn is the target of its own example: all turns before it are the
context and only its text is trained on. ``examples`` spells these out.

Turns are ordered by number, then role and text; null roles and texts are empty.
Repeated rows are turns of their own, and rows without conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE = "assistant"
#: What follows the first character of the control strings of this and other templates.
_CONTROL = r"(\|im_start\||\|im_end\||\|endoftext\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, text, and trained, a flag for each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    # A role must stay on its line.
    line = lambda r: escape(F.replace(F.replace(r, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    marked = F.transform("turns", lambda t: F.concat(F.lit(START), line(t["role"]), F.lit("\n"), escape(t["text"]), F.lit(END)))
    return grouped.select("conv_id", F.array_join(marked, "").alias("text"),
                          F.transform("turns", lambda t: t["role"] == TARGET_ROLE).alias("trained"))


def _marked_turns(text: Column) -> Column:
    """The marked turns of a formatted conversation, without their end marks."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.slice(parts, 1, F.size(parts) - 1)


def _head(turn: Column) -> Column:
    """The first line of a marked turn, with its line feed."""
    return F.concat(F.substring_index(turn, "\n", 1), F.lit("\n"))


def _body(turn: Column) -> Column:
    return turn.substr(F.length(_head(turn)) + 1, F.length(turn))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def parsed(turn: Column) -> Column:
        line = F.regexp_replace(_head(turn), r"^<\|im_start\|>|\n$", "")
        role = F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(_body(turn)).alias("text"))

    return F.transform(_marked_turns(text), parsed)


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, turn (from 0), context and target.

    ``context`` is everything up to the reply, its own first line included, and isn't
    trained on; ``target`` is the reply, still escaped. Contexts of one conversation
    repeat each other, so select them only where they are written out.
    """
    parts = formatted.select("conv_id", "trained", _marked_turns(F.col("text")).alias("parts"))
    targets = F.filter(F.transform("parts", lambda t, i: F.when(F.get("trained", i), F.struct(
        i.alias("turn"), _head(t).alias("head"), _body(t).alias("target")))), lambda x: x.isNotNull())
    rows = parts.select("conv_id", "parts", F.explode(targets).alias("t"))
    before = F.transform(F.slice("parts", F.lit(1), F.col("t.turn")), lambda t: F.concat(t, F.lit(END)))
    return rows.select("conv_id", F.col("t.turn").alias("turn"),
                       F.concat(F.array_join(before, ""), F.col("t.head")).alias("context"),
                       F.col("t.target").alias("target"))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text and examples hold when read back.

    context_chars is the length of all contexts of its examples together, and
    contexts_sha256 the digest of their own digests, in order, with nothing between.
    """
    formatted = format_conversations(conversations)
    replies = (examples(formatted).select("conv_id", F.struct(
        "turn", unescape(F.col("target")).alias("target"), F.sha2("context", 256).alias("context"),
        F.length("context").cast("long").alias("chars")).alias("reply"))
               .groupBy("conv_id").agg(F.array_sort(F.collect_list("reply")).alias("replies"), F.sum("reply.chars").alias("chars")))
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = formatted.select("conv_id", F.size(_marked_turns(F.col("text"))).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                            F.length("text").cast("long").alias("formatted_chars"))
    joined = lambda field: F.coalesce(F.array_join(F.transform("replies", lambda r: r[field]), ""), F.lit(""))
    loss = joined("target")
    return (read.alias("f").join(replies.alias("r"), F.expr("f.conv_id <=> r.conv_id"), "left")
            .select("f.conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
                    F.coalesce("chars", F.lit(0)).alias("context_chars"), F.sha2(joined("context"), 256).alias("contexts_sha256")))
