"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and only that reply is trainable. Turns left after the last reply
(or a conversation without one) give one more example with nothing to train on,
so no turn is lost.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line break. Inside roles
and texts, the backslash and the angle brackets are escaped, so no text can open
or close a turn, and formatted examples can be parsed back exactly.

Edge cases: a NULL role or text is empty; turns are ordered by number, then role
and text, so ties and repeated rows have a fixed order; turns of a NULL
conversation id form one conversation; other columns are ignored. An example
holds its whole context, so a row grows with its conversation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]
OPEN, CLOSE = "<turn ", "</turn>\n"
TRAINABLE_ROLE = "assistant"


def escape(text: Column) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, F.coalesce(text, F.lit("")))


def unescape(text: Column) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of ``(conv_id, turn, role, text)`` rows.

    Returns ``conv_id``, ``n_turns`` (turns in the example), ``last`` (whether it
    holds the whole conversation), the ``formatted`` text, and ``loss_start`` (from
    0) and ``loss_length`` of the trainable characters in it.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.col("text"))
    turn = F.struct(
        "turn",
        role.alias("role"),
        F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(">"), text, F.lit(CLOSE)).alias("written"),
        F.char_length(text).alias("length"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda n: (F.get("turns", n - 1).role == TRAINABLE_ROLE) | (n == count))
    examples = whole.select("conv_id", "turns", F.explode(ends).alias("n_turns"))
    target = F.get("turns", F.col("n_turns") - 1)
    length = F.when(target.role == TRAINABLE_ROLE, target.length).otherwise(0)
    return examples.select(
        "conv_id",
        "n_turns",
        (F.col("n_turns") == count).alias("last"),
        F.array_join(F.slice(F.col("turns.written"), F.lit(1), F.col("n_turns")), "").alias("formatted"),
        length.alias("loss_length"),
        (target.role == TRAINABLE_ROLE).alias("trainable"),
    ).select(
        "conv_id",
        "n_turns",
        "last",
        "formatted",
        F.when(F.col("trainable"), F.char_length("formatted") - len(CLOSE) - F.col("loss_length")).otherwise(0).alias("loss_start"),
        "loss_length",
    )


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted example."""
    written = F.split(formatted, CLOSE, -1)
    part = lambda turn, group: unescape(F.regexp_extract(turn, r"(?s)^<turn ([^>]*)>(.*)$", group))
    return F.transform(
        F.slice(written, F.lit(1), F.size(written) - 1), lambda t: F.struct(part(t, 1).alias("role"), part(t, 2).alias("text"))
    )


def digest_conversations(examples: DataFrame) -> DataFrame:
    """Read formatted examples back: per conversation, digests of all turns and of the trainable text."""
    said = F.transform(parse_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id",
        "n_turns",
        F.when(F.col("last"), F.sha2(F.array_join(said, ""), 256)).alias("turns_sha256"),
        trained.alias("trained"),
        F.char_length("formatted").alias("chars"),
    )
    whole = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list(F.struct("n_turns", "trained"))).trained, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
