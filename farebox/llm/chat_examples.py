"""Chat formatting by prefix-target expansion.

Every assistant turn of a conversation becomes a training example of its own:
all turns before it are the context, and only its own text is trained on. A
turn is written as ``<s>role``, a line break, the text and ``</s>``. Where a
text itself holds such a control string, a backslash is put behind its first
character, and one more where backslashes stand there already, so that every
formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>"
TRAINED_ROLE = "assistant"


def escape_controls(text: Column) -> Column:
    """``text`` without raw control strings; ``unescape_controls`` undoes it."""
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", r"<$1$2")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One training example per assistant turn of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by ``turn`` (null first), ties by role and text; repeated
    rows stay repeated turns. A null text or role is an empty one.

    Returns conv_id, target (position of the last turn in the example, from 0),
    text, loss_start and loss_end (the characters of ``text`` that are trained
    on, end exclusive) and complete (the example holds every turn of its
    conversation). Turns after the last reply would be in no example, so they
    get one with an empty loss range; a conversation without replies has only
    that one. The texts grow with the square of a conversation's turns, which
    is what the expansion asks for; each is built alone, after the expansion.
    """
    conversations = (
        turns.select(
            "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            F.transform(
                "turns",
                lambda t: F.struct(
                    (t.role == TRAINED_ROLE).alias("trained"),
                    F.length(escape_controls(t.text)).alias("chars"),
                    F.concat(
                        F.lit(TURN_START),
                        F.url_encode(t.role),
                        F.lit("\n"),
                        escape_controls(t.text),
                        F.lit(TURN_END),
                    ).alias("written"),
                ),
            ).alias("turns"),
        )
    )
    last = F.size("turns") - 1
    targets = F.filter(
        F.sequence(F.lit(0), last), lambda i: F.get("turns", i)["trained"] | (i == last)
    )
    reply = F.get("turns", F.col("target"))
    text = F.array_join(F.slice(F.col("turns")["written"], F.lit(1), F.col("target") + 1), "")
    return (
        conversations.withColumn("target", F.explode(targets))
        .select(
            "conv_id",
            "target",
            text.alias("text"),
            F.when(reply["trained"], reply["chars"]).otherwise(0).alias("trained_chars"),
            F.when(reply["trained"], len(TURN_END)).otherwise(0).alias("after"),
            (F.col("target") == last).alias("complete"),
        )
        .select(
            "conv_id",
            "target",
            "text",
            (F.length("text") - F.col("after") - F.col("trained_chars")).alias("loss_start"),
            (F.length("text") - F.col("after")).alias("loss_end"),
            "complete",
        )
    )


def trained_text(examples: DataFrame) -> Column:
    """The text under an example's loss range, as it stood in the conversation."""
    return unescape_controls(
        F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_end"] - examples["loss_start"])
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, an array of structs of role and text."""
    pieces = F.split(text, TURN_END)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            F.url_decode(F.substring(F.substring_index(piece, "\n", 1), len(TURN_START) + 1, 1 << 30)).alias("role"),
            unescape_controls(F.substring(piece, F.instr(piece, "\n") + 1, F.length(piece))).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read the output back, one row per conversation.

    Returns conv_id, n_turns and turns_sha256 (the turns read from the example
    that holds them all: role, line break, text, line break), loss_chars and
    loss_sha256 (everything trained on, in order), formatted_chars and
    n_examples (over all examples). An empty table gives no rows.
    """
    examples = expand_replies(turns)
    read = F.when(F.col("complete"), read_turns(F.col("text")))
    joined = F.array_join(F.transform(read, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join(F.sort_array(F.collect_list(F.struct("target", "trained")))["trained"], "")
    return (
        examples.select(
            "conv_id",
            "target",
            F.size(read).alias("turns"),
            F.sha2(joined, 256).alias("turns_sha256"),
            trained_text(examples).alias("trained"),
            F.length("text").alias("chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("turns").cast("long").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            trained.alias("trained"),
            F.sum("chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
