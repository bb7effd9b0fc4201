"""Chat training examples: each assistant reply becomes an example with all turns before it as context.

Only that reply is trainable in its example. Formatted conversations keep an example as its
reply and the length of its context, since each context is a beginning of the formatted text.
``training_examples`` writes the contexts out, row by row, so that they are never all held at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: a backslash is put before the bar of each ``<|``.

    Backslashes that already stand between the two characters stay, so that the step can be undone.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _line(role: Column) -> Column:
    """A role on one line; line breaks and backslashes are escaped."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    """The role of such a line."""
    kept = F.replace(F.replace(unescaped(line), F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n"))
    return F.replace(kept, F.lit("\0"), F.lit("\\"))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Every turn as its part of the formatted conversation: conv_id, place, part, context_chars, context_bytes and reply.

    Turns are (conv_id, turn, role, text), ordered by turn (nulls first), then role and
    text, so repeated rows stay and ties have one order. Null roles and texts count as
    empty, a null conv_id is a conversation of its own. ``context_chars`` is the length (code
    points) of what comes before the text, ``context_bytes`` that in UTF-8, ``reply`` the formatted text of
    an assistant's turn, else null.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(START), _line(F.col("role")), F.lit("\n"))
    parts = said.select("*", F.row_number().over(order).alias("place"), head.alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(END + "\n")))
    so_far = Window.partitionBy("conv_id").orderBy("place")
    context = [(F.sum(size("part").cast("long")).over(so_far) - size("part") + size("head")).alias(name)
               for name, size in (("context_chars", F.length), ("context_bytes", F.octet_length))]
    return parts.select("conv_id", "place", "part", *context,
                        F.when(F.col("role") == "assistant", F.col("body")).alias("reply"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: its formatted text, and its examples (context_chars, context_bytes, reply) in order."""
    return formatted_turns(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "part"))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("place", "context_chars", "context_bytes", "reply")))).alias(
            "examples")).select("conv_id", F.array_join("parts.part", "").alias("formatted"), "examples")


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row for each assistant turn: conv_id, example (its number from 0), context_chars, context and the trainable reply.

    The context is all of the formatted conversation that comes before the reply; it is masked in training.
    It is cut off by bytes, since counting characters from the start for each reply takes long in long conversations.
    """
    return formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "of")).select(
        "conv_id", "example", "of.context_chars", F.expr("cast(left(cast(formatted AS binary), int(of.context_bytes)) AS string)").alias("context"),
        F.col("of.reply").alias("trainable"))


def with_context(examples: DataFrame, formatted: DataFrame) -> DataFrame:
    """Examples that were stored without their contexts, with these in full again."""
    texts = formatted.select(F.struct("conv_id").alias("_of"), "formatted")  # a struct also matches a null conv_id
    return examples.withColumn("_of", F.struct("conv_id")).join(texts, "_of").withColumn(
        "context", F.expr("left(formatted, int(context_chars))")).drop("_of", "formatted")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.struct(
        _role(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(F.regexp_replace(p, r"(?s)\A[^\n]*\n|<\|im_end\|>\n\z", "")).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns of each conversation, read back from its formatted text, and of what its examples train.

    ``example_bytes`` is the length of all its examples in UTF-8, contexts included: what training on them one by one reads.
    """
    formatted = format_conversations(turns)
    # Null ids are told apart from all others by grouping, which a join on conv_id would not do.
    trained = training_examples(formatted).select(
        "conv_id", F.struct("example", unescaped(F.col("trainable")).alias("text")).alias("trained"),
        F.lit(None).cast("string").alias("formatted"), (F.octet_length("context").cast("long") + F.octet_length("trainable")).alias("bytes"))
    both = formatted.select("conv_id", F.lit(None).cast(trained.schema["trained"].dataType).alias("trained"), "formatted",
                            F.lit(0).cast("long").alias("bytes"))
    whole = both.unionByName(trained).groupBy("conv_id").agg(
        F.max("formatted").alias("formatted"), F.sum("bytes").alias("example_bytes"), F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias("loss"))
    read = whole.withColumn("turns", read_turns(F.col("formatted")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "example_bytes")
