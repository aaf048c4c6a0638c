"""Conversations as training examples, one for each assistant reply. Only SQL functions are used.

A turn is written as `<turn ROLE>`, a line break, its text, `</turn>` and another line break. In
roles and texts `&`, `<` and `>` become character entities, so nothing that is said can open or
close a turn, and the original can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    inline,
    lead,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

ASSISTANT = "assistant"

_OPEN_TURN = "<turn "
_OPEN_TEXT = ">\n"
_CLOSE_TURN = "</turn>\n"
_ESCAPE_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    for character, entity in _ESCAPE_ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return text


def unescape(text: Column) -> Column:
    for character, entity in reversed(_ESCAPE_ENTITIES):
        text = replace(text, lit(entity), lit(character))
    return text


def build_training_examples(
    conversations: DataFrame, keep_unanswered: bool = False, examples_per_run: int = 32
) -> DataFrame:
    """From rows of `conv_id`, `turn`, `role` and `text`: an example for every assistant turn.

    An example has `conv_id`, `n_turns`, `is_whole` (it reaches the conversation's end), and `text`,
    which holds all turns up to the reply. Only the reply is trainable: the code points from
    `loss_start` up to, but without, `loss_end`. With `keep_unanswered`, a conversation that does
    not end in a reply gets one more example, which holds all its turns and trains on nothing.

    A null role or text is empty. Turns without a number come last, and ties go by role, then text.
    Repeated rows are turns of their own. Rows without a `conv_id` form one conversation. Other
    columns are ignored, and no rows give no examples.

    Nothing is cut off, so a conversation must fit in one value, as its last example does. The
    examples of a long one are written by many tasks, in runs of `examples_per_run`.
    """
    short, long = _build_short_and_long_examples(
        conversations, keep_unanswered, examples_per_run
    )
    return short.union(long)


def audit_formatting(conversations: DataFrame, examples_per_run: int = 32) -> DataFrame:
    """The `read_back` of all `training_examples`, unanswered ends included.

    The examples of a short conversation are read back by the task that wrote them, so that its
    turns are shuffled only once.
    """
    short, long = _build_short_and_long_examples(conversations, True, examples_per_run)
    return summarise_examples(short).union(summarise_examples(long))


def _build_short_and_long_examples(
    conversations: DataFrame, keep_unanswered: bool, examples_per_run: int
) -> tuple[DataFrame, DataFrame]:
    """The examples of conversations that fill one run at most, and those of all others.

    Only the others are shuffled a second time, to spread their runs over tasks.
    """
    if examples_per_run < 1:
        raise ValueError("a run must hold at least one example")
    transcripts = _build_transcripts(conversations, keep_unanswered)
    count = size("cuts")
    runs = (
        transcripts.filter(count > examples_per_run)
        .withColumn("run", explode(sequence(lit(1), count, lit(examples_per_run))))
        .withColumn("cuts", F.slice("cuts", col("run"), examples_per_run))
        .withColumn("transcript", left("transcript", element_at("cuts", -1)["end"]))
        .repartition("conv_id", "run")
    )
    return _explode_prefixes(
        transcripts.filter(count <= examples_per_run)
    ), _explode_prefixes(runs)


def _build_transcripts(conversations: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Each conversation's whole `transcript`, and in order the `cuts` at which examples end."""
    ends_example = col("is_reply") | (col("is_last") & keep_unanswered)
    cut = when(ends_example, struct("n_turns", "end", "is_last", "loss_chars"))
    in_order = sort_array(collect_list(struct("n_turns", "marked")))
    return (
        _format_turns(conversations)
        .groupBy("conv_id")
        .agg(
            array_join(in_order["marked"], "").alias("transcript"),
            sort_array(collect_list(cut)).alias("cuts"),
        )
    )


def _explode_prefixes(transcripts: DataFrame) -> DataFrame:
    """An example for each of a transcript's cuts."""
    loss_end = col("end") - len(_CLOSE_TURN)
    return transcripts.select("conv_id", "transcript", inline("cuts")).select(
        "conv_id",
        "n_turns",
        col("is_last").alias("is_whole"),
        left("transcript", "end").alias("text"),
        (loss_end - col("loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn in the template, with its number from 1 and its end in the transcript."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    said = escape(col("text"))
    is_reply = col("role") == ASSISTANT
    marked = concat(
        lit(_OPEN_TURN), escape(col("role")), lit(_OPEN_TEXT), said, lit(_CLOSE_TURN)
    )
    return conversations.select("conv_id", "turn", role, text).select(
        "conv_id",
        marked.alias("marked"),
        is_reply.alias("is_reply"),
        when(is_reply, length(said)).otherwise(0).alias("loss_chars"),
        row_number().over(in_order).alias("n_turns"),
        F.sum(length(marked)).over(so_far).cast("int").alias("end"),
        lead("role").over(in_order).isNull().alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as structs of the original `role` and `text`."""

    def read(turn: Column) -> Column:
        role = substr(substring_index(turn, _OPEN_TEXT, 1), lit(len(_OPEN_TURN) + 1))
        said = substring_index(turn, _OPEN_TEXT, -1)
        return struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return transform(array_remove(split(text, _CLOSE_TURN), ""), read)


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Counts and digests of what the examples of each conversation hold, to audit the formatting.

    `n_turns` and `turns_sha256` (over role, line break, text and line break of each turn) are
    parsed from the example that holds the whole conversation, and null if there is none.
    `loss_chars` and `loss_sha256` cover the original text under the loss masks, in order.
    `formatted_chars` is the length of all the examples.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    masked = substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    reply = struct("n_turns", unescape(masked).alias("text"))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    trained = array_join(sort_array(collect_list("reply"))["text"], "")
    return (
        examples.select(
            "conv_id",
            turns.alias("turns"),
            reply.alias("reply"),
            length("text").alias("chars"),
        )
        .withColumns(
            {"n_turns": array_size("turns"), "digest": sha2(array_join(lines, ""), 256)}
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("bigint").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            length(trained).cast("bigint").alias("loss_chars"),
            sha2(trained, 256).alias("loss_sha256"),
            F.sum("chars").alias("formatted_chars"),
        )
    )
