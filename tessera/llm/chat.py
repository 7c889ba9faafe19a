"""Chat formatting by perspective: every participant of a dialogue is the assistant once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import group_row_number

PART_TURNS = 256
SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>"


def perspectives(turns: DataFrame, system: str = SYSTEM, part_turns: int = PART_TURNS) -> DataFrame:
    """``conv_id, assistant, part, text, masks, n_turns``: each dialogue as seen by each of its speakers.

    ``turns`` has ``conv_id, turn, role, text``. The speaker in ``assistant`` speaks as the assistant,
    all others as users with their names, and ``system`` turns stay what they are. ``masks`` lists
    the spans of ``text`` to learn from, ``start`` to ``stop`` in characters: what the assistant says
    and the mark that ends it. A dialogue of over ``part_turns`` turns continues in further parts, from 0, so
    that no task holds a whole long dialogue; its parts joined are the dialogue.

    Turns are in order of ``turn``, equal ones in order of speaker and text, null first. A null text is
    empty. A null speaker is a user without a name and has no perspective; a dialogue without
    speakers gives no row. Marks of the format inside a text or name are taken out. Any ``<|`` that is then left
    is parted by a space, so that no new mark can arise, and a name stands on one line.
    """
    unmarked = lambda text: F.replace(F.regexp_replace(text, r"<\|im_(start|end)\|>", ""), F.lit("<|"), F.lit("< |"))
    plain = turns.select("conv_id", "turn", "role", unmarked(F.coalesce("text", F.lit(""))).alias("text"))
    numbered = group_row_number(plain, ["conv_id"], ["turn", "role", "text"], out_col="place")
    parts = (numbered.groupBy("conv_id", F.floor((F.col("place") - 1) / part_turns).cast("int").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns")))
    speakers = (turns.filter(F.col("role").isNotNull() & (F.col("role") != system))
                .select(F.col("conv_id").alias("of"), F.col("role").alias("assistant")).distinct())
    seen = parts.join(speakers, parts.conv_id.eqNullSafe(speakers.of))

    def header(role: Column) -> Column:
        name = (F.when(role == F.col("assistant"), "assistant").when(role == system, system)
                .when(role.isNull(), "user").otherwise(F.concat(F.lit("user name="), F.regexp_replace(unmarked(role), r"\s+", " "))))
        return F.concat(F.lit(START), name, F.lit("\n"))

    said = F.transform("turns", lambda t: F.struct(
        header(t.role).alias("head"), F.concat(t.text, F.lit(END)).alias("body"),
        F.coalesce(t.role == F.col("assistant"), F.lit(False)).alias("own")))
    spans = F.aggregate("said", F.expr("struct(0 as at, cast(array() as array<struct<start:int,stop:int>>) as masks)"),
                        lambda done, t: F.struct(
        (done.at + F.length(t.head) + F.length(t.body) + 1).alias("at"),
        F.when(t.own, F.concat(done.masks, F.array(F.struct(
            (done.at + F.length(t.head)).alias("start"),
            (done.at + F.length(t.head) + F.length(t.body)).alias("stop"))))).otherwise(done.masks).alias("masks")),
        lambda done: done.masks)
    return seen.withColumn("said", said).select(
        "conv_id", "assistant", "part",
        F.concat_ws("", F.transform("said", lambda t: F.concat(t.head, t.body, F.lit("\n")))).alias("text"),
        spans.alias("masks"), F.size("turns").alias("n_turns"))


def run_chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
