"""One training dialogue per participant of a conversation.

For every speaker the conversation is rendered with that speaker as the assistant and
all others as named users.  The mask lists the stretches the model should learn to
write: what that speaker says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def perspectives(turns: DataFrame, part_turns: int = 512) -> DataFrame:
    """`conv_id`, `part`, `participant`, `n_turns`, `text` and `mask` for every speaker.

    Turns (`conv_id`, `turn`, `role`, `text`) come in the order of `turn`; equal turn
    numbers are ordered by speaker and text, and null ones make a part of their own, also
    null.  System turns stay system turns and have no view.  A null speaker counts as
    "unknown", a null text as empty.  `mask` holds [start, end) offsets in code points and includes the mark that
    ends a turn.  A long conversation is returned in parts, each with the turn numbers
    of one range of `part_turns`, so that no row grows without bound.  Its speakers have
    a view of every part.  A conversation with system turns only has no view.
    """
    turn = F.col("turn").cast("long")
    said = turns.select(
        F.col("conv_id"),
        F.floor(turn / part_turns).cast("long").alias("part"),
        F.struct(
            turn.alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("speaker"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    speakers = (
        said.filter(F.col("said.speaker") != SYSTEM)
        .select(F.col("conv_id").alias("of"), F.col("said.speaker").alias("participant"))
        .distinct()
    )
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    speaker = lambda s: (
        F.when(s["speaker"] == F.col("participant"), "assistant")
        .when(s["speaker"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), s["speaker"]))
    )
    turn_text = lambda s: F.struct(
        F.concat(F.lit(OPEN), speaker(s), F.lit("\n")).alias("head"),
        F.concat(s["text"], F.lit(CLOSE)).alias("body"),
        (s["speaker"] == F.col("participant")).alias("learned"),
    )
    views = views.withColumn("rendered", F.transform("said", turn_text))

    def extend(done, s):
        start = done["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        spans = F.when(s["learned"], F.concat(done["mask"], F.array(F.struct(start.alias("start"), end.alias("end")))))
        return F.struct((end + 1).alias("at"), F.coalesce(spans, done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return views.select(
        "conv_id",
        "part",
        "participant",
        F.size("said").cast("long").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda s: F.concat(s["head"], s["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("rendered", nothing, extend)["mask"].alias("mask"),
    )
