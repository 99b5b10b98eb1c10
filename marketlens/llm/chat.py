"""Chat training records from every participant's point of view.

A dialogue between several speakers is rendered once for each of them: that
speaker becomes the assistant, all others are users with their names, and
only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import let, ranked, staged

PART = 64
END = "<|im_end|>\n"


def _rendered(turns: Column, me: Column, narrators: tuple[str, ...]) -> Column:
    """The text, mask and messages of ``turns`` with ``me`` as the assistant."""

    def message(turn: Column) -> Column:
        speaker = F.coalesce(turn["speaker"], F.lit("unknown"))
        role = (F.when(turn["speaker"].eqNullSafe(me), "assistant")
                .when(speaker.isin(*narrators), "system").otherwise("user"))
        head = F.concat(F.lit("<|im_start|>"), role,
                        F.when(role == "user", F.concat(F.lit(" name="), speaker)).otherwise(""), F.lit("\n"))
        return F.struct(role.alias("role"), speaker.alias("name"), F.coalesce(turn["text"], F.lit("")).alias("content"),
                        (role == "assistant").alias("trained"), head.alias("head"))

    def ends_of(pieces: Column) -> Column:
        return let(F.transform(pieces, F.length), lambda sizes: F.transform(sizes, lambda _, k: F.aggregate(
            F.slice(sizes, F.lit(1), k + 1), F.lit(0), lambda total, size: total + size)))

    def masked(messages: Column, pieces: Column, ends: Column) -> Column:
        spans = F.transform(messages, lambda m, k: F.when(m["trained"], F.struct(
            (F.get(ends, k) - F.length(m["content"]) - len(END)).alias("start"), (F.get(ends, k) - 1).alias("end"))))
        return F.struct(
            F.transform(messages, lambda m: m.dropFields("head")).alias("messages"),
            F.array_join(pieces, "").alias("text"),
            F.filter(spans, lambda s: s.isNotNull()).alias("trained_spans"))

    def joined(messages: Column) -> Column:
        return let(F.transform(messages, lambda m: F.concat(m["head"], m["content"], F.lit(END))),
                   lambda pieces: let(ends_of(pieces), lambda ends: masked(messages, pieces, ends)))

    return let(F.transform(turns, message), joined)


def perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", speaker: str = "role",
                 text: str = "text", narrators: tuple[str, ...] = ("system",), part_turns: int = PART) -> DataFrame:
    """One record per conversation, participant and part.

    Columns: the conversation's id, ``part``, ``perspective`` (the
    participant), ``messages`` (role, name, content, trained), ``text`` (all
    messages with their markers) and ``trained_spans`` (start and end of what
    the participant says, end marker included, in characters of ``text``).

    Turns are ordered by ``order``, then speaker and text; exact repeats of a
    turn count once.  ``narrators`` such as system prompts are context for
    everyone and have no record of their own; a turn without a speaker is
    said by the user "unknown", one without text is empty.  Turns whose order
    is NULL come first.

    A part covers ``part_turns`` consecutive values of ``order``, so a
    conversation of any length is rendered by many tasks.  Should more
    messages than that share one part, it is divided into pieces of as many,
    in the order of the turns, which many tasks find together.  Every participant of the conversation has a
    record for every piece, also where they are silent, and each piece begins
    with what the narrators said in the earlier ones.
    """
    narrates = F.coalesce(F.col("speaker").isin(*narrators), F.lit(False))
    turn = F.struct("order", "speaker", "text")
    rows = (turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("order"),
                         F.col(speaker).cast("string").alias("speaker"), F.col(text).alias("text"))
            .withColumn("part", F.coalesce(F.floor(F.col("order") / part_turns), F.lit(0)).cast("long"))
            # A join key that is never NULL and tells a NULL id from an empty one.
            .withColumn("of", F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit(""))))
    said = rows.distinct()
    crowded = staged(turns.sparkSession, rows.groupBy("of", "part").agg(F.count("*").alias("n"))
                     .filter(F.col("n") > part_turns).select("of", "part"), "crowded-parts")
    pieces = said.withColumn("piece", F.lit(0).cast("long"))
    if not crowded.isEmpty():
        divided = ranked(turns.sparkSession, said.join(crowded, ["of", "part"]), ["of", "part"],
                         ["order", "speaker", "text"]).withColumn("piece", F.floor(F.col("rank") / part_turns))
        pieces = pieces.join(crowded, ["of", "part"], "left_anti").unionByName(divided.drop("rank"))
    dialogue = (pieces.groupBy("of", "part", "piece", "conversation").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    # What the pieces of a divided conversation need to know of each other.
    shared = (said.groupBy("of").agg(
        F.collect_set(F.when(~narrates, F.col("speaker"))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(narrates, turn))).alias("narrated"),
        F.collect_set("part").alias("parts"), F.count("*").alias("n"))
        .filter((F.size("parts") > 1) | (F.col("n") > part_turns))
        .select("of", F.explode("parts").alias("part"), "speakers", "narrated"))
    own = F.array_distinct(F.filter(F.transform("turns", lambda t: t["speaker"]),
                                    lambda s: s.isNotNull() & ~s.isin(*narrators)))
    earlier = F.filter("narrated", lambda t: t < F.get("turns", F.lit(0)))
    seen = (dialogue.join(shared, ["of", "part"], "left")
            .withColumn("turns", F.when(F.col("narrated").isNull(), F.col("turns"))
                        .otherwise(F.concat(earlier, "turns")))
            .withColumn("me", F.explode(F.coalesce("speakers", own))))
    return (seen.withColumn("record", _rendered(F.col("turns"), F.col("me"), narrators))
            .select(F.col("conversation").alias(conversation), "part", "piece", F.col("me").alias("perspective"),
                    "record.*"))
