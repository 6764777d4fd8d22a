"""Dialogues rendered once for each participant, with that speaker as the assistant.

In a speaker's rendering their own turns are the assistant's and carry the
training mask; all other participants are named users. System turns set the
scene in every rendering and are never trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
#: Turn numbers that one row covers; longer dialogues continue in further parts.
PART_TURNS = 512


def _plain(text: str) -> Column:
    """The text with the template's own marks broken up, so that no message can end or open a turn."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _name(speaker: str) -> Column:
    """A speaker's name on one line, likewise without marks of the template; null is "unknown"."""
    return F.regexp_replace(F.when(F.col(speaker).isNull(), "unknown").otherwise(_plain(speaker)), r"[\r\n\u0085\u2028\u2029]+", " ")


def render_perspectives(turns: DataFrame, speaker: str = "speaker", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part: ``conv_id``, ``perspective``, ``part``, ``messages``, ``text``, ``mask``.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column.
    ``messages`` lists role, name and content; ``text`` is their rendering, and
    ``mask`` the start and end (in characters) of each stretch to train on: the
    assistant's content and its closing mark.

    A dialogue is split into parts by turn number, so that no row, and no task,
    has to hold one that never ends; the parts in order are the whole dialogue.
    A speaker without turns in a part has that part too. Repeated rows count
    once; different rows of one turn follow each other in the order of speaker
    and text. A null speaker is the participant "unknown", a null text is
    empty, and rows without dialogue or turn number are left out. A dialogue
    of system turns alone has no perspective.
    """
    said = (
        turns.where("conv_id is not null and turn is not null")
        .select("conv_id", "turn", _name(speaker).alias("speaker"), _plain("text").alias("content"))
        .withColumn("part", F.floor(F.col("turn") / part_turns))
    )
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "content"))).alias("said"))
    people = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()

    def message(turn: Column) -> Column:
        own, system = turn["speaker"] == F.col("perspective"), turn["speaker"] == SYSTEM
        role = F.when(system, SYSTEM).when(own, "assistant").otherwise("user")
        name = F.when(~system & ~own, turn["speaker"])
        return F.struct(role.alias("role"), name.alias("name"), turn["content"].alias("content"))

    def head(m: Column) -> Column:
        return F.concat(F.lit(OPEN), m["role"], F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    ends = F.aggregate(
        "messages", F.array(F.lit(0)).cast("array<int>"),
        lambda at, m: F.concat(at, F.array(F.element_at(at, -1) + F.length(head(m)) + F.length(m["content"]) + F.lit(len(CLOSE) + 1))),
    )
    stretches = F.zip_with(
        "messages", F.slice("starts", 1, F.size("messages")),
        lambda m, at: F.struct((m["role"] == "assistant").alias("own"), (at + F.length(head(m))).alias("start"), (at + F.length(head(m)) + F.length(m["content"]) + F.lit(len(CLOSE))).alias("end")),
    )
    return (
        parts.join(people, "conv_id")
        .withColumn("messages", F.transform("said", message))
        .withColumn("starts", ends)
        .select(
            "conv_id", "perspective", "part", "messages",
            F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit(CLOSE + "\n"))), "").alias("text"),
            F.transform(F.filter(stretches, lambda s: s["own"]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("mask"),
        )
    )
