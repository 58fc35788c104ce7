"""Chat training examples from every participant's point of view.

A dialogue is rendered once for each participant: that speaker's turns are the assistant's, all others
are named users, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.operators.sequencing import sequence_within_group


def _render(said: Column, speaker: Column, system: str) -> Column:
    """Array of (text, start, end) from turns (who, said): chat markup and the part of it to train on."""
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))

    def turn(t: Column) -> Column:
        own = t["who"] == speaker
        name = F.concat(F.lit("user name="), F.translate(plain(t["who"]), "\r\n", "  "))
        role = F.when(own, "assistant").when(t["who"] == system, "system").otherwise(name)
        text = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), plain(t["said"]), F.lit("<|im_end|>\n"))
        start = F.when(own, len("<|im_start|>assistant\n"))
        return F.struct(text.alias("text"), start.alias("start"), (F.length(text) - 1).alias("end"))

    return F.transform(said, turn)


def _trained(rendered: Column) -> Column:
    """Spans to train on, as code points of all texts joined: from ``start`` to before ``end``."""
    span = lambda sum_, t: F.struct((sum_["at"] + t["start"]).alias("start"), (sum_["at"] + t["end"]).alias("end"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    add = lambda sum_, t: F.struct(
        (sum_["at"] + F.length(t["text"])).alias("at"),
        F.when(t["start"].isNull(), sum_["spans"]).otherwise(F.concat(sum_["spans"], F.array(span(sum_, t)))).alias("spans"),
    )
    return F.aggregate(rendered, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda sum_: sum_["spans"])


def rotate_perspectives(turns: DataFrame, system: str = "system", turns_per_row: int = 256) -> DataFrame:
    """Render the dialogues of (conv_id, turn, role, text) once per conversation and speaker.

    Returns (conv_id, speaker, part, n_turns, text, trained): ``text`` is the dialogue in chat markup and
    ``trained`` lists the spans of it that are trained on, each from code point ``start`` to before ``end``.
    Turns stand in order of ``turn`` (NULL last), equal ones by role and then by a hash of the text. A
    dialogue is one row, ``part`` 0; one of more than ``turns_per_row`` turns goes on in parts 1, 2, ...,
    so no row grows with the length of a conversation.

    Turns of the role ``system`` stay system turns and have no perspective of their own. A NULL text counts
    as empty and a NULL role as the speaker ``unknown``; a conversation with nothing but system turns has no
    rows. Rows without conv_id are left out, repeated rows repeat. Markup inside a text is broken up by a
    space, so a text can't end its own turn, and a line break in a name becomes a space. Other columns are
    ignored.
    """
    who, said = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", who.alias("who"), said.alias("said"))
    speakers = turns.where(F.col("who") != system).select("conv_id", F.col("who").alias("speaker")).distinct()
    placed = sequence_within_group(turns, "conv_id", ["turn", "who", F.xxhash64("said")], "place", keep=["conv_id", "who", "said"])
    part = F.floor((F.col("place") - 1) / turns_per_row).alias("part")
    dialogues = placed.groupBy("conv_id", part).agg(F.array_sort(F.collect_list(F.struct("place", "who", "said"))).alias("said"))
    rendered = dialogues.join(speakers, "conv_id").withColumn("rendered", _render(F.col("said"), F.col("speaker"), system))
    return rendered.select(
        "conv_id", "speaker", "part", F.size("said").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda t: t["text"]), "").alias("text"), _trained(F.col("rendered")).alias("trained"),
    )
