"""Chat transcripts rendered from every participant's point of view."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Turn numbers that one section spans: longer dialogues give several rows.
SECTION_TURNS = 1_000
# Speakers who set the scene and are nobody's point of view.
NARRATORS = ("system",)
RENDERED = "conv_id long, participant string, section long, text string, spans array<struct<start:int,end:int>>"


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """One side of a dialogue: its text, and the spans (in characters) to learn from.

    ``speaker`` is the assistant, everyone else a user with a name. A span covers
    what the speaker said and the mark that ends the turn.
    """
    parts, spans, at = [], [], 0
    for role, said in turns:
        name = "assistant" if role == speaker else role if role in NARRATORS else f"user name={role}"
        head, body = f"<|im_start|>{name}\n", f"{said}<|im_end|>"
        if role == speaker:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}\n")
        at += len(parts[-1])
    return "".join(parts), spans


def participant_views(conversations: DataFrame) -> DataFrame:
    """Every conversation once for each of its participants, with masks.

    Takes ``conv_id, turn, role, text``; returns :data:`RENDERED`. Turns go by
    number, then role and text; one without a number comes first. Exact repeats of
    a row count once. A null role speaks as ``unknown``, a null text is empty.
    Dialogues are rendered in sections of :data:`SECTION_TURNS` turn numbers. A
    conversation in which only a narrator speaks gives no rows.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    speakers = (turns.where(~F.col("role").isin(*NARRATORS))
                .select(F.col("conv_id").alias("of"), F.col("role").alias("participant")).distinct())
    section = F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(0)).alias("section")
    sections = turns.groupBy("conv_id", section).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    views = sections.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [render([(t["role"], t["text"]) for t in turns], speaker) for turns, speaker in
                        zip(batch.column("turns").to_pylist(), batch.column("participant").to_pylist())]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in rendered],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("participant"), batch.column("section"),
                 pa.array([t for t, _ in rendered], pa.string()), spans],
                names=["conv_id", "participant", "section", "text", "spans"])

    return views.mapInArrow(run, RENDERED)
