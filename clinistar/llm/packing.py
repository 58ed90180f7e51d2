"""Packing tokenised documents into fixed-length training sequences.

The plan is made over the histogram of lengths, not over documents: lengths are
taken from the longest down, and all pieces of a length go to the sequences
they fit most tightly. Pieces then find their slot by their rank within their
length, so the work on documents is one sort and one look-up.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.llm.bpe import vocabulary
from clinistar.llm.texts import steps
from clinistar.session import materialize

# Words a worker remembers the ids of, and the bytes of text it splits into words at once.
KEPT_WORDS, STEP_BYTES = 150_000, 2 << 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of texts by a vocabulary, word by word.

    New words of a step are encoded together and remembered. Beyond
    :data:`KEPT_WORDS`, only those of the latest step stay.
    """

    def __init__(self, vocabulary_path: str):
        self._vocabulary = vocabulary(vocabulary_path)
        self._ids: dict[str | int, bytes] = {}

    def of(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._vocabulary.words(text) for text in texts]
        used = set(chain.from_iterable(split))
        if len(self._ids) > KEPT_WORDS:
            self._ids = {w: self._ids[w] for w in used & self._ids.keys()}
        ids = self._ids
        ids.update((w, np.array([w], "<u4").tobytes()) for w in used if isinstance(w, int))
        new = list(used.difference(ids))
        ids.update(zip(new, self._vocabulary.ids_of(new), strict=True))
        return [b"".join(map(ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_ids(vocabulary_path: str) -> WordIds:
    return WordIds(vocabulary_path)


def token_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns :data:`PIECES`; a null text counts as empty and gives ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, most=STEP_BYTES):
                rows = []
                encoded = word_ids(vocabulary_path).of([t or "" for t in part.column("text").to_pylist()])
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids = memoryview(ids + end)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


class Slots(NamedTuple):
    """Slots for pieces of one length: from ``rank`` on, ``each`` per sequence."""

    length: int
    rank: int
    sequence: int
    offset: int
    each: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best fit, longest first, over the number of pieces of each length.

    Sequences with equal room are kept as runs of consecutive numbers, so the
    work and the plan depend on the number of lengths, not of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, how many
    rooms: list[int] = []
    plan, made = [], 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in runs:
                bisect.insort(rooms, room)
            runs[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first = capacity, made
                many = -(-left // (capacity // length))
                made += many
            each = room // length
            full = min(many, left // each)
            if full:
                plan.append(Slots(length, rank, first, capacity - room, each))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer than one sequence takes
                plan.append(Slots(length, rank, first + full, capacity - room, each))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, many - full)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece (``doc_id, piece, length`` and more) its place in a sequence.

    Adds ``sequence_id`` and ``offset``. Pieces of equal length are ranked by
    ``doc_id`` and ``piece``; equal rows get places of their own. Only a count
    per length and partition reaches the driver.
    """
    order = ["length", "doc_id", "piece"]
    # Partitioning by range reads its input twice, once for the bounds.
    placed = materialize(materialize(pieces).repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()))
    # A partition holds a range of lengths, so this is a row for each length and one more for each partition.
    found = (placed.groupBy("length", F.shiftright("place", 33).alias("part"))
             .agg(F.min("place").alias("first"), F.count("*").alias("n")).orderBy("length", "part").collect())
    counts: dict[int, int] = defaultdict(int)
    before = []
    for r in found:
        before.append(counts[r.length])
        counts[r.length] += r.n
    plan = sorted(plan_sequences(counts, capacity))
    first = np.array([r["first"] for r in found], np.int64)
    by_place = np.argsort(first)
    first, before = first[by_place], np.array(before, np.int64)[by_place]
    slots = np.array(plan, np.int64).reshape(-1, 5).T
    lengths = np.unique(slots[0])
    total = np.cumsum([0, *(counts[n] for n in lengths.tolist())])
    keys = total[np.searchsorted(lengths, slots[0])] + slots[1]  # ranks over all lengths

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, place = (batch.column(c).to_numpy() for c in ("length", "place"))
            run_of = np.searchsorted(first, place, "right") - 1
            rank = before[run_of] + place - first[run_of]
            slot = np.searchsorted(keys, total[np.searchsorted(lengths, length)] + rank, "right") - 1
            nth = rank - slots[1][slot]
            sequence = slots[2][slot] + nth // slots[4][slot]
            offset = slots[3][slot] + nth % slots[4][slot] * length
            kept = batch.drop_columns(["place"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    schema = placed.drop("place").withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")}).schema
    return placed.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenise whole texts and pack them into sequences of ``capacity`` tokens.

    Returns :data:`PIECES` with ``sequence_id`` and ``offset``, one row per
    piece. Only documents longer than a sequence are cut. Null texts count as
    empty; repeated rows are packed once each; an empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path, end_id, capacity), capacity)
