"""Removing passages that repeat across a corpus, exact to the byte.

A window is any :data:`WINDOW` consecutive bytes of a text; one that also starts
earlier in the corpus is removed. Windows are dealt out by an anchor, the least
hash of the short strings within them, so equal windows meet. Neighbouring
windows with one anchor form a stretch; stretches equal as a whole are settled by
hashes. Those that share an anchor but differ are settled window by window in a
suffix sort: prefix hashes and binary search give the common extension of any two
suffixes, a merge sort orders them, and equal neighbours are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.llm.hashing import PrefixHashes, mix
from clinistar.llm.texts import steps, with_text_replaced
from clinistar.session import materialize

WINDOW, ANCHOR = 100, 32
# Bytes of text hashed at once, and of stretches held at once.
HASH_BYTES, SORT_BYTES = 1 << 19, 1 << 20
# Windows sorted at once, about; each takes some hundred bytes meanwhile.
SORT_WINDOWS = 1 << 17
# Stretches with one anchor beyond which their windows are dealt out singly.
MANY = 20_000

STRETCHES = "doc_id long, place long, anchor long, whole long, repeated boolean"


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and where each text ends."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _earlier(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether a row with equal keys has a smaller document or start."""
    order = np.lexsort([start, doc, *keys])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    found = np.zeros(len(order), bool)
    found[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return found


def stretches(docs: np.ndarray, texts: list[bytes]) -> list[np.ndarray]:
    """The texts' windows in stretches with one anchor: the columns of :data:`STRETCHES`.

    ``place`` packs the stretch's start, its number of windows and where in it the
    anchor lies. ``repeated`` tells that an equal stretch stands earlier in these
    same texts; it needs no partner, so any number does as its anchor.
    """
    data, ends = _joined(texts)
    if len(data) < WINDOW:
        return [np.zeros(0, np.int64)] * 5
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    grams = mix(hashes.of(at, at + ANCHOR))
    # The high bits of the hash, then the place: the minimum is the leftmost least.
    place_bits = np.uint64(len(data).bit_length())
    least = grams >> place_bits << place_bits | at.astype(np.uint64)
    span, width = WINDOW - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = np.flatnonzero(text[:len(anchor)] == text[WINDOW - 1:])  # windows within one text
    anchor, text = anchor[inside], text[inside]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    windows = np.diff(first, append=len(inside))
    begin, anchor, text = inside[first], anchor[first], text[first]
    whole = mix(hashes.of(begin, begin + windows + WINDOW - 1) + (anchor - begin).astype(np.uint64))
    doc, start, anchor_hash = docs[text], begin - (ends[text] - np.diff(ends, prepend=0)[text]), grams[anchor]
    repeated = _earlier([anchor_hash, whole], doc, start)
    anchor_hash = np.where(repeated, mix(anchor_hash + start.astype(np.uint64) + mix(doc.astype(np.uint64))), anchor_hash)
    place = start << 16 | windows << 8 | (anchor - begin)
    return [doc, place, anchor_hash.view(np.int64), whole.view(np.int64), repeated]


def _stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [*[pa.int64()] * 4, pa.bool_()]
        names = [c.split()[0] for c in STRETCHES.split(", ")]
        for batch in batches:
            for part in steps(batch, most=HASH_BYTES):
                found = stretches(part.column("doc_id").to_numpy(), [t.encode() for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(t) for c, t in zip(found, types)], names=names)

    return docs.where((F.octet_length("text") >= WINDOW) & F.col("doc_id").isNotNull()).mapInArrow(run, STRETCHES)


class Suffixes:
    """Suffixes of a byte array, compared by their first :data:`WINDOW` bytes."""

    def __init__(self, data: np.ndarray):
        self.data, self.hashes = data, PrefixHashes(data)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``x`` and ``y`` have in common, by binary search."""
        length = np.zeros(len(x), np.int64)
        for step in (64, 32, 16, 8, 4, 2, 1):
            more = length + step
            fits = np.flatnonzero(more <= WINDOW)
            a, b, m = x[fits], y[fits], more[fits]
            same = fits[self.hashes.of(a, a + m) == self.hashes.of(b, b + m)]
            length[same] = more[same]
        return length

    def less(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        common = self.common(x, y)
        within = np.minimum(common, WINDOW - 1)
        return np.where(common == WINDOW, or_equal, self.data[x + within] < self.data[y + within])

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of the suffixes within their groups (which lie together), by merge sort.

        All merges of a width are made at once: each suffix moves by the number of
        suffixes before it in the other half. Equal suffixes keep their order.
        """
        order = np.arange(len(suffixes))
        begin = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        sizes = np.diff(begin, append=len(groups))
        own_begin, own_size = np.repeat(begin, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            at = np.flatnonzero(own_size > width)  # groups still in several parts
            local, size = at - own_begin[at], own_size[at]
            half = local // width
            low = np.minimum((half ^ 1) * width, size)
            high = np.minimum(low + width, size)
            other, right = low.copy(), half % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                theirs = suffixes[order[own_begin[at[open_]] + middle]]
                before = self.less(theirs, suffixes[order[at[open_]]], right[open_])
                low[open_[before]] = middle[before] + 1
                high[open_[~before]] = middle[~before]
            moved = own_begin[at] + half // 2 * 2 * width + local % width + low - other
            order[moved] = order[at]
            width *= 2
        return order


def repeated_windows(texts: list[bytes], doc: np.ndarray, start: np.ndarray, windows: np.ndarray, at: np.ndarray,
                     anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of the given stretches also start earlier: stretch and place in it."""
    data, ends = _joined(texts)
    suffixes, text_start = Suffixes(data), ends - np.diff(ends, prepend=0)
    # Equal windows start equally far before their anchors, so each range of distances is settled by itself.
    size = int(at.max(initial=0)) + 2
    counts = np.cumsum(np.bincount(at - windows + 1, minlength=size) - np.bincount(at + 1, minlength=size))[:-1]
    part = (np.cumsum(counts) - 1) // SORT_WINDOWS
    found = []
    for near in np.split(np.arange(size - 1), np.flatnonzero(np.diff(part)) + 1):
        first = np.maximum(at - near[-1], 0)
        many = np.maximum(np.minimum(at - near[0] + 1, windows) - first, 0)
        stretch = np.repeat(np.arange(len(texts)), many)
        place = np.arange(len(stretch)) - np.repeat(np.cumsum(many) - many - first, many)
        if len(stretch):
            again = _repeated(suffixes, text_start[stretch] + place, doc[stretch], start[stretch] + place,
                              at[stretch] - place, anchor[stretch])
            found.append((stretch[again], place[again]))
    stretch, place = (np.concatenate(x) for x in zip(*found))
    return stretch, place


def _repeated(suffixes: Suffixes, suffix: np.ndarray, doc: np.ndarray, begin: np.ndarray, distance: np.ndarray,
              anchor: np.ndarray) -> np.ndarray:
    """The windows that equal an earlier one with the same anchor and distance to it."""
    by_group = np.lexsort([begin, doc, distance, anchor])
    suffix, doc, begin, distance, anchor = (x[by_group] for x in (suffix, doc, begin, distance, anchor))
    group = np.cumsum((np.diff(anchor, prepend=anchor[0]) != 0) | (np.diff(distance, prepend=distance[0]) != 0))
    order = suffixes.sort(suffix, group)
    suffix, near = suffix[order], np.flatnonzero(group[1:] == group[:-1])
    near = near[suffixes.common(suffix[near], suffix[near + 1]) == WINDOW]
    views = np.lib.stride_tricks.sliding_window_view(suffixes.data, WINDOW)
    equal = np.zeros(len(suffix), bool)  # to the one before
    for part in np.array_split(near, len(near) // 50_000 + 1):
        equal[part + 1] = (views[suffix[part]] == views[suffix[part + 1]]).all(axis=1)
    first = order[np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))]
    return by_group[order[(doc[order] != doc[first]) | (begin[order] != begin[first])]]


def _cut(docs: DataFrame, unsettled: DataFrame) -> DataFrame:
    """The bytes of unsettled stretches; those with a very common anchor window by window."""
    wanted = unsettled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "at", "anchor", "many")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, most=HASH_BYTES):
                rows = []
                for doc, text, cuts in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "cuts"))):
                    text = text.encode() if cuts else b""
                    for c in cuts or []:
                        if not c["many"]:
                            rows.append((doc, c["start"], c["windows"], c["at"], c["anchor"],
                                         text[c["start"]:c["start"] + c["windows"] + WINDOW - 1]))
                            continue
                        for i in range(c["start"], c["start"] + c["windows"]):
                            own = text[i:i + WINDOW]
                            key = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little", signed=True)
                            rows.append((doc, i, 1, 0, key, own))
                types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "start", "windows", "at", "anchor", "bytes"])

    # An outer join, as the one that cuts the texts: both read the texts as dealt out once.
    return docs.join(wanted, "doc_id", "left").mapInArrow(
        run, "doc_id long, start int, windows int, at int, anchor long, bytes binary")


def _settle(cut: DataFrame) -> DataFrame:
    """``doc_id, start, windows`` of repeated windows among stretches, anchor by anchor."""
    def settled(table: pa.Table) -> pa.RecordBatch:
        doc, start, windows, at, anchor = (table[c].to_numpy().astype(np.int64)
                                           for c in ("doc_id", "start", "windows", "at", "anchor"))
        stretch, place = repeated_windows(table["bytes"].to_pylist(), doc, start, windows, at, anchor)
        order = np.lexsort([place, stretch])
        stretch, place = stretch[order], place[order]
        first = np.flatnonzero((np.diff(stretch, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[stretch[first]]), pa.array((start[stretch] + place)[first].astype(np.int32)),
             pa.array(np.diff(first, append=len(place)).astype(np.int32))], names=["doc_id", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= SORT_BYTES:  # settle all anchors but the last, which may go on
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield settled(table.slice(0, whole))
                    held = table.slice(whole).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield settled(pa.Table.from_batches(held))

    # Equal single windows of one document's neighbours meet here once for each key.
    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start int, windows int")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of documents with windows that also start earlier.

    ``spans`` holds ``start`` (a byte) and ``windows``, how many neighbouring
    windows from there on are repeated.
    """
    texts = docs.select("doc_id", "text")
    found = _stretches(texts).repartition("anchor")
    rank = F.rank().over(Window.partitionBy("anchor", "repeated", "whole").orderBy("doc_id", "place"))
    by_anchor = Window.partitionBy("anchor", "repeated")
    judged = (found.withColumn("rank", rank)
              .withColumn("least", F.min("whole").over(by_anchor)).withColumn("most", F.max("whole").over(by_anchor))
              .withColumn("many", F.count("*").over(by_anchor) > MANY)
              .withColumn("repeated", F.col("repeated") | (F.col("rank") > 1))
              .where("repeated or least != most")
              .select("doc_id", F.shiftright("place", 16).cast("int").alias("start"),
                      (F.shiftright("place", 8) % 256).cast("int").alias("windows"),
                      (F.col("place") % 256).cast("int").alias("at"), "anchor", "repeated", "many"))
    judged = materialize(judged)
    sure = judged.where("repeated").select("doc_id", "start", "windows")
    settled = _settle(_cut(texts, judged.where("not repeated")))
    return sure.union(settled).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def _without(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """A text without its repeated windows, and the number of gaps that leaves."""
    kept, end, gaps = [], 0, 0
    cut_to = -1
    for s in sorted(spans, key=lambda s: s["start"]):
        if s["start"] > cut_to:
            kept.append(text[end:s["start"]])
            gaps += 1
        cut_to = end = max(end, s["start"] + s["windows"] + WINDOW - 1)
    return b"".join([*kept, text[end:]]), gaps


def repeat_report(docs: DataFrame) -> DataFrame:
    """What removing repeated windows does to every document.

    A byte is removed if a window that also starts earlier (in a document of
    smaller ``doc_id``, or before in the same one) covers it; windows are judged on
    the input. Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, one row
    per input row. Null texts count as empty, shorter ones than a window lose
    nothing. Rows sharing a ``doc_id`` are taken as one document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                rows = []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    text = (text or "").encode()
                    kept, gaps = _without(text, spans or [])
                    rows.append((len(text), len(text) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select("doc_id", "text")
    return docs.join(repeated_passages(docs), "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts without repeated windows.

    As :func:`repeat_report` describes; a character cut in the middle goes too.
    """
    @F.udf("string", useArrow=True)
    def without(text: str | None, spans: list | None) -> str | None:
        return _without(text.encode(), spans)[0].decode("utf-8", "ignore") if spans else text

    return with_text_replaced(docs, repeated_passages(docs), without("text", "spans"))
