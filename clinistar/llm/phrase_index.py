"""Test passages found in a corpus through a positional inverted index.

The index lists where words stand in the documents. Of each test phrase only its
rarest words are looked up: their lists, each moved back by the word's place in the
phrase, are intersected from the rarest on, and what is left is compared with the
text. Common words are never listed, so the index stays small.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinistar.llm.texts import steps
from clinistar.session import materialize, scratch_dir

# Words of a phrase whose lists are intersected, and tasks over which one word's list is dealt.
RAREST, DEALS = 3, 16
# Bits that stand for the listed words (1 MB whatever their number); a word that shares one is listed too.
BITS = 1 << 23
_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_words(text: str) -> list[bytes]:
    """Runs of digits, letters and other signs beyond ASCII, A-Z in lower case, in UTF-8."""
    return text.encode().translate(_ASCII).split()


def number_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, as ``split_words`` gives them, and how many come before each text.

    The counts end with that of all words. A null text has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join(texts.to_pylist()).translate(_ASCII)
    begins = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy() + 1))
    solid = np.frombuffer(b" " + data + b" ", np.uint8) != 32
    edges = np.flatnonzero(solid[1:] != solid[:-1])  # where each word begins and ends, in turn
    offsets = np.append(0, np.cumsum(edges[1::2] - edges[::2]))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b" "))])
    return words.dictionary_encode(), np.searchsorted(edges[::2], begins)


def phrases(items: DataFrame, size: int) -> DataFrame:
    """``item_id, phrase, words`` for each ``size`` consecutive words of ``text``.

    An item of fewer words is one phrase; one without words, or a null text, has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.select("item_id", words.alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
            .select("item_id", F.sha2(F.concat_ws(" ", "words"), 256).alias("phrase"), "words").distinct())


def _word_set(words: DataFrame) -> np.ndarray:
    """A bit for the checksum of each ``word``, as a byte array of fixed size."""
    bit = F.crc32(F.encode("word", "utf-8")) % BITS
    found = (words.select((bit / 8).cast("int").alias("byte"), F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int")).alias("bit"))
             .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(BITS // 8, np.uint8)
    table[found["byte"]] = found["bits"]
    return table


def _in_set(table: np.ndarray, words: pa.Array) -> np.ndarray:
    bits = np.fromiter(map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)) % BITS
    return (table[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``word, n``: how often each of ``words`` stands in all documents, if at all."""
    table = docs.sparkSession.sparkContext.broadcast(_word_set(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for part in steps(batch):
                words, _ = number_words(part.column("text"))
                kept = _in_set(table.value, words.dictionary)
                n = np.bincount(words.indices.to_numpy(), minlength=len(kept))[kept]
                counts.update(dict(zip(words.dictionary.filter(pa.array(kept)).to_pylist(), n.tolist())))
            yield pa.record_batch({"word": pa.array([w.decode() for w in counts], pa.string()),
                                   "n": pa.array(counts.values(), pa.int64())})

    found = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return words.join(found, "word")


def positions(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The index: ``word, doc_id, at`` for each place (from 0) of ``words`` in the documents.

    A row without a word gives each document's number of words. May list a few words
    more; whoever joins it drops them.
    """
    table = docs.sparkSession.sparkContext.broadcast(_word_set(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                words, before = number_words(part.column("text"))
                listed = np.flatnonzero(_in_set(table.value, words.dictionary)[words.indices.to_numpy()])
                row = np.searchsorted(before, listed, "right") - 1
                found = words.dictionary.take(words.indices.take(pa.array(listed))).cast(pa.string())
                yield pa.record_batch({"word": pa.concat_arrays([found, pa.nulls(len(part), pa.string())]),
                                       "doc_id": part.column("doc_id").take(pa.array(np.append(row, np.arange(len(part))))),
                                       "at": pa.array(np.append(listed - before[row], np.diff(before)).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(run, f"word string, {_id(docs)}, at int")


def _rarest(found: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrase, size, terms``: the rarest words of each phrase with their places in it.

    A phrase with a word that no document has can't occur and is left out.
    """
    words = found.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    terms = F.array_sort(F.collect_list(F.struct("n", "word", "place")))
    return (words.join(counts, "word").groupBy("phrase", "size").agg(terms.alias("terms"))
            .where(F.size("terms") == F.col("size")).withColumn("terms", F.slice("terms", 1, RAREST)))


def candidates(index: DataFrame, rarest: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id, start, size, phrase`` where a phrase's rarest words stand as in the phrase.

    With ``slack``, the second and third may be so many words off their places behind
    the rarest one, which also finds passages with words put in, left out or changed.
    """
    deal = F.pmod(F.hash("doc_id"), F.lit(DEALS))
    terms = rarest.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1)))).withColumn("word", F.get("terms", F.lit(0))["word"])
    kept = ["doc_id", "start", "size", "phrase", "terms"]
    found = (index.withColumn("deal", deal).join(terms, ["word", "deal"])
             .withColumn("start", F.col("at") - F.get("terms", F.lit(0))["place"]).select(kept))
    listed = index.select(F.col("word").alias("word_"), F.col("doc_id").alias("doc_id_"), F.col("at").alias("at_"),
                          F.floor(F.col("at") / (slack + 1)).alias("stretch_"))
    for i in range(1, RAREST):
        term = F.get("terms", F.lit(i))
        due = found.withColumn("word", term["word"]).withColumn("at", F.col("start") + term["place"])
        # What is within the slack lies in the same stretch of text or in one next to it.
        stretch = F.floor(F.col("at") / (slack + 1))
        around = F.array(*(stretch + d for d in ((-1, 0, 1) if slack else (0,))))
        met = due.withColumn("stretch", F.explode(around)).join(
            listed, (F.col("word") == F.col("word_")) & F.col("doc_id").eqNullSafe(F.col("doc_id_"))
            & (F.col("stretch") == F.col("stretch_")) & (F.abs(F.col("at") - F.col("at_")) <= slack), "left_semi")
        found = found.where(F.size("terms") <= i).unionByName(met.select(kept))
    return found.drop("terms").distinct()


def _compared(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, phrases`` of documents in ``found``, after comparing it with their texts."""
    places = found.groupBy(F.col("doc_id").alias("doc_id_")).agg(
        F.collect_list(F.struct("start", "size", F.unhex("phrase").alias("phrase"))).alias("places"))
    same = F.col("doc_id").eqNullSafe(F.col("doc_id_"))
    # Their ids are small enough to reach the texts where they are read; only texts with a place move on.
    joined = docs.select("doc_id", "text").join(places.select("doc_id_"), same, "left_semi").join(places, same).drop("doc_id_")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in steps(batch)):
            rows = []
            for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist()):
                words, hits, met = split_words(text or ""), [], set()
                for place in sorted(places, key=lambda p: p["start"]):
                    start, end = place["start"], place["start"] + place["size"]
                    if 0 <= start and end <= len(words) and sha256(b" ".join(words[start:end])).digest() == place["phrase"]:
                        met.add(place["phrase"].hex())
                        if hits and start <= hits[-1]["end"]:
                            hits[-1]["end"] = max(end, hits[-1]["end"])
                        else:
                            hits.append({"start": start, "end": end})
                rows.append((len(words), hits, sorted(met)))
            n_words, hits, met = zip(*rows)
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                                   "spans": pa.array(hits, spans), "phrases": pa.array(met, pa.list_(pa.string()))})

    return joined.mapInArrow(run, f"{_id(docs)}, n_words long, spans array<struct<start: int, end: int>>, phrases array<string>")


def _id(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _lookup(docs: DataFrame, items: DataFrame, size: int, slack: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The phrases of ``items``, where the documents may have them, and the index."""
    known = materialize(phrases(items, size))
    distinct = known.groupBy("phrase").agg(F.any_value("words").alias("words"))
    counts = materialize(_counts(docs, distinct.select(F.explode("words").alias("word")).distinct()))
    rarest = materialize(_rarest(distinct, counts))
    folder = scratch_dir(docs.sparkSession)
    positions(docs, rarest.select(F.explode("terms.word").alias("word")).distinct()).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    return known, candidates(index.where("word is not null"), rarest, slack), index


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Every document's words that repeat ``size`` consecutive words of an item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are left
    out. An item of fewer words counts as a whole. Returns one row for each row of ``docs``:
    ``doc_id, n_words, n_hit`` (words within such passages), ``spans`` (their word ranges, the
    end not included) and ``item_ids`` (as sorted strings, each once; items without an id mark
    words, but aren't named). A null text has no words. Each row is judged on its own text,
    also where ids repeat or are missing.
    """
    known, found, index = _lookup(docs, items, size, 0)
    found = materialize(found)
    judged = materialize(_compared(docs, found).withColumn("row", F.monotonically_increasing_id()))
    named = (judged.select("row", F.explode("phrases").alias("phrase")).join(known, "phrase")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    ids = found.select(F.col("doc_id").alias("doc_id_")).distinct()
    clean = index.where("word is null").join(ids, F.col("doc_id").eqNullSafe(F.col("doc_id_")), "left_anti").select(
        "doc_id", F.col("at").cast("long").alias("n_words"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return judged.join(named, "row", "left").unionByName(clean, allowMissingColumns=True).select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        *(F.coalesce(c, F.array().cast(judged.schema["spans"].dataType if c == "spans" else "array<string>")).alias(c)
          for c in ("spans", "item_ids")))


def find_near_passages(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 3) -> DataFrame:
    """``doc_id, item_id, start`` wherever an item's passage may stand with small changes.

    Its rarest words (three, or all of a shorter one) stand in the document, the others at most
    ``slack`` words off their places behind the rarest; ``start`` is where the passage would begin.
    """
    known, found, _ = _lookup(docs, items, size, slack)
    return found.join(known, "phrase").select("doc_id", "item_id", "start").distinct()
