"""A quality classifier: perplexity under a language model of trusted text.

The model is an interpolated word trigram model with modified Kneser-Ney discounts,
counted and joined in Spark tables. Each n-gram has one value, by which it changes the
log-probability of a text it stands in, so a text's score is the sum over its n-grams of
all orders. The model is fitted on all trusted text and grows with it, so texts are scored
by joining their n-grams with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.llm.hashing import PrefixHashes, mix
from clinistar.llm.texts import steps
from clinistar.session import materialize

# To fit on a part of the trusted documents, they are dealt into so many parts by their ids.
FIT_PARTS = 4096
WORDS = ["a", "b", "c"]  # the columns of a trigram; shorter n-grams have the last ones
# Words of average text that each document is scored with, so that short texts don't stand out by chance.
PRIOR = 100
# The share of a language's trusted documents within the limit, and the slack (in bits) beyond them.
QUANTILE, SLACK = 0.995, 0.2
# Scores are counted in steps of this part of a bit to find that limit.
STEPS = 1000
# Stands twice before each text and once after it.
EDGE = mix(np.array([3], np.uint64))
TURN = 21


def _kinds() -> np.ndarray:
    """What a character is, by its first byte: white space, part of a word, part of a
    run of marks, or (kana and ideographs) a word of its own."""
    table = np.full(256, 2, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    for first, last in ("09", "AZ", "az"):
        table[ord(first):ord(last) + 1] = 1
    table[128:] = 1
    table[0xE2] = 2
    table[0xE3:0xEA] = 3
    return table


KINDS = _kinds()


def words(text: str) -> np.ndarray:
    """The hashes of a text's words and marks in order, with its edges; none for a blank text."""
    data = np.frombuffer(text.encode(), np.uint8)
    at = np.flatnonzero(data & 0xC0 != 0x80)
    kinds = KINDS[data[at]]
    new = (np.diff(kinds, prepend=np.uint8(0)) != 0) | (kinds == 3)
    starts, ends = at[new], np.append(at[new][1:], len(data))
    held = kinds[new] != 0
    if not held.any():
        return np.zeros(0, np.uint64)
    return np.concatenate([EDGE, EDGE, mix(PrefixHashes(data).of(starts[held], ends[held])), EDGE])


def _turned(x: np.ndarray) -> np.ndarray:
    return x << np.uint64(TURN) | x >> np.uint64(64 - TURN)


def _gram(*columns: str) -> Column:
    """The number of an n-gram, from the columns of its words; ``ngrams`` has the same."""
    gram = F.col(columns[0])
    for c in columns[1:]:
        gram = F.shiftleft(gram, TURN).bitwiseOR(F.shiftrightunsigned(gram, 64 - TURN)).bitwiseXOR(F.col(c))
    return gram


def ngrams(w: np.ndarray) -> list[np.ndarray]:
    """The n-grams that end at each word after the first two, by order."""
    pairs = _turned(w[:-1]) ^ w[1:]
    return [w[2:], pairs[1:], _turned(pairs[:-1]) ^ w[2:]]


FIRST = _turned(EDGE) ^ EDGE  # the pair before the first word


def count_trigrams(docs: DataFrame) -> DataFrame:
    """``a, b, c, n``: how often each three words follow each other in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                texts = [w for w in (words(t or "") for t in part.column("text").to_pylist()) if len(w)]
                if texts:
                    _, at, n = np.unique(np.concatenate([ngrams(w)[2] for w in texts]), return_index=True, return_counts=True)
                    columns = [np.concatenate([w[i:len(w) - 2 + i] for w in texts])[at].view(np.int64) for i in range(3)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in [*columns, n]], names=[*WORDS, "n"])

    return docs.select("text").mapInArrow(run, "a long, b long, c long, n long").groupBy(*WORDS).agg(F.sum("n").alias("n"))


def kneser_ney(trigrams: DataFrame) -> tuple[DataFrame, float]:
    """The model of counted trigrams: ``gram, value, seen``, and the value of any word.

    The base-2 logarithm of a text's probability is the value of any word for each of
    its words, plus the values of the n-grams of each order that end at them and of the
    pair before the first. ``seen`` is how often the n-gram stands in the counted text.
    Each order discounts its counts by how many n-grams were seen once, twice, three and
    four times, and gives what that frees to the order below, which counts the different
    words seen before.
    """
    levels = [trigrams.select(*WORDS, "n", F.col("n").alias("seen"))]
    for i in (1, 2):
        levels.append(materialize(levels[-1].groupBy(*WORDS[i:]).agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))))
    sums = [F.count("*").alias("size"), F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
            *(F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4))]
    found = [level.agg(*sums).withColumn("level", F.lit(i)) for i, level in enumerate(levels)]
    found = sorted(found[0].union(found[1]).union(found[2]).collect(), key=lambda r: r.level)

    values, below, any_word = [], None, 0.0
    for i in (2, 1, 0):
        level, (n1, n2, n3, n4) = levels[i], (found[i][f"n{k}"] + 1 for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        d1, d2, d3 = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                             0.1, [0.95, 1.9, 2.8]).tolist()  # something is always left for the unseen
        off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        if below is None:
            r = found[i]
            freed = d1 * r.n1 + d2 * r.n2 + d3 * (r.size - r.n1 - r.n2)
            rest = freed / r.total / (r.size + 1) if r.total else 1.0  # one more word stands for all unknown ones
            any_word = float(np.log2(rest))
            level = level.withColumn("own", (F.col("n") - off) / r.total).withColumn("rest", F.lit(rest))
        else:
            before = level.groupBy(*WORDS[i:-1]).agg(
                F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("free"), F.sum("seen").alias("seen"))
            values.append(before.select(_gram(*WORDS[i:-1]).alias("gram"), F.log2("free").alias("value"), "seen"))
            level = (level.join(before.drop("seen"), WORDS[i:-1]).join(below, WORDS[i + 1:])
                     .withColumn("own", (F.col("n") - off) / F.col("total")).withColumn("rest", F.col("free") * F.col("p")))
        if i:  # the order above reads it too
            level = materialize(level.select(*WORDS[i:], "seen", "own", "rest"))
        values.append(level.select(_gram(*WORDS[i:]).alias("gram"), F.log2(1 + F.col("own") / F.col("rest")).alias("value"), "seen"))
        below = level.select(*WORDS[i:], (F.col("own") + F.col("rest")).alias("p"))
    model = values[0]
    for more in values[1:]:
        model = model.union(more)
    return model.groupBy("gram").agg(F.sum("value").alias("value"), F.max("seen").alias("seen")), any_word


def fitting_ids(trusted: DataFrame, most: int) -> DataFrame:
    """The ``doc_id`` of trusted documents whose texts take ``most`` bytes at most, drawn by a hash of the id.

    Takes ``doc_id, bytes``. All are drawn if they fit.
    """
    total = trusted.agg(F.sum("bytes")).first()[0] or 0
    # Of very many documents, only about twice the needed part is looked at.
    width = max(1, (1 << 62) * min(total, 2 * most) // max(total, 1) // FIT_PARTS)
    part = F.floor(F.shiftrightunsigned(F.xxhash64("doc_id"), 2) / width)
    dealt = trusted.select("doc_id", "bytes", part.alias("part")).where(F.col("part") <= FIT_PARTS)
    taken, held = [], 0
    for row in dealt.groupBy("part").agg(F.sum("bytes").alias("bytes")).orderBy("part").collect():
        if held + row.bytes <= most:
            held += row.bytes
            taken.append(row.part)
    return dealt.where(F.col("part").isin(taken)).select("doc_id").distinct()


def _text_ngrams(docs: DataFrame) -> DataFrame:
    """``key, gram, n``: the n-grams of each text, of all orders, and the pair before its first word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                found = []
                for text in part.column("text").to_pylist():
                    w = words(text or "")
                    found.append(np.unique(np.concatenate([FIRST, *(ngrams(w) if len(w) else [])]), return_counts=True))
                keys = np.repeat(part.column("key").to_numpy(), [len(g) for g, _ in found])
                grams, n = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int32))], names=["key", "gram", "n"])

    return docs.select("key", "text").mapInArrow(run, "key long, gram long, n int")


def text_scores(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id, lang, n_grams, total, shared``: each text's sum of the model's values.

    ``shared`` leaves out the n-grams that the counted text has no more often than this
    text alone.
    """
    docs = docs.select("doc_id", "text", "lang", F.xxhash64("doc_id", "lang", "text").alias("key"))
    model = model.select("gram", F.col("value").cast("float"), F.least("seen", F.lit((1 << 31) - 1)).cast("int").alias("seen"))
    value = F.col("n") * F.col("value").cast("double")
    # Rows equal in all columns share a key; each has the first pair once, and as many n-grams of each order.
    copies = F.count_if(F.col("gram") == int(FIRST.view(np.int64)[0]))
    sums = _text_ngrams(docs).join(model, "gram", "left").groupBy("key").agg(
        ((F.sum("n") / copies - 1) / 3).cast("long").alias("n_grams"),
        (F.coalesce(F.sum(value), F.lit(0.0)) / copies).alias("total"),
        (F.coalesce(F.sum(F.when(F.col("seen") > F.col("n"), value)), F.lit(0.0)) / copies).alias("shared"))
    return docs.select("doc_id", "lang", "key").join(sums, "key").drop("key")


def _limits(scored: DataFrame, *by: str) -> DataFrame:
    """The score that nearly all of the rows don't exceed, for each value of the columns ``by``."""
    steps_taken = scored.groupBy(*by, F.ceil(F.col("bits") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*(by or [F.lit(0)]))
    below = F.sum("n").over(group.orderBy("step"))
    return (steps_taken.select(*by, "step", (below >= QUANTILE * F.sum("n").over(group)).alias("enough"))
            .where("enough").groupBy(*by).agg((F.min("step") / STEPS + SLACK).alias("limit")))


def score_documents(docs: DataFrame, trusted_ids: DataFrame, fit_bytes: int | None = None) -> DataFrame:
    """Judge every document by a model of the documents with ``trusted_ids``.

    Takes ``doc_id, text, lang`` and a table with ``doc_id``. Returns ``doc_id, lang,
    n_grams, perplexity, kept``, one row per input row; ``n_grams`` counts the words and
    marks, and the end. A document is kept unless its perplexity exceeds nearly all
    trusted documents' of its language (of any, for a language without). The model is
    fitted on all trusted documents, or on some of ``fit_bytes`` at most where that is
    given; each of those is scored without the n-grams that only it has, as it would else
    look better than any new text. Null
    and blank texts score as average text and are kept, as is everything when there is
    no trusted text.
    """
    trusted = trusted_ids.select("doc_id").distinct()
    fitted = trusted
    if fit_bytes is not None:
        sizes = materialize(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
                            .join(trusted, "doc_id", "left_semi"))
        fitted = materialize(fitting_ids(sizes, fit_bytes))
    model, any_word = kneser_ney(materialize(count_trigrams(docs.join(fitted, "doc_id", "left_semi"))))

    known = (trusted.withColumn("trusted", F.lit(True))
             .join(fitted.withColumn("fitted", F.lit(True)), "doc_id", "left"))
    own = F.when(F.col("fitted"), F.col("shared")).otherwise(F.col("total"))
    bits = F.when(F.col("n_grams") > 0, -own - F.col("n_grams") * any_word).otherwise(0.0)
    scored = materialize(text_scores(docs, model).join(known, "doc_id", "left")
                         .select("doc_id", "lang", "n_grams", "trusted", bits.alias("bits")))

    average = scored.where("trusted").agg(F.sum("bits") / F.sum("n_grams")).first()[0] or 0.0
    scored = scored.withColumn("bits", (F.col("bits") + PRIOR * average) / (F.col("n_grams") + PRIOR))
    good = scored.where("trusted")
    overall = _limits(good).first()["limit"]
    limits = _limits(good, "lang").select(F.col("lang").alias("of"), F.col("limit").alias("own"))
    most = F.coalesce("own", F.lit(float("inf") if overall is None else overall))
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "n_grams", F.pow(F.lit(2.0), "bits").alias("perplexity"), (F.col("bits") <= most).alias("kept"))
