"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Sets that are equal are joined as one. A set with too many n-grams that no other
set has can't be linked, which settles most documents before anything is compared.
Each remaining set is cut into blocks by the hashes of its n-grams, one more than
two linked sets can differ in, so linked sets share a whole block. Sets that
share one form a family, and only families are compared. Within a family, index
lists from n-gram to sets are split by the n-gram's position, and positions from
which the overlap can't be reached are skipped; a set that is found to be similar
to another takes over its answers, so only sets outside them are still compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clinistar.llm.components import connected_components
from clinistar.llm.hashing import mix, word_hashes
from clinistar.llm.texts import steps
from clinistar.session import materialize

# N-grams of the sets that one comparison task holds, about.
TASK_GRAMS = 1_000_000
# The low bits of a key hold its size group.
GROUP_BITS = 9
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_ngrams(text: str, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``n``-word shingles.

    Words end at ASCII white space, and A-Z count as a-z. A shorter text is one
    shingle; one without words has none.
    """
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = word_hashes(data, edges[::2], edges[1::2])
    grams = np.zeros(max(1, len(words) - n + 1), np.uint64)
    for i in range(min(n, len(words))):
        grams = mix(grams + words[i:i + len(grams)])
    return np.unique(grams)


@lru_cache(maxsize=8)
def _size_groups(percent: int) -> np.ndarray:
    """Where groups of set sizes begin: linked sets lie in one group or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@lru_cache(maxsize=1 << 12)
def _blocks(group: int, percent: int) -> tuple[int, int]:
    """How many blocks sets of a size group are cut into, and how many may lie empty.

    Linked sets differ in fewer n-grams than there are blocks beyond the empty ones,
    so they share one with n-grams in it. 0 blocks: each n-gram is one.
    """
    starts = _size_groups(percent)
    least, most = int(starts[group - 1]), int(starts[group]) - 1
    needed = 2 * most * (100 - percent) // (100 + percent) + 1
    empty = 0
    while needed > 1:
        blocks = needed + empty
        if 2 * blocks > least:
            return 0, 0
        expected = blocks * math.exp(-least / blocks)
        if empty >= expected + 3 * math.sqrt(expected):
            return blocks, empty
        empty += 1
    return 1, 0


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two different sets have one in common if they are linked."""
    own = int(np.searchsorted(_size_groups(percent), len(grams), "right"))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams, dtype=np.uint64)])
    found = [np.zeros(0, np.uint64)]
    for group in (own, own + 1):
        blocks, may_lack = _blocks(group, percent)
        if not blocks:
            keys = mix(grams)
        elif blocks > 1:  # else only equal sets are linked
            step = np.uint64((1 << 64) // blocks + 1)
            edges = np.searchsorted(grams, np.arange(1, blocks, dtype=np.uint64) * step)
            edges = np.concatenate([[0], edges, [len(grams)]])
            keys = mix(sums[edges[1:]] - sums[edges[:-1]] ^ mix((group << 32) + np.arange(blocks, dtype=np.uint64)))
            held = edges[1:] > edges[:-1]
            # Two sets that lack more blocks than allowed for may share no other than those.
            keys = keys if blocks - held.sum() > may_lack else keys[held]
        else:
            continue
        found.append(keys << np.uint64(GROUP_BITS) | np.uint64(group % (1 << GROUP_BITS)))
    return np.concatenate(found)


def _set_key(grams: np.ndarray) -> int:
    return int(grams.sum(dtype=np.uint64).view(np.int64))


def _sign(docs: DataFrame, n: int) -> DataFrame:
    """Each document's set: its size and two hashes of the whole. A set without n-grams is its document's own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                ids = part.column("doc_id").to_pylist()
                sets = [word_ngrams(t or "", n) for t in part.column("text").to_pylist()]
                a = [_set_key(s) if len(s) else d or 0 for s, d in zip(sets, ids)]
                b = [_set_key(mix(s)) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids, map(len, sets), a, b)],
                                                 names=["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long")


def sampled_grams(texts: list[str], n: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' different n-grams with hashes under ``below``, and the set that has each; 0 if several have."""
    sets = {_set_key(s): s[:np.searchsorted(s, np.uint64(below))] for s in (word_ngrams(t, n) for t in texts) if len(s)}
    if not sets:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.repeat(np.array([*sets], np.int64), [len(s) for s in sets.values()])
    grams, first, count = np.unique(np.concatenate([*sets.values()]), return_index=True, return_counts=True)
    return grams, np.where(count > 1, 0, owner[first])


def _linkable(docs: DataFrame, copies: DataFrame, n: int, percent: int) -> DataFrame:
    """The sets of ``copies`` that share enough n-grams with others to be linked with one.

    A linked set has at most ``100 - percent`` of a hundred n-grams alone. A fixed
    part of all hashes, 2.5 times as large as that share, is enough to find most sets
    that have more, and whatever lies outside it can only add to their number.
    """
    below = min((1 << 64) - 1, (1 << 64) * 5 * (100 - percent) // 200)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                grams, owner = sampled_grams([t or "" for t in part.column("text").to_pylist()], n, below)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(owner)], names=["gram", "set_a"])

    # Each batch gives an n-gram once, so there is nothing left to combine before the shuffle.
    own = (docs.select("text").mapInArrow(run, "gram long, set_a long").repartition("gram")
           .groupBy("gram").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("most"))
           .where("set_a = most and set_a != 0").groupBy("set_a").agg(F.count("*").alias("own")))
    return (copies.where("n_shingles > 0").join(own, "set_a", "left")
            .where(100 * F.coalesce("own", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
            .select(F.col("first").alias("doc_id"), "n_shingles"))


def _block_rows(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, key`` of every document's blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                for doc_id, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text"))):
                    keys = block_keys(word_ngrams(text or "", n), percent).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), doc_id or 0)), pa.array(keys)],
                                                     names=["doc_id", "key"])

    return docs.mapInArrow(run, "doc_id long, key long")


def linked_sets(sets: list[np.ndarray], percent: int, side: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever sets are connected by similarities of ``percent`` or more.

    With ``side``, only sets of different sides are compared.
    """
    sizes = [len(s) for s in sets]
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rare_first = np.empty(len(count), np.int64)
    rare_first[np.argsort(count, kind="stable")] = np.arange(len(count))
    ends = np.cumsum(sizes)
    ranked = [np.sort(rare_first[gram[end - size:end]]) for size, end in zip(sizes, ends)]
    held = np.zeros(len(count), bool)  # the n-grams of the set that is compared
    single = int((count == 1).sum())  # n-grams of lower rank are in one set only
    index: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    group = list(range(len(sets)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    for x in sorted(range(len(sets)), key=sizes.__getitem__):
        size = sizes[x]
        held[ranked[x]] = True
        prefix = ranked[x][:size - -(-size * percent // 100) + 1].tolist()
        # The overlap needed with a set of the same size bounds the position there.
        last = size - -(-2 * size * percent // (100 + percent))
        compared = set()
        for gram_rank in prefix:
            if gram_rank < single:
                continue
            for position, at in index[gram_rank].items():
                if position > last:
                    continue
                for y in at:
                    if y in compared or 100 * sizes[y] < percent * size or side and side[x] == side[y]:
                        continue
                    compared.add(y)
                    if root(y) == root(x):
                        continue  # already among the answers taken over
                    both = int(np.count_nonzero(held[ranked[y]]))
                    if 100 * both >= percent * (size + sizes[y] - both):
                        links.append((x, y))
                        group[root(x)] = root(y)
        held[ranked[x]] = False
        for position, gram_rank in enumerate(prefix):
            if gram_rank >= single:
                index[gram_rank][position].append(x)
    return links


def _compare(docs: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each family. Large ones are dealt out in parts, and every two parts meet."""
    parts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TASK_GRAMS).cast("int").alias("parts"))
    dealt = (families.join(parts, "family")
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .groupBy("doc_id").agg(F.collect_list(F.struct(
                 "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                 "part")).alias("tasks")))
    texts = docs.select("doc_id", "text").join(dealt, "doc_id").select("doc_id", "text", F.explode("tasks").alias("t"))

    def run(table: pa.Table) -> pa.Table:
        ids, side = table["doc_id"].to_pylist(), table["part"].to_pylist()
        sets = [word_ngrams(t or "", n) for t in table["text"].to_pylist()]
        links = linked_sets(sets, percent, side if len(set(side)) > 1 else None)
        return pa.table({c: pa.array([ids[x[i]] for x in links], pa.int64()) for i, c in enumerate("ab")})

    # Of two parts that meet, each is compared with itself elsewhere.
    return texts.select("doc_id", "text", "t.*").groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents whose sets of ``n``-word shingles have a Jaccard similarity of
    ``percent`` or more are linked; ``component_id`` is the smallest ``doc_id``
    that links lead to. Documents without words (null texts too) are linked with
    nothing. Rows sharing a ``doc_id`` count as copies or separate texts alike.
    """
    signed = materialize(_sign(docs, n))
    copies = materialize(signed.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies")))
    linkable = materialize(_linkable(docs, copies, n, percent))
    texts = materialize(docs.select("doc_id", "text").join(linkable, "doc_id", "left_semi"))
    same_block = Window.partitionBy("key").orderBy("doc_id")
    shared = (_block_rows(texts, n, percent)
              .select("doc_id", "key", F.first("doc_id").over(same_block).alias("leader"))
              .where("leader != doc_id"))
    # Families form within a size group: a document stands in each of its two groups by itself.
    node = lambda c: (F.shiftleft(c, GROUP_BITS) + F.pmod("key", F.lit(1 << GROUP_BITS)))
    families = (connected_components(shared.select(node("doc_id").alias("a"), node("leader").alias("b")))
                .select(F.shiftright("id", GROUP_BITS).alias("doc_id"), F.col("component").alias("family")))
    families = materialize(linkable.join(families, "doc_id"))
    links = _compare(texts, families, n, percent)
    components = connected_components(links).toDF("first", "component")
    named = copies.join(components, "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    return signed.join(named, ["set_a", "set_b"]).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that have the smallest ``doc_id`` of their component."""
    first = similar_documents(docs, n, percent).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*(f"`{c}`" for c in docs.columns))
