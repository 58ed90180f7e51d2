"""Passages of test items in documents against a plain search, on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from clinistar.llm.phrase_index import find_near_passages, find_passages, number_words

DOCS, ITEMS = "doc_id long, text string, start int, phrase string", "item_id long, text string, words int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(texts, items, size):
    """``n_words, spans, item_ids`` of each text, by trying every place."""
    phrases = {}
    for item, text in items:
        words = _words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            phrases.setdefault(tuple(words[i:i + size]), set()).add(item)
    out = []
    for text in texts:
        words, hit, named = _words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in phrases:
                    hit.update(range(i, i + n))
                    named |= phrases[tuple(words[i:i + n])]
        out.append((len(words), len(hit), sorted(str(i) for i in named if i is not None)))
    return out


def _made_up():
    rng = random.Random(3)
    vocabulary = ["The", "of", "ÉTÉ", "été", "x1", "日本", "sea", "a", "b-b", "It's", "Zoë"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, some(rng.choice([1, 3, 4, 5, 9, 30]))) for i in range(25)]
    items += [(3, some(8)), (None, some(7)), (50, None), (51, " \n--"), (52, items[5][1]), (53, "the The THE the the the")]
    docs = [some(rng.choice([0, 2, 10, 60])) for _ in range(60)] + [items[5][1], items[20][1].upper(), None, "", "the " * 3_000]
    docs += [some(20) + ". " + text + "!\n" + some(20) for _, text in items if text]
    return docs + docs[:5], items


def test_passages_match_a_plain_search(spark):
    texts, items = _made_up()
    docs = [(None if i % 20 == 7 else i % 70, t, 1, "x") for i, t in enumerate(texts)]  # ids repeat or are missing
    got = find_passages(spark.createDataFrame(docs, DOCS).repartition(4),
                        spark.createDataFrame([(*i, 1) for i in items], ITEMS), size=4).collect()
    want = [(d[0], *w) for d, w in zip(docs, _plain(texts, items, 4))]
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got], key=key) == sorted(want, key=key)
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in got)
    assert sum(r.n_hit > 0 for r in got) > 20


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_words_of_many_texts_are_numbered_at_once(kind):
    texts = [None, "", *_made_up()[0], "end", "next", " -- ", "\x7f\x00a\u00a0b", None]
    for some in (pa.array(texts, kind), pa.array(texts, kind).slice(3, 20), pa.array([None, " "], kind), pa.array([], kind)):
        words, before = number_words(some)
        want = [_words(t) for t in some.to_pylist()]
        assert [w.decode() for w in words.to_pylist()] == sum(want, [])
        assert before.tolist() == [sum(map(len, want[:i])) for i in range(len(want) + 1)]


def test_changed_passages_are_near(spark):
    passage = [f"w{i}" for i in range(10)]
    changed = passage[:5] + ["new"] + passage[5:]
    docs = [(1, " ".join(["x"] * 7 + changed), 0, ""), (2, " ".join(passage), 0, ""),
            (3, " ".join(x + " y" * 9 for x in passage), 0, ""), (4, None, 0, "")]
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(9, " ".join(passage), 0)], ITEMS)
    near = {(r.doc_id, r.item_id) for r in find_near_passages(docs, items, slack=2).collect()}
    assert near == {(1, 9), (2, 9)}
    exact = {r.doc_id: r.n_hit for r in find_passages(docs, items).collect()}
    assert exact == {1: 0, 2: 10, 3: 0, 4: 0}


@pytest.mark.parametrize("n_docs,n_items", [(0, 1), (1, 0), (0, 0)])
def test_empty_tables(spark, n_docs, n_items):
    docs, items = spark.createDataFrame([(1, "a b", 0, "")] * n_docs, DOCS), spark.createDataFrame([(1, "a b", 0)] * n_items, ITEMS)
    assert [(r.n_words, r.n_hit, r.item_ids) for r in find_passages(docs, items).collect()] == [(2, 0, [])] * n_docs
