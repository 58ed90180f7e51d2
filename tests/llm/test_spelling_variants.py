"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from clinistar.llm.spelling_variants import group_variants, word_runs


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if _one_edit(word, other))
        led = near and -near[0][0] >= 10 * n
        forms[word] = near[0][1] if led else None
        out[word] = (n, len(near), -near[0][0] if led else None)
    for word, (n, n_near, form_n) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, n, n_near, form_n)
    return out


def test_variants_match_all_pairs(spark):
    """Words of few letters and runs of equal ones meet in many rotations; long ones by their halves."""
    rng = random.Random(6)
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choices("aabé", k=rng.choice([4, 5, 6, 7, 63, 64, 65, 66, 90])))
        for n in (1, 1, 2, 25, 300):
            counts[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é", "aa", word[at] * 2]) + word[at + 1:]
    rows = [(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)] * 5
    got = group_variants(spark.createDataFrame(rows, "word string, n int").repartition(3), min_letters=5).collect()
    want = _plain({w: n for w, n in counts.items() if len(w) >= 5 and n >= 2})
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(len(w) > 64 and v[3] for w, v in want.items()) and any(v[0] and v[1] != v[0] for v in want.values())
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_are_latin_letters(spark):
    docs = spark.createDataFrame([(1, "L'ÉTÉ ×Über9No_日a"), (2, None), (3, ""), (None, "B")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.word) for r in word_runs(docs).collect())
    assert got == sorted([("1", "l"), ("1", "ÉtÉ"), ("1", "×Über"), ("1", "no"), ("1", "a"), ("None", "b")])
