"""The corpus operations against brute-force versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinistar.llm import (
    hashing, jaccard_join, line_dedup, packing, perplexity, perspectives, quality_rules, suffix_dedup, token_counts,
    token_ids, vector_search,
)
from clinistar.llm.components import connected_components

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/word_bpe_49k.json"
SCHEMA = "doc_id long, text string, lang string, source string, starts int"


def _texts() -> list[str | None]:
    """Made-up texts: odd spacing, symbols, copies, near copies, shared passages, very long ones."""
    rng = random.Random(5)
    words = ["the", "Or", "sea.", "ß", "naïve", "日本", "it's", "42", "--", "river", "<|endoftext|>", "a", "İx", "of"]
    word = lambda: rng.choice(words) + rng.choice(words)
    texts: list[str | None] = [None, "", " ", "a", "one two", "\n\n\n", "  x \t\r\n y  ", "aaaa" * 200, "\x1c\0 b"]
    passage = " ".join(word() for _ in range(60))
    for i in range(40):
        body = [word() + ("\n" if rng.random() < 0.1 else "") for _ in range(rng.choice([5, 80, 300]))]
        text = " ".join(body) + (passage if i % 4 == 0 else "")
        texts += [text] * rng.choice([1, 1, 2])
        body[rng.randrange(len(body))] = "changed"
        texts.append(" ".join(body))
    lines = [" ".join(word() for _ in range(5)) for _ in range(9)]
    texts += ["\n".join(rng.choices(lines, k=12)) for _ in range(10)]
    return texts + [" ".join(word() for _ in range(9_000))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", "s", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_round_trip_match_the_library(docs, texts, empty):
    library = Tokenizer.from_file(BYTES)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(docs, BYTES).collect()}
    assert counted == {i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    back = {r.doc_id: tuple(r)[1:] for r in token_ids.round_trip(docs, BYTES).collect()}
    assert back == {i: (len(x), sha(np.array(x, "<u4").tobytes()),
                        sha(library.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}
    assert token_counts.count_tokens(empty, BYTES).count() == token_ids.round_trip(empty, BYTES).count() == 0


def test_packing_fills_sequences_without_gaps(docs, texts, empty):
    library = Tokenizer.from_file(WORDS)
    rows = packing.pack_documents(docs, WORDS, capacity=512).collect()
    want = {}
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            own = np.array(ids[at:at + 512], "<u4").tobytes()
            want[i, piece] = (at, len(own) // 4, zlib.crc32(own))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 512 + 1
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_word_ids_match_the_library_and_few_are_kept(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 100)
    rng, library, ids = random.Random(3), Tokenizer.from_file(WORDS), packing.WordIds(WORDS)
    odd = "\u0301\u0323\u03a3\u0130\u00a0\x85\x1c '\n"  # marks that compose, a sigma, odd spaces
    for _ in range(3):
        texts = ["".join(rng.choice(odd + "dDsS") if rng.random() < 0.5 else chr(rng.randrange(1, 0x560)) for _ in range(400))
                 for _ in range(50)]
        want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert ids.of(texts) == want
    ids.of(["one two"])
    assert len(ids._ids) == 2


def test_repeated_lines_go_where_a_run_stood_earlier(docs, texts, empty):
    seen, want = set(), {}
    for i, text in texts.items():
        lines, gone = (text or "").split("\n"), set()
        for at, n in ((at, n) for n in (1, 2, 3) for at in range(len(lines) - n + 1)):
            run = tuple(lines[at:at + n])
            words = re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", "\n".join(run), re.ASCII)
            if len(words) >= 50 or n == 3 and any(x.strip(" ") for x in run):
                gone |= set(range(at, at + n)) if run in seen else set()
                seen.add(run)
        want[i] = None if text is None else "\n".join(x for at, x in enumerate(lines) if at not in gone)
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == want != texts
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_long_passages_on_one_or_two_lines_go_too(spark):
    long, half, short = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 50), ("b", 25), ("c", 49)))
    texts = [long, long, f"new\n{long}", f"{half}\n{half}x", f"{half}\n{half}x\nnew", short, short, "河" * 50, "河" * 50]
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert [got[i] for i in range(len(texts))] == [long, "", "new", texts[3], "new", short, short, "河" * 50, ""]


def test_repeated_passages_match_brute_force(docs, texts, empty, monkeypatch):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), len(data) - len(kept), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeat_report(docs).collect()} == want
    monkeypatch.setattr(suffix_dedup, "MANY", 1)  # every shared anchor is dealt out window by window
    assert {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeat_report(docs).collect()} == want
    cut = suffix_dedup.remove_repeated_passages(docs)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1
    assert suffix_dedup.repeat_report(empty).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_match_all_pairs(docs, texts, empty, n, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_GRAMS", 300 if n == 3 else 1 << 40)  # families in several parts, or whole
    sets = {}
    for i, text in texts.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets[i] = {tuple(w[at:at + n]) for at in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: tuple(r)[1:] for r in jaccard_join.similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.similar_documents(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 90), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90}


def test_best_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)] + [(300, [1, 2]), (301, None), (None, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted(map(tuple, vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect()))
    full = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows if i is not None and v}
    want = []
    for q in range(0, 301, 50):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    huge = [(0, [2**40, 1]), (1, [2**22, 3]), (2, [2**22, 4])]  # beyond what doubles hold
    huge = spark.createDataFrame(huge, "vec_id long, vector array<long>")
    assert [r.vec_id for r in vector_search.top_matches(huge, huge.where("vec_id = 0"), 1).collect()] == [2]


def test_quality_statistics_and_verdicts(spark, docs, texts, empty):
    for r in quality_rules.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                 len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    rng = random.Random(1)
    good = [(i, " ".join(rng.choice("abcdefgh") * rng.randint(2, 8) for _ in range(rng.randint(60, 400))), "en", "s", 0)
            for i in range(300)]
    bad = [(900 + i, t[1].replace(" ", "### "), "en", "s", 0) for i, t in enumerate(good[:9])]  # made-up junk
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(good + bad, SCHEMA)).where("kept").collect()}
    assert kept == set(range(300))
    assert quality_rules.keep_good(empty).columns == empty.columns


def test_hashing_parts_of_long_texts_leaves_little_in_memory():
    data = np.frombuffer(random.Random(6).randbytes(1_500_000) * 2, np.uint8)
    hashing._powers.cache_clear()
    start = np.arange(0, 1_400_000, 997)
    tracemalloc.start()
    try:
        hashes = hashing.PrefixHashes(data)
        first, again, longer = (hashes.of(start + at, start + at + n) for at, n in ((0, 9_000), (1_500_000, 9_000), (0, 9_001)))
        del hashes
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert (first == again).all() and len({*first.tolist(), *longer.tolist()}) == 2 * len(start)
    assert left < 1_000_000  # a worker keeps this for as long as it lives


def test_windows_of_a_common_anchor_are_sorted_in_parts(monkeypatch):
    # Made-up stretches of 69 windows around one anchor; many share their first or second half.
    rng = random.Random(4)
    halves = [rng.randbytes(68) for _ in range(40)]
    texts = [rng.choice(halves) + b"#" * 32 + rng.choice(halves) for _ in range(4_000)]
    sizes, sort = [], suffix_dedup.Suffixes.sort
    monkeypatch.setattr(suffix_dedup.Suffixes, "sort", lambda self, x, groups: sizes.append(len(x)) or sort(self, x, groups))
    same = lambda n: np.full(len(texts), n)
    found = suffix_dedup.repeated_windows(texts, np.arange(len(texts)), same(0), same(69), same(68), same(7))
    seen, expected = set(), set()
    for i, text in enumerate(texts):
        own = {text[k:k + 100]: k for k in range(69)}
        expected |= {(i, k) for window, k in own.items() if window in seen}
        seen |= own.keys()
    assert set(zip(*(x.tolist() for x in found))) == expected
    assert sum(sizes) == 69 * len(texts) and max(sizes) < 150_000


def test_perplexity_tells_junk_from_text(spark, docs, empty):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(["river", "stone", "the", "of", "meadow,"]) for _ in range(200))
    rows = [(i, text(), "en", "s", 0) for i in range(200)] + [(500, "#$% 1|2 " * 99, "en", "s", 0), (501, None, None, "s", 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    scored = {r.doc_id: r.kept for r in perplexity.score_documents(frame, frame.where("doc_id < 100").select("doc_id")).collect()}
    assert [i for i, kept in scored.items() if not kept] == [500]
    assert perplexity.score_documents(docs, empty).where("kept").count() == docs.count()


def test_fitting_text_is_bounded_and_drawn_whole(spark):
    sizes = spark.createDataFrame([(i, 100 + i % 7) for i in range(2000)] + [(9999, 50_000), (None, 5)], "doc_id long, bytes long")
    drawn = {r.doc_id for r in perplexity.fitting_ids(sizes, 20_000).collect()}
    assert 15_000 < sum(100 + i % 7 for i in drawn - {None}) <= 20_000 and 9999 not in drawn
    assert perplexity.fitting_ids(sizes, 1 << 20).count() == 2002
    assert perplexity.fitting_ids(sizes.limit(0), 1 << 20).count() == 0


def test_repeated_rows_and_new_languages_are_scored(spark):
    # Made-up texts; the model sees a part of the trusted ones only.
    rows = [(i, "the river runs by the old mill " * (5 + i % 3), "en", i) for i in range(60)]
    rows += [(70, rows[0][1], "xx", 0), (70, rows[0][1], "xx", 0), (71, "qq zz 7 $ " * 99, "xx", 0), (None, None, None, 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, bits int")
    got = perplexity.score_documents(frame, frame.where("doc_id < 60"), fit_bytes=3000).collect()
    assert len(got) == len(rows) and [r.doc_id for r in got if not r.kept] == [71]


def test_word_model_is_fitted_on_all_trusted_text(spark):
    # Made-up texts of 1 MB with words of their own, each with a copy that isn't trusted.
    texts = [f"left{i} right{i} " * 70_000 for i in range(6)]
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts * 2)], SCHEMA)
    got = perplexity.score_documents(frame, frame.where("doc_id < 6")).collect()
    assert len(got) == 12 and all(r.kept and (r.doc_id < 6 or r.perplexity < 1.1) for r in got)


def _trigrams(text: str) -> list[tuple[str, ...]]:
    w = ["", "", *text.split(), ""]
    return list(zip(w, w[1:], w[2:]))


def test_word_model_is_a_distribution_and_knows_word_order(spark, monkeypatch):
    rng = random.Random(2)
    follow = {f"w{i}": [f"w{rng.randrange(40)}" for _ in range(2)] for i in range(40)}

    def text() -> str:
        found = ["w0"]
        while len(found) < 150:
            found.append(rng.choice(follow[found[-1]]))
        return " ".join(found)

    texts = [text() for _ in range(120)]
    mixed = texts[110].split()
    rng.shuffle(mixed)
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate([*texts, " ".join(mixed)])], SCHEMA)
    trusted = frame.where("doc_id < 100")
    scored = perplexity.score_documents(frame, trusted.select("doc_id"))
    assert [r.doc_id for r in scored.where("not kept").collect()] == [120]

    levels = [Counter(g for t in texts[:100] for g in _trigrams(t))]
    levels += [Counter(g[1:] for g in levels[0])]
    levels += [Counter(g[1:] for g in levels[1])]

    def chance(gram: tuple[str, ...]) -> float:
        if not gram:
            return 1 / (len(levels[2]) + 1)
        level, below = levels[3 - len(gram)], chance(gram[1:])
        n1, n2, n3, n4 = (list(level.values()).count(i) + 1 for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.95, 1.9, 2.8])
        seen = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
        total, freed = sum(seen.values()), sum(off[min(n, 3) - 1] for n in seen.values())
        own = seen[gram] - off[min(seen[gram], 3) - 1] if gram in seen else 0
        return (own + freed * below) / total if seen else below

    for pair in (("", ""), ("", "w0"), ("w0", follow["w0"][0]), ("w5", "new"), ("new", "new")):
        assert abs(sum(chance((*pair, *word)) for word in [*levels[2], ("unknown",)]) - 1) < 1e-9
    monkeypatch.setattr(perplexity, "PRIOR", 0)
    got = {r.doc_id: r for r in perplexity.score_documents(frame, trusted.select("doc_id")).collect()}
    for i, t in [(105, texts[105]), (120, " ".join(mixed))]:
        bits = [-np.log2(chance(g)) for g in _trigrams(t)]
        assert got[i].n_grams == len(bits) and np.isclose(got[i].perplexity, 2 ** np.mean(bits))


def test_every_participant_gets_a_view(spark):
    # Made-up chat turns, with a repeated row, nulls and a turn without a number.
    rows = [(1, 2, "ann", "hi"), (1, 1, "system", "be kind"), (1, 3, "bob", None), (1, 3, "bob", None),
            (1, None, None, "psst"), (2, 0, "system", "alone")]
    views = perspectives.participant_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.participant: r for r in views.collect()}
    assert sorted(got) == ["ann", "bob", "unknown"]
    assert got["ann"].text == ("<|im_start|>user name=unknown\npsst<|im_end|>\n<|im_start|>system\nbe kind<|im_end|>\n"
                               "<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n")
    assert [got["ann"].text[s.start:s.end] for s in got["ann"].spans] == ["hi<|im_end|>"]


def test_patterned_words_stay_apart(spark):
    """Made-up words of 2,048 letters on which polynomial hashes modulo a power of two agree."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 2), (3, 1)]
