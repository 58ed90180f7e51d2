"""Byte-level byte-pair encoding from a published vocabulary file.

A text is cut into words by the vocabulary's split pattern, and each word's
bytes are merged by rank: a priority queue holds the adjacent pairs that have a
merge, the symbols form a doubly linked list, and entries whose pair has
changed since they were queued are skipped when popped.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import numpy as np
import regex
from tokenizers import Tokenizer

# The split of byte-level vocabularies: contractions, then runs of letters, numbers,
# other symbols (each with one space before), and white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between other characters always starts a word.
SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
# Below this character, letters and numbers are the same in every Unicode version in use;
# texts with later ones are split by the vocabulary file's own library.
LATER = re.compile("[\u0530-\U0010ffff]")
# Entries of each of a worker's caches, and the longest string they keep.
CACHE_STRINGS, CACHE_CHARS = 500_000, 48


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file:
    itself for visible Latin-1 characters, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in visible}
    for b in range(256):
        if b not in visible:
            table[chr(256 + len(table) - len(visible))] = b
    return table


class Vocabulary:
    """Merge ranks and tokens of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, as_byte = spec["model"], byte_characters()
        self.ids, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._inner, self._last = ([self.ids[c + end] for c, _ in sorted(as_byte.items(), key=lambda x: x[1])]
                                   for end in ("", self.suffix))
        # By both symbols' ids in one number: the merge's rank, and the id it makes.
        self.merges = {self.ids[a] << 20 | self.ids[b]: (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        self._special = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or r"(?!)")
        library = Tokenizer.from_file(path)
        self._normalizer, self._pre_tokenizer = library.normalizer, library.pre_tokenizer
        first = spec["pre_tokenizer"].get("pretokenizers", [{}])[0]
        self._words = regex.compile(first["pattern"]["Regex"]) if "pattern" in first else WORDS

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        """The bytes each token stands for."""
        as_byte = byte_characters()
        plain = {i: bytes(as_byte[c] for c in t) for t, i in self.ids.items() if t not in self.special}
        return plain | {i: t.encode() for t, i in self.special.items()}

    def symbols(self, word: str) -> list[int]:
        """A word's bytes as the symbols that merging starts from."""
        *inner, last = word.encode()
        return [*map(self._inner.__getitem__, inner), self._last[last]]

    def _split(self, text: str) -> list[str]:
        if self._normalizer:
            # Both compose and lower-case; only Python's lower case of a capital sigma depends on its neighbours.
            plain = text.isascii() or not LATER.search(text) and "\u03a3" not in text
            text = normalize("NFC", text).lower() if plain else self._normalizer.normalize_str(text)
        if text.isascii() or not LATER.search(text):
            return self._words.findall(text)
        return [text[a:b] for _, (a, b) in self._pre_tokenizer.pre_tokenize_str(text)]

    def words(self, text: str) -> list[str | int]:
        """The words of a text; a special token's string gives its id."""
        if not self._special.search(text):
            return self._split(text)
        found: list[str | int] = []
        at = 0
        for m in self._special.finditer(text):
            found += [*self._split(text[at:m.start()]), self.special[m.group()]]
            at = m.end()
        return found + self._split(text[at:])

    def merge(self, symbols: list[int]) -> int:
        """Merge a word's symbols in place; returns the number of merges.

        A merged pair's symbol stands at its left place; right places hold -1.
        """
        merge_of, n = self.merges.get, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(m[0], i) for i in range(n - 1) if (m := merge_of(symbols[i] << 20 | symbols[i + 1]))]
        heapify(queue)
        done = 0
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j >= n or not (m := merge_of(symbols[i] << 20 | symbols[j])) or m[0] != rank:
                continue  # the pair queued here has changed since
            symbols[i], symbols[j] = m[1], -1
            merged = m[1]
            done += 1
            right, left = after[j], before[i]
            after[i] = right
            if right < n:
                before[right] = i
                if m := merge_of(merged << 20 | symbols[right]):
                    heappush(queue, (m[0], i))
            if left >= 0 and (m := merge_of(symbols[left] << 20 | merged)):
                heappush(queue, (m[0], left))
        return done


    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All merges sorted by pair: the pairs, their ranks, the ids they make."""
        pairs = np.array(sorted(self.merges), np.int64)
        return pairs, *np.array([self.merges[p] for p in pairs.tolist()], np.int64).T

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Packed ids of many words, merged side by side: in each turn, every
        word merges its lowest-ranked pair wherever it stands."""
        pairs, ranks, made = self._pairs
        encoded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        data, last = np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(sizes) - 1
        flat = np.array(self._inner, np.int64)[data]
        flat[last] = np.array(self._last, np.int64)[data[last]]
        done = []
        while len(flat):
            pair = np.append(flat[:-1] << 20 | flat[1:], -1)
            at = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            joined = (pairs[at] == pair) & (word == np.append(word[1:], -1))
            rank = np.where(joined, ranks[at], len(pairs))
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = least < len(pairs)
            done.append((word[~open_], flat[~open_]))
            here = np.flatnonzero(open_ & (rank == least))
            # Of overlapping pairs (as in "aaa"), every second one merges, from the left.
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            nth = np.arange(len(here)) - np.repeat(run, np.diff(run, append=len(here)))
            here = here[nth % 2 == 0]
            flat[here] = made[at[here]]
            open_[here + 1] = False
            flat, word = flat[open_], word[open_]
        word, flat = (np.concatenate(x) for x in zip(*done)) if done else (word, flat)
        order = np.argsort(word, kind="stable")
        packed, ends = flat[order].astype("<u4").tobytes(), np.cumsum(np.bincount(word, minlength=len(words))) * 4
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    return Vocabulary(path)


class IrregularSpace(Exception):
    """A piece that a plain split at spaces must not cut off."""


class Cache(dict):
    """What ``value`` gives for a string, remembered up to a bound."""

    def __init__(self, value: Callable[[str], object]):
        super().__init__()
        self.value = value

    def __missing__(self, string: str) -> object:
        found = self.value(string)
        if len(string) <= CACHE_CHARS:
            if len(self) >= CACHE_STRINGS:
                self.clear()
            self[string] = found
        return found


class Encoder:
    """Applies a vocabulary to texts, piece by piece between single spaces.

    ``symbols`` turns a merged word (its symbols, and how many merges they took)
    into a value, ``token`` a special token's id, ``total`` joins values.
    """

    def __init__(self, vocab: Vocabulary, symbols: Callable, token: Callable, total: Callable):
        def word(string: str) -> object:
            merged = vocab.symbols(string)
            return symbols(merged, vocab.merge(merged))

        def piece(string: str) -> object:
            if not string or string[0].isspace() or string[-1].isspace():
                raise IrregularSpace
            return self._whole(" " + string)

        words = Cache(word)
        self._whole = lambda s: total([token(w) if isinstance(w, int) else words[w] for w in vocab.words(s)])
        self._pieces, self._total = Cache(piece), total

    def __call__(self, text: str) -> object:
        """The text's value. No word spans two pieces, so their values join."""
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace() or (rest and not first):
                raise IrregularSpace
            return self._total([self._whole(first), *map(self._pieces.__getitem__, rest)])
        except IrregularSpace:
            first, *rest = SINGLE_SPACE.split(text)
            return self._total([self._whole(first), *(self._whole(" " + piece) for piece in rest)])
