"""Encoding whole texts to token ids and decoding them back."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from clinistar.llm.bpe import Encoder, vocabulary
from clinistar.llm.texts import with_text_columns


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=4)
def _encoder(path: str) -> Encoder:
    return Encoder(vocabulary(path), symbols=lambda symbols, _: _pack([s for s in symbols if s >= 0]),
                   token=lambda i: _pack([i]), total=b"".join)


def encode_text(text: str, vocabulary_path: str) -> bytes:
    """A text's token ids as little-endian unsigned 32-bit integers."""
    return _encoder(vocabulary_path)(text)


def decode_ids(ids: bytes, vocabulary_path: str) -> str:
    """The text of ids packed by :func:`encode_text`, special tokens included."""
    strings = vocabulary(vocabulary_path).token_bytes
    return b"".join(map(strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, ids``: every document's token ids, packed as :func:`encode_text` does.

    A null or empty text has no ids; every input row gives one row.
    """
    return with_text_columns(docs.select("doc_id", "text"), "ids binary",
                             lambda texts: [[encode_text(t, vocabulary_path) for t in texts]])


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text, decode it again, and give digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``, one row per input
    row: for comparing encodings between systems without moving them. A null
    text counts as empty.
    """
    def compute(texts: list[str]) -> list[list]:
        encoded = [encode_text(t, vocabulary_path) for t in texts]
        return [[len(ids) // 4 for ids in encoded],
                [hashlib.sha256(ids).hexdigest() for ids in encoded],
                [hashlib.sha256(decode_ids(ids, vocabulary_path).encode()).hexdigest() for ids in encoded]]

    return with_text_columns(docs.select("doc_id", "text"),
                             "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
