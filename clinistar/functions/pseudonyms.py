"""Keyed pseudonyms: the same id gives the same key, and only the secret's owner can compute it."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # bytes of a SHA-256 block


class Pseudonyms:
    """HMAC-SHA256 of columns, as built-in expressions.

    The secret travels as the row of a small table that expressions look up when they
    run, so plans, logs and results show neither it nor anything to compute keys from.
    """

    def __init__(self, spark: SparkSession, secret: bytes):
        key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
        pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inside binary, outside binary")
        self._inside, self._outside = (pads.select(c).scalar() for c in pads.columns)

    def key(self, kind: str, value: Column) -> Column:
        """The key of ``value`` (64 hex digits) among those of its ``kind``; NULL stays NULL."""
        message = F.encode(F.concat(F.lit(kind + ":"), value), "utf-8")
        return F.sha2(F.concat(self._outside, F.unhex(F.sha2(F.concat(self._inside, message), 256))), 256)

    def number(self, kind: str, value: Column, least: int, most: int) -> Column:
        """A number from ``least`` to ``most`` that stays the same for a ``value``."""
        digits = F.conv(F.substring(self.key(kind, value), 1, 15), 16, 10).cast("bigint")
        return (F.lit(least) + digits % (most - least + 1)).cast("int")
