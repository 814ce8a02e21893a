"""Byte codecs of the channel wire formats and the content digest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def content_digest(content: Column | str) -> Column:
    """Lower-case hex SHA-256 of the bytes; null for null content."""
    return F.sha2(_col(content), 256)


def decode_int64_be(key: Column | str) -> Column:
    """An 8-byte big-endian signed integer; null unless exactly 8 bytes."""
    k = _col(key)
    return F.when(F.octet_length(k) == 8,
                  F.conv(F.hex(k), 16, -10).cast("bigint"))


def decode_int32_be(value: Column | str) -> Column:
    """A 4-byte big-endian signed integer; null unless exactly 4 bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed)


def encode_int64_be(n: Column | str) -> Column:
    """8-byte big-endian two's complement of a bigint."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"))


def encode_int32_be(n: Column | str) -> Column:
    """4-byte big-endian encoding of a value in [0, 2**31 - 1]."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 8, "0"))


def utf8_text(raw: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def split_members(value: Column | str) -> Column:
    """Pipe-joined paths as a distinct, UTF-8-byte-sorted array, empties dropped."""
    parts = F.split(_col(value).cast("string"), r"\|")
    return F.array_sort(F.array_distinct(F.array_remove(parts, "")))
