"""Decoding for UTF-8 and single-byte code pages such as cp1251 and cp1252."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    decode,
    encode,
    lit,
    substr,
    substring,
    try_validate_utf8,
    when,
)

UTF8 = "utf-8"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_ALL_BYTES = bytes(range(256))


def bytes_to_latin1(content: Column) -> Column:
    """Decode bytes as Latin-1 (one character per byte) so they can be searched with a regex."""
    return decode(content, "ISO-8859-1")


def latin1_to_bytes(text: Column) -> Column:
    """Encode text as Latin-1. The inverse of :func:`bytes_to_latin1`."""
    return encode(text, "ISO-8859-1")


def has_byte_order_mark(content: Column) -> Column:
    """Return whether the bytes start with the UTF-8 byte-order mark."""
    return substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)


def strip_byte_order_mark(content: Column) -> Column:
    """Remove one leading UTF-8 byte-order mark, if present."""
    without_bom = substr(content, lit(len(BYTE_ORDER_MARK) + 1))
    return when(has_byte_order_mark(content), without_bom).otherwise(content)


def try_decode(content: Column, encoding: str) -> Column:
    """Decode bytes to text, returning null if any byte is invalid in the encoding."""
    if encoding == UTF8:
        return try_validate_utf8(content.cast("string"))
    valid_bytes = _ALL_BYTES.decode(encoding, errors="ignore").encode(encoding)
    is_decodable = lit(True)
    for byte in sorted(set(_ALL_BYTES) - set(valid_bytes)):
        is_decodable &= ~contains(content, lit(bytes([byte])))
    return when(is_decodable, decode(content, encoding))


def charset_regex_ranges(encoding: str) -> str:
    """Return a code page's characters as ranges for use inside a regex character class."""
    code_points = sorted(map(ord, _ALL_BYTES.decode(encoding, errors="ignore")))
    starts = [
        code_point for code_point in code_points if code_point - 1 not in code_points
    ]
    ends = [
        code_point for code_point in code_points if code_point + 1 not in code_points
    ]
    return "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )


def repair_mojibake(text: Column, encoding: str = "cp1251") -> Column:
    """Restore UTF-8 text that was wrongly decoded as ``encoding``; return null for other text."""
    is_encodable_non_ascii = text.rlike(
        rf"\A\p{{ASCII}}*+[{charset_regex_ranges(encoding)}]++\z"
    )
    return when(is_encodable_non_ascii, try_decode(encode(text, encoding), UTF8))
