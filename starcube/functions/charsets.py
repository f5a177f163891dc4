"""Encoding validation for any charset supported by Python's codecs."""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def build_byte_decode_table(charset: str) -> list[str | None]:
    """Decode each byte value in isolation: None if invalid, "" if it starts a multi-byte sequence."""

    def decode_byte(byte: int) -> str | None:
        try:
            return codecs.getincrementaldecoder(charset)().decode(bytes([byte]))
        except UnicodeError:
            return None

    return [decode_byte(byte) for byte in range(256)]


def is_valid_encoding(charset: str, column: str) -> Column:
    """Check whether text read as ISO-8859-1 (one character per byte) is valid in ``charset``.

    UTF-8 and single-byte charsets use built-in Spark functions; others fall back to an Arrow UDF.
    """
    raw_bytes = F.encode(column, "ISO-8859-1")
    decode_table = build_byte_decode_table(charset)
    if codecs.lookup(charset).name == "utf-8":
        return F.is_valid_utf8(raw_bytes.cast("string"))
    if "" not in decode_table:
        invalid_bytes = "".join(
            rf"\x{byte:02X}" for byte, text in enumerate(decode_table) if text is None
        )
        return (
            ~F.col(column).rlike(f"[{invalid_bytes}]") if invalid_bytes else F.lit(True)
        )

    def is_valid(data: bytes) -> bool:
        try:
            data.decode(charset)
        except UnicodeError:
            return False
        return True

    @F.arrow_udf("boolean")
    def is_valid_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(is_valid, values.to_pylist()), pa.bool_())

    return is_valid_udf(raw_bytes)
