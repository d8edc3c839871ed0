"""Byte-level codecs as Spark Column expressions.

Topic keys and values are BINARY.  These helpers read and write the wire forms
the topics use (big-endian fixed-width numbers, Avro zigzag varints,
little-endian IEEE floats) with built-in functions only, so decoding stays in
the JVM and inside whole-stage code generation.  Positions are 1-based like
``substring``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def byte_at(data: Column, pos) -> Column:
    """Unsigned value (0..255) of the byte at 1-based ``pos``; NULL past the end."""
    piece = F.substring(data, _lit(pos), F.lit(1))
    return F.when(F.length(piece) == 1, F.conv(F.hex(piece), 16, 10).cast("int"))


def be_unsigned(data: Column, pos, width: int) -> Column:
    """Unsigned big-endian integer of ``width`` <= 4 bytes starting at ``pos``."""
    piece = F.substring(data, _lit(pos), F.lit(width))
    return F.when(F.length(piece) == width, F.conv(F.hex(piece), 16, 10).cast("bigint"))


def be_int32(data: Column, pos) -> Column:
    """Signed 32-bit big-endian integer at ``pos``."""
    u = be_unsigned(data, pos, 4)
    return F.when(u >= F.lit(2 ** 31), u - F.lit(2 ** 32)).otherwise(u).cast("int")


def _pow2(exponent: Column) -> Column:
    return F.pow(F.lit(2.0), exponent.cast("double"))


def be_double(data: Column, pos=1, bits: Column | None = None) -> Column:
    """IEEE 754 binary64 stored most significant byte first at ``pos``.

    Built from sign, exponent and mantissa so NaN, infinities, subnormals and
    negative zero come out exactly.  The bytes are read once, as the parameter of a
    function; each mention of a plain expression would read them again.  Spark interprets
    such a function row by row.  Where many rows are read, store :func:`be_int64` of the
    same bytes in a column first and pass it as ``bits``: the rest is then compiled.
    """
    if bits is not None:
        return _double(bits)
    return F.transform(F.array(be_int64(data, pos)), _double)[0]


def _double(bits: Column) -> Column:
    exponent = F.shiftrightunsigned(bits, 52).bitwiseAND(F.lit(0x7FF))
    mantissa = bits.bitwiseAND(F.lit(2 ** 52 - 1))
    magnitude = (
        F.when(exponent == 0x7FF,
               F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa.cast("double") * _pow2(F.lit(-1074)))
        .otherwise((mantissa + F.lit(2 ** 52)).cast("double") * _pow2(exponent - F.lit(1075)))
    )
    return F.when(bits < 0, -magnitude).otherwise(magnitude)


def le_float(data: Column, pos) -> Column:
    """IEEE 754 binary32 stored least significant byte first (Avro ``float``)."""
    b = [byte_at(data, _lit(pos) + F.lit(i)).cast("bigint") for i in range(4)]
    bits = b[0] + F.shiftleft(b[1], 8) + F.shiftleft(b[2], 16) + F.shiftleft(b[3], 24)
    sign = F.shiftright(bits, 31)
    exponent = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mantissa = bits.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    magnitude = (
        F.when(exponent == 0xFF,
               F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa * _pow2(F.lit(-149)))
        .otherwise((mantissa + F.lit(2.0 ** 23)) * _pow2(exponent - F.lit(150)))
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude).cast("float")


def zigzag_decode(n: Column) -> Column:
    """Avro zigzag: 0, 1, 2, 3 -> 0, -1, 1, -2."""
    return F.shiftright(n, 1).bitwiseXOR(-(n.bitwiseAND(F.lit(1))))


def zigzag_encode(n: Column) -> Column:
    """Inverse of :func:`zigzag_decode` for 64-bit values."""
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_bytes(n: Column, max_bytes: int = 10) -> Column:
    """LEB128 bytes of a non-negative value as BINARY."""
    n = n.cast("bigint")
    count = F.lit(1)
    for i in range(1, max_bytes):
        count = F.when(F.shiftrightunsigned(n, 7 * i) > 0, F.lit(i + 1)).otherwise(count)
    pieces = []
    for i in range(max_bytes):
        low = F.shiftrightunsigned(n, 7 * i).bitwiseAND(F.lit(0x7F))
        byte = low.bitwiseOR(F.when(F.lit(i) < count - 1, F.lit(0x80)).otherwise(F.lit(0)))
        pieces.append(F.when(F.lit(i) < count, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*pieces))


def avro_int_bytes(n: Column, max_bytes: int = 10) -> Column:
    """Avro ``int``/``long`` encoding: zigzag then varint (5 bytes cover an int)."""
    return varint_bytes(zigzag_encode(n), max_bytes)


def avro_string_bytes(s: Column) -> Column:
    """Avro ``string``: varint byte length, then the UTF-8 bytes."""
    utf8 = F.encode(s, "UTF-8")
    return F.concat(avro_int_bytes(F.octet_length(utf8), 5), utf8)


def be_int32_bytes(n) -> Column:
    """4-byte big-endian two's complement of an int."""
    value = _lit(n).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(value), 8, "0"))


def be_int64_bytes(n: Column) -> Column:
    """8-byte big-endian two's complement of a long (Kafka's Long serde)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def be_int64(data: Column, pos=1) -> Column:
    """Signed 64-bit big-endian integer at ``pos``."""
    return F.shiftleft(be_unsigned(data, pos, 4), 32) + be_unsigned(data, _lit(pos) + F.lit(4), 4)


def framed(schema_id, body: Column) -> Column:
    """Registry framing: magic byte 0, 4-byte big-endian schema id, body."""
    return F.concat(F.unhex(F.lit("00")), be_int32_bytes(schema_id), body)
