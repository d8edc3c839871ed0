"""Framed Avro records decoded and encoded with Spark expressions.

A registry-framed value is byte 0, a 4-byte big-endian schema id, then an Avro
binary body.  This module handles flat records of ``string``, ``int``, ``long``,
``float``, ``double``, ``boolean`` and ``enum`` fields, read under one reader schema;
``avro_nested`` handles records within records, lists and optional members.  Encoding is built from column expressions.  Decoding
walks variable-length fields, which has no compact expression form, so it runs
on whole Arrow batches: numpy reads one field of every record at a time.

Schemas come from a registry table (``schema_id, subject, version, schema``);
only the handful of schema texts of one subject are read on the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import binary as B


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    symbols: tuple[str, ...] = ()


def parse_schema(text: str) -> list[Field]:
    """Fields of a flat Avro record schema, in writer order."""
    doc = json.loads(text)
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        if isinstance(t, dict):
            if t.get("type") == "enum":
                fields.append(Field(f["name"], "enum", tuple(t["symbols"])))
                continue
            t = t.get("type")
        if t not in ("string", "int", "long", "float", "double", "boolean"):
            raise ValueError(f"unsupported Avro field type {t!r} for {f['name']!r}")
        fields.append(Field(f["name"], t))
    return fields


def registry_schemas(registry: DataFrame, subject: str) -> dict[int, list[Field]]:
    """Writer schemas registered under ``subject`` by schema id."""
    rows = registry.where(F.col("subject") == subject).select("schema_id", "schema").collect()
    return {int(r["schema_id"]): parse_schema(r["schema"]) for r in rows}


def registry_ids(registry: DataFrame, subject: str) -> list[int]:
    return [int(r["schema_id"]) for r in
            registry.where(F.col("subject") == subject).select("schema_id").collect()]


_SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "float": "float",
                "double": "double", "boolean": "boolean", "enum": "string"}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
                "double": pa.float64(), "boolean": pa.bool_(), "enum": pa.string()}


def _varints(data: np.ndarray, at: np.ndarray, stop: np.ndarray, max_bytes: int):
    """The zigzag varint at each position: values, next positions, and which were readable."""
    raw = np.zeros(len(at), np.uint64)
    at, open_ = at.copy(), np.ones(len(at), bool)
    ok = np.zeros(len(at), bool)
    for k in range(max_bytes):
        open_ &= at < stop
        byte = np.where(open_, data[np.where(open_, at, 0)], 0).astype(np.uint64)
        if k == 9:  # one bit of a 64-bit number is left
            open_ &= byte < 2
        raw |= np.where(open_, byte & np.uint64(0x7F), np.uint64(0)) << np.uint64(7 * k)
        at += open_
        ok |= open_ & (byte < 0x80)
        open_ &= byte >= 0x80
    half = (raw >> np.uint64(1)).astype(np.int64)
    return np.where(raw & np.uint64(1), ~half, half), at, ok


def _fixed(data: np.ndarray, at: np.ndarray, ok: np.ndarray, dtype: str) -> np.ndarray:
    """The fixed-width number at each position; any value where not ``ok``."""
    width = np.dtype(dtype).itemsize
    return data[np.where(ok, at, 0)[:, None] + np.arange(width)].copy().view(dtype)[:, 0]


def _slices(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.Array:
    """The bytes ``at .. at + size`` of every row as one Arrow array."""
    ends = np.concatenate([[0], np.cumsum(size)])
    flat = data[np.repeat(at - ends[:-1], size) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(at),
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])


def _not_utf8(values: pa.Array, first: int = 0) -> list[int]:
    """Positions of values that are not UTF-8, found by halving whatever fails to convert."""
    try:
        values.cast(pa.large_string())
        return []
    except pa.ArrowInvalid:
        if len(values) == 1:
            return [first]
        half = len(values) // 2
        return _not_utf8(values[:half], first) + _not_utf8(values[half:], first + half)


def read_value(data: np.ndarray, at: np.ndarray, stop: np.ndarray, good: np.ndarray, f: Field):
    """The value of one field at each position, and the positions behind it.

    Rows that hold no such value are no longer ``good``."""
    if f.kind in ("float", "double", "boolean"):
        dtype = {"float": "<f4", "double": "<f8", "boolean": "u1"}[f.kind]
        good &= at + np.dtype(dtype).itemsize <= stop
        value = _fixed(data, at, good, dtype)
        if f.kind == "boolean":
            good &= value < 2
            value = value == 1
        return pa.array(value), at + np.dtype(dtype).itemsize
    value, at, read = _varints(data, at, stop, 10 if f.kind in ("string", "long") else 5)
    good &= read
    if f.kind == "string":
        good &= (value >= 0) & (value <= stop - at)
        size = np.where(good, value, 0)
        text = _slices(data, np.where(good, at, 0), size)
        bad = _not_utf8(text)
        if bad:
            good[bad] = False
            text = _slices(data, np.where(good, at, 0), np.where(good, size, 0))
        return text.cast(pa.string()), at + size
    if f.kind == "enum":
        good &= (value >= 0) & (value < len(f.symbols))
        return pa.array(f.symbols, pa.string()).take(pa.array(np.where(good, value, 0))), at
    if f.kind == "int":
        good &= (value >= -2 ** 31) & (value < 2 ** 31)
        return pa.array(value.astype(np.int32)), at
    return pa.array(value), at


def _decode_bodies(data: np.ndarray, at: np.ndarray, stop: np.ndarray, fields: list[Field]):
    """Field columns of Avro bodies, and which bodies hold exactly one record."""
    good = np.ones(len(at), bool)
    columns = {}
    for f in fields:
        columns[f.name], at = read_value(data, at, stop, good, f)
    return columns, good & (at == stop)


def framed_bodies(values: pa.Array):
    """All bytes of a batch, where each value starts and stops, which have a frame, and their schema ids."""
    values = values.cast(pa.large_binary())
    n = len(values)
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, values.offset * 8) if n else np.zeros(1, np.int64)
    content = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    data = np.concatenate([content, np.zeros(8, np.uint8)])  # fixed-width reads stay inside
    start, stop = offsets[:-1], offsets[1:]
    header = values.is_valid().to_numpy(zero_copy_only=False) & (stop - start >= 5)
    header &= data[np.where(header, start, 0)] == 0
    return data, start, stop, header, _fixed(data, start + 1, header, ">i4").astype(np.int32)


def field_kinds(schemas: dict[int, list[Field]], reader: list[str]) -> dict[str, str]:
    """The type of every ``reader`` field; fields that no schema has are NULL strings."""
    kinds = {f.name: f.kind for fields in reversed(schemas.values()) for f in fields}
    return {n: kinds.get(n, "string") for n in reader}


def decode_batch(values: pa.Array, schemas: dict[int, list[Field]], reader: list[str]) -> pa.StructArray:
    """Decode one Arrow batch of framed values: ``schema_id, reject_reason`` and the ``reader`` fields."""
    n = len(values)
    data, start, stop, header, ids = framed_bodies(values)
    present = values.is_valid().to_numpy(zero_copy_only=False)
    reason = np.where(present, np.where(header, "unknown_schema", "bad_header"), "null_value").astype(object)
    kinds = field_kinds(schemas, reader)
    # Rows of each schema are decoded together, then put back in the order of the batch.
    parts = {name: [pa.nulls(1, _ARROW_TYPES[kind])] for name, kind in kinds.items()}
    source, filled = np.zeros(n, np.int64), 1
    for schema_id, fields in schemas.items():
        rows = np.flatnonzero(header & (ids == schema_id))
        if not len(rows):
            continue
        columns, good = _decode_bodies(data, start[rows] + 5, stop[rows], fields)
        reason[rows] = np.where(good, None, "bad_body")
        source[rows] = np.where(good, filled + np.arange(len(rows)), 0)
        filled += len(rows)
        for name, kind in kinds.items():
            parts[name].append(columns[name].cast(_ARROW_TYPES[kind]) if name in columns
                               else pa.nulls(len(rows), _ARROW_TYPES[kind]))
    order = pa.array(source)
    return pa.StructArray.from_arrays(
        [pa.array(ids, mask=~header), pa.array(reason, pa.string()),
         *[pa.concat_arrays(parts[name]).take(order) for name in reader]],
        ["schema_id", "reject_reason", *reader])


def _little_endian(number: Column, kind: str) -> Column:
    """IEEE 754 bytes of a ``float`` or ``double``, least significant first."""
    dtype = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}[kind]

    @F.arrow_udf("binary")
    def encode(values: pa.Array) -> pa.Array:
        flat = values.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)
        ends = np.arange(len(flat) + 1, dtype=np.int32) * dtype.itemsize
        return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(flat)])

    return F.when(number.isNotNull(), encode(number.cast(kind)))


def encode_body(values: dict[str, Column], fields: list[Field]) -> Column:
    """Avro body bytes for ``values`` in the writer order of ``fields``; NULL
    if any value is NULL."""
    parts = []
    for f in fields:
        v = values[f.name]
        if f.kind == "string":
            parts.append(B.avro_string_bytes(v))
        elif f.kind in ("int", "long"):
            parts.append(B.avro_int_bytes(v, 5 if f.kind == "int" else 10))
        elif f.kind == "enum":
            ordinal = F.array_position(F.array(*[F.lit(s) for s in f.symbols]), v) - 1
            parts.append(B.avro_int_bytes(ordinal, 5))
        elif f.kind == "boolean":
            parts.append(F.unhex(F.when(v, "01").when(~v, "00")))
        else:
            parts.append(_little_endian(v, f.kind))
    return F.concat(*parts)


def decode_framed(df: DataFrame, value_col: str, schemas: dict[int, list[Field]],
                  reader: list[str]) -> DataFrame:
    """Decode framed values against their writer schemas.

    Adds ``schema_id`` (when the value has a header), ``reject_reason``
    (null_value, bad_header, unknown_schema, bad_body or NULL) and one column
    per ``reader`` field, matched by name whatever the writer's field order
    (NULL for rejected rows).
    """
    kinds = field_kinds(schemas, reader)
    schema = ", ".join(["schema_id int", "reject_reason string",
                        *[f"`{n}` {_SPARK_TYPES[kind]}" for n, kind in kinds.items()]])

    @F.arrow_udf(schema)
    def decode(values: pa.Array) -> pa.Array:
        return decode_batch(values, schemas, reader)

    # Declared nondeterministic so that filters on decoded fields stay above
    # this step instead of repeating it below.
    return df.withColumn("_decoded", decode.asNondeterministic()(F.col(value_col))).select(
        *df.columns, *[F.col("_decoded")[n].alias(n) for n in ["schema_id", "reject_reason", *reader]])
