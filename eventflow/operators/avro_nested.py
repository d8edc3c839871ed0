"""Framed Avro records with records, arrays and optional members inside.

Both directions work on whole Arrow batches and follow the schema, not the rows: a
member is written or read for all records of a batch at once, and the elements of all
arrays are one long column.  Schemas are Avro JSON with records, arrays, enums, primitive
types and unions of null with one other type.
"""

from __future__ import annotations

import json
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.binary import framed
from eventflow.operators.avro import Field, framed_bodies, read_value

_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "float": pa.float32(),
          "double": pa.float64(), "boolean": pa.bool_(), "enum": pa.string()}
_SPARK = {"long": "bigint", "enum": "string"}


def _kind(schema: Any) -> str:
    """``union``, ``record``, ``array``, ``enum`` or the name of a primitive type."""
    if isinstance(schema, list):
        if len(schema) != 2 or "null" not in schema:
            raise ValueError(f"unsupported Avro union {schema!r}")
        return "union"
    kind = _kind(schema["type"]) if isinstance(schema, dict) and isinstance(schema["type"], (dict, list)) else (
        schema["type"] if isinstance(schema, dict) else schema)
    if kind not in (*_ARROW, "record", "array"):
        raise ValueError(f"unsupported Avro type {schema!r}")
    return kind


def _other(union: list) -> tuple[int, Any]:
    """Branch number and schema of the type that is not null."""
    branch = 1 - union.index("null")
    return branch, union[branch]


def spark_type(schema: Any) -> str:
    """The Spark type, as DDL, of values with this schema."""
    kind = _kind(schema)
    if kind == "union":
        return spark_type(_other(schema)[1])
    if kind == "array":
        return f"array<{spark_type(schema['items'])}>"
    if kind == "record":
        return "struct<" + ",".join(f"`{f['name']}`:{spark_type(f['type'])}" for f in schema["fields"]) + ">"
    return _SPARK.get(kind, kind)


def _arrow_type(schema: Any) -> pa.DataType:
    kind = _kind(schema)
    if kind == "union":
        return _arrow_type(_other(schema)[1])
    if kind == "array":
        return pa.list_(_arrow_type(schema["items"]))
    if kind == "record":
        return pa.struct([(f["name"], _arrow_type(f["type"])) for f in schema["fields"]])
    return _ARROW[kind]


def _cells(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of the given sizes as one binary array."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(flat))])


def _varint(numbers: np.ndarray) -> pa.Array:
    """Zigzag varints in the fewest bytes."""
    raw = ((numbers << 1) ^ (numbers >> 63)).astype(np.uint64)
    steps = raw[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    size = np.maximum((steps > 0).sum(axis=1), 1)
    place = np.arange(10)
    digits = (steps & np.uint64(0x7F)).astype(np.uint8) | np.where(place < size[:, None] - 1, 0x80, 0).astype(np.uint8)
    return _cells(digits[place < size[:, None]], size)


def _join(*parts: Any) -> pa.Array:
    """Pieces of each row one after the other; NULL where any is."""
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def _byte(value: int) -> pa.Scalar:
    return pa.scalar(bytes([value]), pa.large_binary())


def _written(values: pa.Array, encoded: pa.Array) -> pa.Array:
    return pc.if_else(values.is_valid(), encoded, pa.scalar(None, pa.large_binary()))


def encode(values: pa.Array, schema: Any) -> pa.Array:
    """Avro bytes of every value; NULL where a member that is not optional is missing."""
    kind = _kind(schema)
    if kind == "union":
        branch, other = _other(schema)
        return pc.if_else(values.is_valid(), _join(_byte(2 * branch), encode(values, other)), _byte(2 * (1 - branch)))
    if kind == "record":
        members = dict(zip((f.name for f in values.type), values.flatten()))  # members of a NULL record are NULL
        parts = [encode(members[f["name"]], f["type"]) for f in schema["fields"]]
        return _written(values, _join(*parts) if parts else pa.array([b""] * len(values), pa.large_binary()))
    if kind == "array":
        sizes = pc.list_value_length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        each = encode(values.flatten(), schema["items"])
        items = pc.binary_join(pa.ListArray.from_arrays(ends.cast(pa.int32()), each), pa.scalar(b"", each.type))
        return _written(values, pc.if_else(pa.array(sizes > 0), _join(_varint(sizes), items, _byte(0)), _byte(0)))
    values = values.cast(_ARROW[kind])
    if kind == "string":
        text = values.cast(pa.large_string()).cast(pa.large_binary())
        return _join(_varint(pc.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)), text)
    if kind == "enum":
        values = pc.index_in(values, pa.array(schema["symbols"], pa.string()))
    if kind in ("int", "long", "enum"):
        return _written(values, _varint(values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)))
    dtype = {"float": "<f4", "double": "<f8", "boolean": "u1"}[kind]
    plain = values.fill_null(False if kind == "boolean" else 0).to_numpy(zero_copy_only=False).astype(dtype)
    return _written(values, _cells(plain.view("u1"), np.full(len(plain), plain.itemsize)))


def _decode(data: np.ndarray, at: np.ndarray, stop: np.ndarray, good: np.ndarray, schema: Any) -> tuple[pa.Array, np.ndarray]:
    """The value at each position and the positions behind it; unreadable rows leave ``good``."""
    kind, n = _kind(schema), len(at)
    if kind == "record":
        members = []
        for f in schema["fields"]:
            member, at = _decode(data, at, stop, good, f["type"])
            members.append(member)
        return pa.StructArray.from_arrays(members, fields=list(_arrow_type(schema))), at
    if kind == "union":
        branch, other = _other(schema)
        found, at = read_value(data, at, stop, good, Field("", "long"))
        found = found.to_numpy()
        good &= (found == 0) | (found == 1)
        rows = np.flatnonzero(good & (found == branch))
        fine, at = np.ones(len(rows), bool), at.copy()
        inner, at[rows] = _decode(data, at[rows], stop[rows], fine, other)
        good[rows] &= fine
        source = np.zeros(n, np.int64)
        source[rows] = np.arange(len(rows))
        present = np.zeros(n, bool)
        present[rows] = True
        return inner.take(pa.array(source, mask=~present)), at
    if kind == "array":
        items, owners, at = [pa.nulls(0, _arrow_type(schema["items"]))], [np.zeros(0, np.int64)], at.copy()
        rows = np.flatnonzero(good)
        while len(rows):  # a block of each row's array at a time; an empty one ends it
            fine = np.ones(len(rows), bool)
            count, at[rows] = read_value(data, at[rows], stop[rows], fine, Field("", "long"))
            count = count.to_numpy().copy()
            sized = np.flatnonzero(fine & (count < 0))  # such a block tells its length in bytes, too
            more = np.ones(len(sized), bool)
            _, at[rows[sized]] = read_value(data, at[rows[sized]], stop[rows[sized]], more, Field("", "long"))
            fine[sized] &= more
            count = np.abs(count)
            fine &= count <= stop[rows] - at[rows]
            good[rows] &= fine
            rows, count = rows[fine & (count > 0)], count[fine & (count > 0)]
            for i in range(count.max(initial=0)):
                now = rows[(count > i) & good[rows]]
                fine = np.ones(len(now), bool)
                item, at[now] = _decode(data, at[now], stop[now], fine, schema["items"])
                good[now] &= fine
                items.append(item)
                owners.append(now)
            rows = rows[good[rows]]
        owner = np.concatenate(owners)
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
        flat = pa.concat_arrays(items).take(pa.array(np.argsort(owner, kind="stable")))
        return pa.ListArray.from_arrays(pa.array(ends), flat), at
    return read_value(data, at, stop, good, Field("", kind, tuple(schema["symbols"]) if kind == "enum" else ()))


def decode(values: pa.Array, schema_id: int, schema: Any) -> pa.Array:
    """Values of framed records; NULL where a value has another frame or is not exactly one record."""
    data, start, stop, header, ids = framed_bodies(values)
    rows = np.flatnonzero(header & (ids == schema_id))
    good = np.ones(len(rows), bool)
    found, at = _decode(data, start[rows] + 5, stop[rows], good, schema)
    good &= at == stop[rows]
    source, fine = np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    source[rows], fine[rows] = np.arange(len(rows)), good
    return found.take(pa.array(source, mask=~fine))


def to_framed(value: Column, schema_id: int, schema: str) -> Column:
    """A struct as a framed record of an Avro JSON schema; NULL if a required member is missing."""
    parsed = json.loads(schema)

    @F.arrow_udf("binary")
    def write(values: pa.Array) -> pa.Array:
        return encode(values, parsed).cast(pa.binary())

    return framed(schema_id, write(value))


def from_framed(value: Column, schema_id: int, schema: str) -> Column:
    """The struct in a framed record; NULL for values with another schema id or a broken body."""
    parsed = json.loads(schema)

    @F.arrow_udf(spark_type(parsed))
    def read(values: pa.Array) -> pa.Array:
        return decode(values, schema_id, parsed)

    return read.asNondeterministic()(value)
