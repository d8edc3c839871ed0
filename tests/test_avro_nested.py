"""Nested Avro records: fixed bytes, round trips and broken bodies."""

import pyarrow as pa
import pytest

from eventflow.operators import avro_nested as N

SCHEMA = {"type": "record", "name": "R", "fields": [
    {"name": "s", "type": "string"},
    {"name": "items", "type": {"type": "array", "items": {"type": "record", "name": "I", "fields": [
        {"name": "n", "type": "long"}, {"name": "tags", "type": {"type": "array", "items": "string"}}]}}},
    {"name": "maybe", "type": ["null", {"type": "record", "name": "M", "fields": [
        {"name": "f", "type": ["null", "float"]}, {"name": "d", "type": "double"}, {"name": "b", "type": "boolean"}]}]},
    {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}},
    {"name": "i", "type": ["int", "null"]}]}

ROWS = [
    {"s": "", "items": [], "maybe": None, "e": "A", "i": None},
    {"s": "ß" * 70, "items": [{"n": -(2**63), "tags": ["x", ""]}, {"n": 2**63 - 1, "tags": []}],
     "maybe": {"f": None, "d": -0.5, "b": True}, "e": "B", "i": -2**31},
    {"s": "q", "items": [{"n": 63, "tags": []}] * 3 + [{"n": -64, "tags": ["y"] * 5}], "maybe": {"f": 1.5, "d": 2.0, "b": False}, "e": "A", "i": 64},
]


def framed(bodies):
    return pa.array([None if b is None else b"\0\0\0\0\7" + b for b in bodies], pa.binary())


def test_fixed_bytes_and_round_trip():
    body = N.encode(pa.array(ROWS, N._arrow_type(SCHEMA)), SCHEMA).to_pylist()
    assert body[0] == bytes.fromhex("00" "00" "00" "00" "02")
    assert body[2] == bytes.fromhex("0271" "08" "7e00" "7e00" "7e00" "7f0a" + "0279" * 5 + "00" "00"
                                    "02" "02" "0000c03f" "0000000000000040" "00" "00" "00" "8001")
    for rows in (body, body[1:], body[:0]):
        assert N.decode(framed(rows), 7, SCHEMA).to_pylist() == ROWS[len(ROWS) - len(rows):][:len(rows)]


def test_missing_required_members_and_unknown_symbols_are_not_written():
    bad = [None, {**ROWS[0], "s": None}, {**ROWS[0], "e": "C"}, {**ROWS[0], "items": [None]}, {**ROWS[0], "items": None}]
    assert N.encode(pa.array(bad, N._arrow_type(SCHEMA)), SCHEMA).to_pylist() == [None] * 5


def test_every_cut_or_lengthened_body_is_refused():
    body = N.encode(pa.array(ROWS, N._arrow_type(SCHEMA)), SCHEMA).to_pylist()
    broken = [b[:k] for b in body for k in range(len(b))] + [b + b"\0" for b in body]
    assert N.decode(framed(broken + [None]), 7, SCHEMA).null_count == len(broken) + 1
    assert N.decode(framed(body), 8, SCHEMA).null_count == 3


def test_blocks_that_tell_their_size():
    schema = {"type": "record", "name": "L", "fields": [{"name": "a", "type": {"type": "array", "items": "int"}}]}
    # Two blocks: the first of two items with its length in bytes, the second of one item.
    assert N.decode(framed([bytes.fromhex("03" "04" "0204" "02" "06" "00")]), 7, schema).to_pylist() == [{"a": [1, 2, 3]}]


@pytest.mark.parametrize("schema", [["null", "int", "string"], {"type": "map", "values": "int"}])
def test_other_types_are_refused(schema):
    with pytest.raises(ValueError):
        N.spark_type(schema)
