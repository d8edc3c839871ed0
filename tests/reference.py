"""Plain-Python statements of what the jobs compute, used as test oracles."""

from __future__ import annotations

import json
import struct

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_records(folder: str, table: str) -> list[dict]:
    seen = {}
    for r in rows(folder, table):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def tokens(line: str) -> list[str]:
    low = line.lower()
    if low == "":
        return [""]
    stripped = low.rstrip(" ")
    if stripped == "":
        return []
    return stripped.split(" ")


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def first_json_value(text: str):
    """(ok, value) for the first JSON value of ``text``; trailing text ignored."""
    dec = json.JSONDecoder(parse_constant=_no_constants)
    s = text.lstrip(" \t\r\n")
    try:
        value, _ = dec.raw_decode(s)
    except (ValueError, _Reject):
        return False, None
    return True, value


def exact_json_value(text: str):
    ok, value = first_json_value(text)
    if not ok:
        return False, None
    try:
        json.loads(text, parse_constant=_no_constants)
    except (ValueError, _Reject):
        return False, None
    return True, value


def bot_label(value: bytes | None):
    """(label, reject_reason) of a change record value."""
    if value is None:
        return None, "null_value"
    text = value.decode("utf-8", "replace")
    if text.strip(" \t\r\n\x0b\x0c") == "":
        return None, "blank"
    ok, doc = first_json_value(text)
    if not ok:
        return "parse-error", None
    if not isinstance(doc, dict):
        return None, "not_object"
    if "bot" not in doc:
        return None, "no_bot_field"
    b = doc["bot"]
    if b is True:
        return "bot", None
    if isinstance(b, int) and not isinstance(b, bool) and b != 0:
        return "bot", None
    if isinstance(b, str) and b.strip("".join(chr(c) for c in range(0x21))) == "true":
        return "bot", None
    return "non-bot", None


def read_varint(buf: bytes, i: int, max_bytes: int):
    value = shift = 0
    for _ in range(max_bytes):
        if i >= len(buf):
            return None, i
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (value >> 1) ^ -(value & 1), i
    return None, i


def decode_order(value: bytes | None, registry: dict[int, list[tuple[str, str]]]):
    """(schema_id, fields or None, reject_reason) of a framed payment value."""
    if value is None:
        return None, None, "null_value"
    if len(value) < 5 or value[0] != 0:
        return None, None, "bad_header"
    sid = struct.unpack(">i", value[1:5])[0]
    if sid not in registry:
        return sid, None, "unknown_schema"
    i, out = 5, {}
    for name, kind in registry[sid]:
        if kind == "string":
            n, i = read_varint(value, i, 10)
            if n is None or n < 0 or i + n > len(value):
                return sid, None, "bad_body"
            try:
                out[name] = value[i:i + n].decode("utf-8")
            except UnicodeDecodeError:
                return sid, None, "bad_body"
            i += n
        elif kind == "int":
            n, i = read_varint(value, i, 5)
            if n is None or not -2 ** 31 <= n < 2 ** 31:
                return sid, None, "bad_body"
            out[name] = n
        elif kind == "float":
            if i + 4 > len(value):
                return sid, None, "bad_body"
            out[name] = struct.unpack("<f", value[i:i + 4])[0]
            i += 4
    if i != len(value):
        return sid, None, "bad_body"
    return sid, out, None


def payment_registry(folder: str) -> dict[int, list[tuple[str, str]]]:
    reg = {}
    for r in rows(folder, "avro_schemas"):
        if r["subject"] == "payments-value":
            reg[r["schema_id"]] = [(f["name"], f["type"]) for f in json.loads(r["schema"])["fields"]]
    return reg


def _weather_number(v, whole):
    """(present, readable value) of a number that may be a numeric string."""
    if v is None:
        return False, None
    if isinstance(v, bool):
        return True, None
    if isinstance(v, (int, float)):
        num = v
    elif isinstance(v, str):
        try:
            num = float(v.strip()) if v.strip() == v else None
        except ValueError:
            num = None
        if num is None:
            return True, None
    else:
        return True, None
    if whole and num != int(num):
        return True, None
    return True, num


def weather_reason(status: int, body: str):
    """Reject reason of one stored weather response (None when accepted)."""
    if status != 200:
        return "http_status"
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except (ValueError, _Reject):
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    main = doc.get("main")
    weather = doc.get("weather")
    required = [doc.get("id"), doc.get("name"), weather, main]
    if any(v is None for v in required) or not isinstance(main, dict) or not isinstance(weather, list):
        return "missing_field"
    if any(main.get(k) is None for k in ("temp", "pressure", "humidity", "temp_min", "temp_max")):
        return "missing_field"
    for e in weather:
        if not isinstance(e, dict) or any(e.get(k) is None for k in ("id", "main", "description", "icon")):
            return "missing_field"
    checks = [(doc.get("id"), True), (main["temp"], False), (main["pressure"], True), (main["humidity"], True),
              (main["temp_min"], False), (main["temp_max"], False), (doc.get("dt"), True)]
    checks += [(e["id"], True) for e in weather]
    wind = doc.get("wind")
    if isinstance(wind, dict):
        checks += [(wind.get("speed"), False), (wind.get("deg"), True)]
    for v, whole in checks:
        present, num = _weather_number(v, whole)
        if present and num is None:
            return "bad_number"
    return None
