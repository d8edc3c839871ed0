"""Byte, text and JSON codecs on literal cases, including fixed wire bytes."""

import math
import struct

from pyspark.sql import functions as F

from eventflow.functions import binary as B
from eventflow.functions import json as J
from eventflow.functions.text import tokens, utf8_text
from eventflow.operators import avro
from eventflow.operators.changes import _label_and_reason


def test_big_endian_double_edge_values(spark):
    values = [1.5, -0.0, 0.0, 10.0, 10000.0, 1e300, -2.5e-310, 5e-324, float("inf"), float("-inf"),
              float("nan"), 123456789.125]
    df = spark.createDataFrame([(struct.pack(">d", v),) for v in values], "b binary")
    got = [r[0] for r in df.select(B.be_double(F.col("b"), 1)).collect()]
    for want, have in zip(values, got):
        if math.isnan(want):
            assert math.isnan(have)
        else:
            assert have == want and math.copysign(1, have) == math.copysign(1, want)


def test_documents_are_parsed_once_and_members_read_together(spark):
    texts = ['{"a": 1, "b": null, "a": 2}', '{"b": {"c": 1}}', "[1]", "null", "7", '{"a": 1} x', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse_exact(F.col("t")).alias("v"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("parse_json") + \
        df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    got = df.select(J.is_object(F.col("v")), J.members(F.col("v"), ["a", "b"]).alias("m")).select(
        "*", F.to_json(F.col("m.a")), F.to_json(F.col("m.b"))).collect()
    assert [(r[0], r[2], r[3]) for r in got] == [(True, "2", "null"), (True, None, '{"c":1}')] + [(False, None, None)] * 6


def test_doubles_read_their_bytes_once(spark):
    df = spark.createDataFrame([(struct.pack(">d", 1.5),)], "b binary").select(B.be_double(F.col("b")).alias("x"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("conv(") == 2  # one for each half


def test_little_endian_float(spark):
    values = [100.0, -5.0, 1e-40, 3.4e38, float("nan"), 9999.9999]
    df = spark.createDataFrame([(struct.pack("<f", v),) for v in values], "b binary")
    got = [r[0] for r in df.select(B.le_float(F.col("b"), 1)).collect()]
    for want, have in zip(values, got):
        want32 = struct.unpack("<f", struct.pack("<f", want))[0]
        assert (math.isnan(want32) and math.isnan(have)) or have == want32


def test_long_serde_and_avro_wire_bytes(spark):
    df = spark.createDataFrame([(3, "abc", 10, "ABC123", "Doe", 7305)],
                               "n long, s string, i int, u string, name string, dob int")
    row = df.select(
        B.be_int64_bytes(F.col("n")).alias("long"),
        F.concat(B.avro_string_bytes(F.col("s")), F.unhex(F.lit("0000c842")), B.avro_int_bytes(F.col("i"))).alias("order"),
        avro.encode_body({"userId": F.col("u"), "username": F.col("name"), "dateOfBirth": F.col("dob")},
                         [avro.Field("userId", "string"), avro.Field("username", "string"),
                          avro.Field("dateOfBirth", "int")]).alias("user"),
        avro.encode_body({"Color": F.lit("BLUE"), "ProductType": F.lit("TSHIRT"), "DesignType": F.lit("WARNING")},
                         [avro.Field("Color", "enum", ("GREEN", "BLUE", "PURPLE")),
                          avro.Field("ProductType", "enum", ("TSHIRT", "DESIGN")),
                          avro.Field("DesignType", "enum", ("NONE", "SUITCASE", "CAR", "WARNING"))]).alias("product"),
        B.framed(101, F.unhex(F.lit("00"))).alias("framed"),
    ).first()
    assert bytes(row["long"]).hex() == "0000000000000003"
    assert bytes(row["order"]).hex() == "066162630000c84214"
    assert bytes(row["user"]).hex() == "0c41424331323306446f659272"
    assert bytes(row["product"]).hex() == "020006"
    assert bytes(row["framed"]).hex() == "000000006500"


def test_varint_encoding_round_trip(spark):
    from tests.reference import read_varint
    values = [0, -1, 1, 63, -64, 64, 300, -300, 2 ** 31 - 1, -2 ** 31, 2 ** 40]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [bytes(r[0]) for r in df.select(B.avro_int_bytes(F.col("v"))).collect()]
    for v, b in zip(values, got):
        assert read_varint(b, 0, 10) == (v, len(b))


def test_framed_decoder_matches_reference(spark):
    from tests.reference import decode_order
    schemas = {101: [avro.Field("userId", "string"), avro.Field("totalAmount", "float"),
                     avro.Field("nbOfItems", "int")]}
    registry = {101: [("userId", "string"), ("totalAmount", "float"), ("nbOfItems", "int")]}
    body = bytes.fromhex("066162630000c84214")
    cases = [None, b"", b"\x01\x00\x00\x00\x65" + body, b"\x00\x00\x00\x03\xe7" + body,
             b"\x00\x00\x00\x00\x65" + body, b"\x00\x00\x00\x00\x65" + body + b"\x00",
             b"\x00\x00\x00\x00\x65" + body[:-1], b"\x00\x00\x00\x00\x65\x01",
             b"\x00\x00\x00\x00\x65\x04\xff\xfe\x00\x00\xc8\x42\x02"]
    df = spark.createDataFrame([(c,) for c in cases], "value binary")
    got = avro.decode_framed(df, "value", schemas, ["userId", "totalAmount", "nbOfItems"]).collect()
    for case, row in zip(cases, got):
        sid, fields, reason = decode_order(case, registry)
        assert row["reject_reason"] == reason, case
        if fields:
            assert row["userId"] == fields["userId"] and row["nbOfItems"] == fields["nbOfItems"]
            assert row["totalAmount"] == fields["totalAmount"]


def test_every_field_kind_has_fixed_bytes_and_reads_back(spark):
    fields = [avro.Field("flag", "boolean"), avro.Field("n", "long"), avro.Field("x", "float"),
              avro.Field("y", "double"), avro.Field("text", "string")]
    rows = [(True, 2 ** 62 + 1, 100.0, -0.0, "é"), (False, -2 ** 63, -5.5, 1e300, ""), (True, 2 ** 63 - 1, 0.0, 0.5, "ab")]
    df = spark.createDataFrame(rows, "flag boolean, n long, x float, y double, text string")
    names = [f.name for f in fields]
    framed = df.select(B.framed(7, avro.encode_body({n: F.col(n) for n in names}, fields)).alias("value"))
    written = [bytes(r.value) for r in framed.collect()]
    assert written[0].hex() == "0000000007" "01" "82808080808080808001" "0000c842" "0000000000000080" "04c3a9"
    # A NULL in the same batch must not cost the large numbers their last digits.
    back = avro.decode_framed(framed.unionByName(spark.createDataFrame([(None,)], "value binary")).coalesce(1),
                              "value", {7: fields}, names)
    got = back.where("reject_reason IS NULL").select(names).collect()
    assert [tuple(r) for r in got] == rows and math.copysign(1, got[0].y) == -1


def test_tokenizer_matches_java_split(spark):
    cases = {"Hello hello": ["hello", "hello"], "": [""], " ": [], " a": ["", "a"],
             "a  b": ["a", "", "b"], "a  ": ["a"], "A,b a\tb": ["a,b", "a\tb"], "a \n": ["a", "\n"],
             "ΣΑΣ ΟΔΟΣ": ["σας", "οδος"], "İ": ["i̇"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r[0]: list(r[1]) for r in df.select("line", tokens(F.col("line"))).collect()}
    assert got["ΣΑΣ ΟΔΟΣ"] == ["σας", "οδος"]
    for k, want in cases.items():
        if k != "ΣΑΣ ΟΔΟΣ":
            assert got[k] == want, k


def test_utf8_repair(spark):
    df = spark.createDataFrame([(b"a\xffb",), (b"ok",)], "b binary")
    assert [r[0] for r in df.select(utf8_text(F.col("b"))).collect()] == ["a�b", "ok"]


def test_bot_labels(spark):
    cases = {
        '{"bot":true}': "bot", '{"bot":"true"}': "bot", '{"bot":" true "}': "bot", '{"bot":1}': "bot",
        '{"bot":-2}': "bot", '{"bot":true} x': "bot", '{"bot":false,"bot":true}': "bot",
        '{"bot":false}': "non-bot", '{"bot":0}': "non-bot", '{"bot":null}': "non-bot",
        '{"bot":[true]}': "non-bot", '{"bot":"TRUE"}': "non-bot", '{"bot":"1"}': "non-bot",
        '{"bot":1.0}': "non-bot", '{"bot":1.5}': "non-bot",
        "{bad": "parse-error", "{'bot':true}": "parse-error",
        "{}": "no_bot_field", '{"Bot":true}': "no_bot_field", "null": "not_object", "[1]": "not_object",
        "": "blank", "  \n": "blank",
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    df = df.withColumn("loose", J.parse_first(F.col("text")))
    label, reason = _label_and_reason(F.col("text"), F.col("loose"))
    for text, lab, rea in df.select("text", label, reason).collect():
        assert (lab or rea) == cases[text], text
        assert (lab is None) != (rea is None)


def test_exact_json_object(spark):
    cases = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} x': False, '{"a":1}}': False,
             '{"a":1},{"b":2}': False, "[1]": True, "{bad": False, '{"a":1,"a":2}': True}
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r[0]: r[1] for r in df.select("text", J.parse_exact(F.col("text")).isNotNull()).collect()}
    assert got == cases
