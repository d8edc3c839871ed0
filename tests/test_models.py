"""Model-style jobs on small tables the tests build (made-up rows)."""

import datetime as dt
import json
import struct

from eventflow.plans import payments, state_orders
from eventflow.session import run_folder

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _zigzag_varint(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _order(user, amount, items):
    u = user.encode()
    body = _zigzag_varint(len(u)) + u + struct.pack("<f", amount) + _zigzag_varint(items)
    return b"\x00" + struct.pack(">i", 101) + body


def _registry(spark, folder):
    schema = {"type": "record", "name": "Order", "fields": [
        {"name": "userId", "type": "string"}, {"name": "totalAmount", "type": "float"},
        {"name": "nbOfItems", "type": "int"}]}
    spark.createDataFrame([(101, "payments-value", 1, json.dumps(schema))],
                          "schema_id int, subject string, version int, schema string") \
        .write.parquet(f"{folder}/avro_schemas.parquet")


def _envelope(spark, rows, folder, table, topic):
    spark.createDataFrame(
        [(k, v, topic, p, o, T0 + dt.timedelta(minutes=o), 0) for (k, v, p, o) in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int").write.parquet(f"{folder}/{table}.parquet")


def test_anomaly_score_flags_outlier(spark):
    folder = run_folder(spark, "made-up-payments")
    _registry(spark, folder)
    # Made-up payments: a steady user, one huge payment by that user, and a
    # newcomer with a single ordinary payment.
    rows = [(b"T%d" % i, _order("steady", 20.0 + (i % 5), 2), 0, i) for i in range(40)]
    rows.append((b"T99", _order("steady", 9000.0, 2), 0, 40))
    rows.append((b"T100", _order("new", 25.0, 2), 0, 41))
    _envelope(spark, rows, folder, "payment_records", "payments")
    scores = {r.offset: (r.anomaly_score, r.is_anomaly) for r in payments.payment_anomaly_model(spark, folder).collect()}
    assert len(scores) == 42
    assert scores[40][1] is True
    assert all(not flag for off, (_, flag) in scores.items() if off < 40)
    assert scores[40][0] > max(s for off, (s, _) in scores.items() if off != 40)


def test_forecast_repeats_a_stable_daily_profile(spark):
    folder = run_folder(spark, "made-up-orders")
    # Made-up orders: every day, state CA has 3 orders at 09:00 and 1 at 17:00.
    rows, offset = [], 0
    for day in range(7):
        for hour, n in ((9, 3), (17, 1)):
            for _ in range(n):
                ts_offset = day * 1440 + hour * 60
                rows.append((b"CA", struct.pack(">d", 100.0), 0, ts_offset + offset % 7))
                offset += 1
    _envelope(spark, rows, folder, "state_amounts", "state-orders")
    got = {(r.state, r.forecast_hour.hour): r.orders_forecast
           for r in state_orders.state_amount_forecast(spark, folder).collect()}
    assert abs(got[("CA", 9)] - 3.0) < 1e-9 and abs(got[("CA", 17)] - 1.0) < 1e-9
