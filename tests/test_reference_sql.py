"""Queries with a reference SQL statement, compared with DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from eventflow.plans import payments, state_orders, topics, tracking

CASES = [
    (topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topics.archive_duplicates, topics.ARCHIVE_DUPLICATES_SQL),
    (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    (topics.consumer_lag, topics.CONSUMER_LAG_SQL),
    (payments.payment_retry_copies, payments.PAYMENT_RETRY_COPIES_SQL),
    (state_orders.orders_per_state, state_orders.ORDERS_PER_STATE_SQL),
    (state_orders.state_key_quality, state_orders.STATE_KEY_QUALITY_SQL),
    (state_orders.compact_state_topic, state_orders.COMPACT_STATE_TOPIC_SQL),
    (state_orders.replay_from_time, state_orders.REPLAY_FROM_TIME_SQL),
    (tracking.tracking_daily_active_users, tracking.TRACKING_DAILY_ACTIVE_USERS_SQL),
    (tracking.tracking_contract_rejects, tracking.TRACKING_CONTRACT_REJECTS_SQL),
    (tracking.tracking_user_profiles, tracking.TRACKING_USER_PROFILES_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, bytes) else (False, "b", x) for x in row)


def duck(folder, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return [tuple(_norm(r[names.index(c)]) for c in columns) for r in rel.fetchall()]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, query, sql, folder, request):
    path = request.getfixturevalue(folder)
    df = query(spark, path)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    want = sorted(duck(path, sql, df.columns), key=_key)
    assert got == want
