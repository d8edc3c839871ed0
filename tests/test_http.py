"""The HTTP fetch and the polling stream with a made-up transport (no network)."""

from collections import Counter

from eventflow.operators.weather import parse_responses
from eventflow.session import run_folder
from eventflow.sources.http import fetch_by_key, key_table, poll_by_key

# Made-up responses: one good body per city, an error for an unknown one.
BODY = ('{"id":%d,"name":"%s","dt":1772432400,"weather":[{"id":800,"main":"Clear","description":"sky",'
        '"icon":"01d"}],"main":{"temp":280.5,"pressure":1012,"humidity":40,"temp_min":279,"temp_max":281}}')


def make_transport():
    body = BODY

    # Built inside a function so it travels to Python workers by value.
    def fake_transport(batch):
        statuses, bodies = [], []
        for q in batch["query"]:
            if q.startswith("Nowhere"):
                statuses.append(404)
                bodies.append('{"cod":"404"}')
            else:
                statuses.append(200)
                bodies.append(body % (len(q), q.split(",")[0]))
        return statuses, bodies

    return fake_transport


def test_fetch_by_key_one_request_per_city(spark):
    cities = spark.createDataFrame([("Town,aa",), ("Village,bb",), ("Nowhere,zz",)], "query string")
    got = {r.query: (r.status, r.body) for r in fetch_by_key(cities, make_transport(), tasks=2).collect()}
    assert got["Nowhere,zz"][0] == 404 and got["Town,aa"] == (200, BODY % (7, "Town"))


def run_rounds(cities, out, rounds):
    query = poll_by_key(cities, make_transport(), out, interval_seconds=1, tasks=2)
    while query.isActive and len(query.recentProgress) < rounds:
        query.awaitTermination(1)
    query.stop()


def test_restarted_poll_goes_on_with_the_next_round(spark):
    out = run_folder(spark, "poll-test")
    cities = key_table(spark, "Town, Village,Nowhere,")
    run_rounds(cities, out, 2)
    before = {r.poll_round for r in spark.read.parquet(f"{out}/responses").select("poll_round").collect()}
    run_rounds(cities, out, 1)
    raw = spark.read.parquet(f"{out}/responses")
    got = Counter((r.poll_round, r.query) for r in raw.collect())
    rounds = {r for r, _ in got}
    assert rounds == set(range(len(rounds))) and rounds > before
    assert len(got) == 3 * len(rounds) and set(got.values()) == {1}
    parsed = parse_responses(raw.withColumnRenamed("query", "city").withColumnRenamed("poll_round", "poll_id"))
    assert parsed.where("reject_reason IS NULL").count() == 2 * len(rounds)
