"""Weather response acceptance on literal bodies."""

import datetime as dt

from eventflow.operators.weather import parse_responses


def _body(pressure='1012', wind=',"wind":{"speed":4.5,"deg":90}', weather='[{"id":800,"main":"Clear","description":"sky","icon":"01d"}]', main=True):
    main_part = f',"main":{{"temp":271.5,"pressure":{pressure},"humidity":40,"temp_min":265.25,"temp_max":305.75}}' if main else ""
    return '{"id":7,"name":"Town","dt":1772432400,"weather":' + weather + main_part + wind + ',"extra":1}'


def test_acceptance_rules(spark):
    cases = [
        (1, 200, _body(), None),
        (2, 200, _body(pressure="1012.0"), None),
        (3, 200, _body(pressure='"1012"'), None),
        (4, 200, _body(pressure="1012.5"), "bad_number"),
        (5, 200, _body(wind=""), None),
        (6, 200, _body(wind=',"wind":{"speed":1.5}'), None),
        (7, 200, _body(main=False), "missing_field"),
        (8, 404, '{"cod":"404"}', "http_status"),
        (9, 200, _body()[:-5], "bad_json"),
        (10, 200, _body(weather="[]"), None),
        (11, 200, _body(weather='[{"id":1,"main":"x"}]'), "missing_field"),
        (12, 200, "<html>", "bad_json"),
    ]
    df = spark.createDataFrame([(i, s, b) for i, s, b, _ in cases], "poll_id long, status int, body string")
    got = {r.poll_id: r for r in parse_responses(df).collect()}
    for i, _, _, reason in cases:
        assert got[i].reject_reason == reason, i
    assert got[2].pressure == 1012 and got[3].pressure == 1012
    assert got[5].wind is None and got[6].wind.deg is None and got[6].wind.speed == 1.5
    assert got[1].observed_at == dt.datetime(2026, 3, 2, 6, 20)
    assert got[10].weather == []


def test_reasons_match_reference(spark, sf001, odd):
    from eventflow.plans import weather as W
    from tests.reference import rows, weather_reason
    for folder in (sf001, odd):
        want = {r["poll_id"]: weather_reason(r["status"], r["body"]) for r in rows(folder, "weather_polls")}
        got = {r.poll_id: r.reject_reason for r in W.parse_weather_responses(spark, folder).collect()}
        assert got == want


def test_weather_reports(spark, sf001):
    import json
    from collections import Counter, defaultdict

    from eventflow.plans import weather as W
    from tests.reference import rows, weather_reason
    accepted = [r for r in rows(sf001, "weather_polls") if weather_reason(r["status"], r["body"]) is None]
    readings = defaultdict(list)
    conditions, condition_polls = Counter(), defaultdict(set)
    for r in accepted:
        doc = json.loads(r["body"])
        if doc.get("dt") is not None:
            readings[(int(float(doc["id"])), int(doc["dt"]))].append(r)
        for e in doc["weather"]:
            conditions[(int(float(e["id"])), e["main"])] += 1
            condition_polls[(int(float(e["id"])), e["main"])].add(r["poll_id"])
    got = W.weather_distinct_readings(spark, sf001).collect()
    assert len(got) == len(readings)
    for g in got:
        group = readings[(g.city_id, int(g.observed_at.replace(tzinfo=dt.timezone.utc).timestamp()))]
        first = min(group, key=lambda r: (r["requested_at"], r["poll_id"]))
        assert g.poll_id == first["poll_id"] and g.polls == len(group)
        assert g.variants == len({r["body"] for r in group})
    got = {(g.condition_id, g.main): (g.occurrences, g.polls) for g in W.weather_condition_counts(spark, sf001).collect()}
    assert got == {k: (v, len(condition_polls[k])) for k, v in conditions.items()}
    latest = {}
    for r in accepted:
        doc = json.loads(r["body"])
        key = (doc.get("dt") is not None, doc.get("dt") or 0, r["requested_at"], r["poll_id"])
        cid = int(float(doc["id"]))
        if cid not in latest or key > latest[cid][0]:
            latest[cid] = (key, r["poll_id"])
    got = {g.city_id: g.poll_id for g in W.weather_latest_by_city(spark, sf001).collect()}
    assert got == {k: v[1] for k, v in latest.items()}


def test_ingest_and_error_rates(spark, odd):
    import json
    from collections import Counter

    from eventflow.plans import weather as W
    from tests.reference import rows, weather_reason
    polls = rows(odd, "weather_polls")
    good = {r["poll_id"]: json.loads(r["body"]) for r in polls if weather_reason(r["status"], r["body"]) is None}
    got = {r.poll_id: r for r in W.weather_ingest(spark, odd).collect()}
    assert set(got) == set(good)
    for poll, doc in good.items():
        r = got[poll]
        assert (r.id, r.name) == (int(float(doc["id"])), doc["name"])
        assert [(w.id, w.main, w.description, w.icon) for w in r.weather] == [
            (int(float(w["id"])), w["main"], w["description"], w["icon"]) for w in doc["weather"]]
        assert (r.main.pressure, r.main.humidity) == (int(float(doc["main"]["pressure"])), int(float(doc["main"]["humidity"])))
        assert abs(r.main.temp - float(doc["main"]["temp"])) < 1e-3 and (r.wind is None) == (doc.get("wind") is None)

    want = Counter()
    for r in polls:
        key = r["task_id"], r["city"]
        want[(*key, "polls")] += 1
        want[(*key, "accepted" if r["poll_id"] in good else "http_errors" if r["status"] != 200 else "rejected_bodies")] += 1
    for r in W.weather_error_rates(spark, odd).collect():
        for name in ("polls", "accepted", "http_errors", "rejected_bodies"):
            assert r[name] == want.pop((r.task_id, r.city, name), 0)
    assert not want
