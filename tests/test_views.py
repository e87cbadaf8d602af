"""Hand-computed cases for normalisation and the hourly views."""

from __future__ import annotations

import math

import pytest

from tests.helpers import as_dicts, frame, generation_rows, load_rows, ts
from wattcast import schemas
from wattcast.operators import views
from wattcast.sources import market, weather


def test_latest_delivery_wins_then_larger_value(spark):
    rows = load_rows(spark, [
        ("2024-01-01 00:00", "Z1", 100.0, "2024-01-01 01:00"),
        ("2024-01-01 00:00", "Z1", 90.0, "2024-01-02 01:00"),    # later revision wins
        ("2024-01-01 01:00", "Z1", None, "2024-01-01 02:00"),
        ("2024-01-01 01:00", "Z1", 50.0, "2024-01-01 02:00"),    # same landing: larger wins over NULL
        ("2024-01-01 02:00", "Z1", float("nan"), "2024-01-01 03:00"),  # NaN is missing
    ])
    out = as_dicts(market.load_normalize(rows), ["time_stamp"])
    assert [r["total_load"] for r in out] == [90.0, 50.0, None]


def test_hourly_mean_and_on_the_hour_generation(spark):
    load = market.load_normalize(load_rows(spark, [
        (f"2024-01-01 00:{m:02d}", "Z1", v, "2024-01-01 02:00")
        for m, v in [(0, 100.0), (15, 110.0), (30, 120.0), (45, 130.0)]]))
    gen = market.generation_normalize(generation_rows(spark, [
        ("2024-01-01 00:00", "Z1", "Solar", 10.0, "2024-01-01 02:00"),
        ("2024-01-01 00:00", "Z1", "Wind Onshore", 20.0, "2024-01-01 02:00"),
        ("2024-01-01 00:15", "Z1", "Solar", 20.0, "2024-01-01 02:00"),
        ("2024-01-01 00:15", "Z1", "Wind Onshore", 30.0, "2024-01-01 02:00"),
    ]))
    net = as_dicts(views.net_load(views.hourly_load(load), gen))
    assert len(net) == 1
    assert net[0]["avg_load_mw"] == 115.0
    assert net[0]["wind_generation_off"] == 0.0          # never reported by the zone
    assert net[0]["net_load_mw"] == 85.0


def test_technology_missing_at_one_time_is_null(spark):
    gen = market.generation_normalize(generation_rows(spark, [
        ("2024-01-01 00:00", "Z1", "Solar", 10.0, "2024-01-01 02:00"),
        ("2024-01-01 00:00", "Z1", "Wind Onshore", 20.0, "2024-01-01 02:00"),
        ("2024-01-01 01:00", "Z1", "Solar", 10.0, "2024-01-01 02:00"),
    ]))
    out = as_dicts(gen, ["time_stamp"])
    assert out[1]["wind_generation_on"] is None
    assert out[1]["wind_generation_off"] == 0.0


def test_grid_balance_counts_each_flow_once(spark):
    net = frame(spark, [(ts("2024-01-01 00:00"), "Z1", 115.0, 10.0, 0.0, 20.0, 85.0),
                        (ts("2024-01-01 01:00"), "Z1", 115.0, 10.0, 0.0, 20.0, 85.0)],
                "hourly timestamp, country_code string, avg_load_mw double, solar_generation double, "
                "wind_generation_off double, wind_generation_on double, net_load_mw double")
    flows = frame(spark, [(ts("2024-01-01 00:00"), "Z1", "Z2", 5.0), (ts("2024-01-01 00:00"), "Z1", "Z3", 10.0),
                          (ts("2024-01-01 00:15"), "Z1", "Z2", 99.0)], schemas.ENTSO_E_FLOWS)
    out = as_dicts(views.grid_balance(net, views.flow_total(flows)))
    assert out == [{"hourly": ts("2024-01-01 00:00").replace(tzinfo=None), "country_code": "Z1",
                    "avg_load_mw": 115.0, "net_balance": 70.0}]


def test_renewable_share_is_a_fraction_and_null_for_zero_load(spark):
    net = frame(spark, [(ts("2024-01-01 00:00"), "Z1", 120.0, 10.0, 0.0, 20.0, 90.0),
                        (ts("2024-01-01 01:00"), "Z1", 0.0, 10.0, 0.0, 20.0, -30.0)],
                "hourly timestamp, country_code string, avg_load_mw double, solar_generation double, "
                "wind_generation_off double, wind_generation_on double, net_load_mw double")
    out = as_dicts(views.renewable_share(net), ["hourly"])
    assert out[0]["renewable_share_percent"] == 0.25
    assert out[1]["renewable_share_percent"] is None


def test_hourly_weather_keeps_inland_and_offshore_apart(spark):
    rows = frame(spark, [
        (ts("2024-01-01 00:00"), "Z1", "a", None, None, None, None, 4.0, None, None),
        (ts("2024-01-01 00:00"), "Z1", "b", None, None, None, None, 6.0, None, None),
        (ts("2024-01-01 00:00"), "Z1", "sea", None, None, None, None, None, None, 20.0),
    ], schemas.METEO)
    out = as_dicts(views.hourly_weather(rows))[0]
    assert out["avg_wind_speed_10m"] == 5.0
    assert out["avg_wind_speed_10m_off"] == 20.0


def test_weather_payload_validation(spark):
    # Response bodies made up for the test, including broken ones.
    good = '{"hourly":{"time":["2024-01-01T00:00","2024-01-01T01:00"],"temperature_2m":[1.5,null],"wind_speed_10m":[3,4]}}'
    bodies = [(1, "a", ts("2024-01-02 00:00"), good),
              (2, "a", ts("2024-01-02 00:00"), good[:40]),
              (3, "a", ts("2024-01-02 00:00"), '{"error":true,"reason":"bad"}'),
              (4, "a", ts("2024-01-02 00:00"), '{"hourly":{"time":["2024-01-01T00:00"],"cloud_cover":[1,2]}}'),
              (5, "zz", ts("2024-01-03 00:00"), good)]
    payloads = frame(spark, bodies, schemas.WEATHER_PAYLOADS)
    sites = frame(spark, [("a", "Z1", 1.0, 2.0, False)], schemas.WEATHER_SITES)
    shred = as_dicts(weather.weather_shred(payloads), ["response_id", "time_stamp"])
    assert [r["response_id"] for r in shred] == [1, 1, 5, 5]
    assert shred[0]["temperature_2m"] == 1.5 and shred[1]["temperature_2m"] is None
    assert shred[0]["time_stamp"] == ts("2024-01-01 00:00").replace(tzinfo=None)
    reasons = {r["response_id"]: r["reason"] for r in weather.quarantine(payloads, sites).collect()}
    assert reasons == {2: "invalid_json", 3: "no_hourly", 4: "unequal_lengths", 5: "unknown_site"}


def test_weather_values_that_cannot_be_read(spark):
    # Bodies are made up for the test: a text member, a malformed number and a malformed time.
    good = '{"hourly": {"note": "text", "time": ["2024-01-01T00:00"], "cloud_cover": [7]}}'
    bodies = [good, good.replace("[7]", '["7x"]'), good.replace("T00:00", " noon")]
    rows = [(i, "a", ts("2024-01-02 00:00"), body) for i, body in enumerate(bodies)]
    payloads = frame(spark, rows, schemas.WEATHER_PAYLOADS)
    assert [(r.response_id, r.cloud_cover) for r in weather.weather_shred(payloads).collect()] == [(0, 7.0)]
    assert {r.response_id: r.reason for r in weather.quarantine(payloads).collect()} == {1: "bad_number", 2: "bad_time"}


def test_weather_latest_response_wins(spark):
    body = '{"hourly":{"time":["2024-01-01T00:00"],"wind_speed_10m":[%s]}}'
    payloads = frame(spark, [(1, "a", ts("2024-01-02 00:00"), body % 3),
                             (2, "a", ts("2024-01-03 00:00"), body % 7),
                             (3, "sea", ts("2024-01-02 00:00"), body % 9)], schemas.WEATHER_PAYLOADS)
    sites = frame(spark, [("a", "Z1", 1.0, 2.0, False), ("sea", "Z1", 1.0, 2.5, True)],
                  schemas.WEATHER_SITES)
    out = {r["loc"]: r for r in weather.weather_readings(payloads, sites).collect()}
    assert out["a"]["wind_speed_10m"] == 7.0 and out["a"]["wind_speed_10m_off"] is None
    assert out["sea"]["wind_speed_10m"] is None and out["sea"]["wind_speed_10m_off"] == 9.0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_views_do_not_depend_on_partitioning(spark, small_dir, partitions):
    from wattcast.plans.chain import Chain
    base = Chain(spark, small_dir).forecast_features
    expected = sorted(tuple(r) for r in base.collect())
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = sorted(tuple(r) for r in Chain(spark, small_dir).forecast_features.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12))


def test_hourly_means_take_all_readings_of_an_hour(spark):
    rows = generation_rows(spark, [(f"2024-01-01 0{h}:{m}", "Z1", "Solar", v, "2024-01-02 00:00")
                                   for h, m, v in ((0, "00", 1.0), (0, "15", 5.0), (0, "30", None), (1, "45", 7.0))])
    out = as_dicts(views.hourly_mean(market.generation_normalize(rows), ["solar_generation"]), ["time_stamp"])
    assert [r["solar_generation"] for r in out] == [3.0, 7.0]
