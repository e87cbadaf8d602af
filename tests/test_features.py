"""Calendar encodings, capacity rules and feature rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_dicts, frame, ts
from wattcast import schemas
from wattcast.functions import calendar as cal
from wattcast.functions import timeutil as tu
from wattcast.operators import capacity as cap
from wattcast.operators import features as feat
from wattcast.plans import views as jobs

FEATURE_SCHEMA = ("hourly timestamp, country_code string, net_balance double, "
                  + ", ".join(f"{c} double" for c in schemas.WEATHER_AVERAGES + schemas.GENERATION)
                  + ", renewable_share_percent double")


def feature_rows(spark, hours, gen=(100.0, 0.0, 100.0), zone="Z1"):
    s, off, on = gen
    return frame(spark, [(h, zone, 1.0, 10.0, 500.0, 100.0, 5.0, 50.0, 7.0, s, off, on, 0.1)
                         for h in hours], FEATURE_SCHEMA)


def capacity_rows(spark, rows):
    """rows of (snapshot time, zone, solar, offshore, onshore)."""
    ddl = ("time_stamp timestamp, country_code string, solar_generation_capacity double, "
           "wind_generation_off_capacity double, wind_generation_on_capacity double")
    return cap.snapshot_years(frame(spark, rows, ddl))


def test_cyclical_encoding(spark):
    df = spark.createDataFrame([(t,) for t in range(0, 37, 6)], "t int")
    out = df.select("t", *cal.cyclical(F.col("t"), 24, "h")).collect()
    by_t = {r["t"]: r for r in out}
    assert abs(by_t[0]["h_sin"]) < 1e-12 and by_t[0]["h_cos"] == 1.0
    assert by_t[6]["h_sin"] == 1.0 and abs(by_t[6]["h_cos"]) < 1e-12
    assert all(-1 <= r["h_sin"] <= 1 and -1 <= r["h_cos"] <= 1 for r in out)


@pytest.mark.parametrize("year", [2023, 2024])
def test_last_day_of_year_encodes_to_zero_one(spark, year):
    days = [dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
            for i in range(366 if year == 2024 else 365)]
    df = spark.createDataFrame([(d,) for d in days], "hourly timestamp")
    last = df.select("hourly", *cal.calendar_encoding("hourly")).orderBy(F.desc("hourly")).first()
    assert abs(last["day_of_year_sin"]) < 1e-9 and abs(last["day_of_year_cos"] - 1) < 1e-12


def test_calendar_is_independent_of_session_zone(spark, small_dir):
    before = sorted(tuple(r) for r in jobs.time_parts(spark, small_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted(tuple(r) for r in jobs.time_parts(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[3] for r in before] == [r[3] for r in after]
    assert len(before) == len(after)


def test_clock_change_days_have_23_and_25_hours(spark):
    df = spark.createDataFrame([(ts("2024-03-31 12:00"),), (ts("2024-10-27 12:00"),),
                                (ts("2024-06-01 12:00"),)], "time_stamp timestamp")
    out = df.select(tu.local_day_hours(tu.local_date("time_stamp")).alias("h")).collect()
    assert [r["h"] for r in out] == [23, 25, 24]


def _targets(spark, hours, gen, capacity):
    rows = feature_rows(spark, hours, gen)
    snap = capacity_rows(spark, capacity)
    joined = cap.capacity_by_year(rows, snap)
    return as_dicts(joined.select("hourly", *cap.target_columns()), ["hourly"])


def test_one_zero_capacity(spark):
    hours = [ts(f"2010-01-0{d} 12:00") for d in range(1, 6)]
    out = _targets(spark, hours, (100.0, 0.0, 100.0), [(ts("2010-01-01 00:00"), "Z1", 63000.0, 0.0, 58000.0)])
    assert all(r["wind_generation_off"] is None for r in out)
    assert all(r["renewable_total_capacity_factor"] is not None
               and r["renewable_total_capacity_factor"] <= 1 for r in out)


def test_unknown_capacity_is_left_out(spark):
    hours = [ts(f"2010-01-0{d} 12:00") for d in range(1, 4)]
    out = _targets(spark, hours, (100.0, 5000.0, 100.0), [(ts("2010-01-01 00:00"), "Z1", 1000.0, 0.0, 1000.0)])
    assert all(math.isclose(r["renewable_total_capacity_factor"], 0.1) for r in out)


def test_all_capacities_zero(spark):
    hours = [ts(f"2010-01-0{d} 12:00") for d in range(1, 6)]
    out = _targets(spark, hours, (100.0, 0.0, 100.0), [(ts("2010-01-01 00:00"), "Z1", 0.0, 0.0, 0.0)])
    assert all(r["renewable_total_capacity_factor"] is None for r in out)


def test_missing_reading_with_known_capacity_makes_total_null(spark):
    out = _targets(spark, [ts("2010-01-01 12:00")], (100.0, 100.0, None),
                   [(ts("2010-01-01 00:00"), "Z1", 1000.0, 1000.0, 1000.0)])
    assert out[0]["renewable_total_capacity_factor"] is None


def test_snapshot_year_is_central_european(spark):
    out = _targets(spark, [ts("2023-06-01 12:00")], (100.0, 0.0, 100.0),
                   [(ts("2022-12-31 23:00"), "Z1", 1000.0, 0.0, 1000.0)])
    assert math.isclose(out[0]["solar_generation"], 0.1)


def test_no_snapshot_gives_null_and_duplicates_fail(spark):
    out = _targets(spark, [ts("2023-06-01 12:00")], (100.0, 0.0, 100.0),
                   [(ts("2021-12-31 23:00"), "Z1", 1000.0, 0.0, 1000.0)])
    assert out[0]["solar_generation"] is None
    with pytest.raises(cap.DuplicateSnapshotError, match="Z1 2023"):
        _targets(spark, [ts("2023-06-01 12:00")], (100.0, 0.0, 100.0),
                 [(ts("2022-12-31 23:00"), "Z1", 1000.0, 0.0, 1000.0),
                  (ts("2023-01-01 00:00"), "Z1", 1000.0, 0.0, 1000.0)])


def test_rows_stay_aligned_after_shuffling(spark):
    hours = [ts("2010-01-01 00:00") + dt.timedelta(hours=i) for i in range(50)]
    rows = feature_rows(spark, hours).repartition(7).orderBy(F.rand(3))
    snap = capacity_rows(spark, [(ts("2010-01-01 00:00"), "Z1", 1000.0, 0.0, 1000.0)])
    out = feat.dataset(rows, snap, {"train": [2010]}).collect()
    assert len(out) == 50 and all(r["solar_generation"] == 0.1 for r in out)


def test_year_split_rejects_bad_ranges():
    with pytest.raises(ValueError):
        feat.check_splits({"train": [2020, 2022], "valid": [2022]})
    with pytest.raises(ValueError):
        feat.year_range([2024, 2020])
    with pytest.raises(ValueError):
        feat.year_range([2020, 2021, 2022])


def test_feature_matrix_order_and_nulls(spark):
    rows = feature_rows(spark, [ts("2024-01-01 00:00")]).withColumn("avg_cloud_cover", F.lit(None).cast("double"))
    out = feat.feature_matrix(rows).first()["features"]
    assert len(out) == 12 and out[8] is None and out[6] == 500.0 and out[11] == 7.0
