"""Job-level behaviour: argument checks, catalog registration and the weather stream."""

from __future__ import annotations

import os
import shutil

import pytest

from wattcast.plans import models, storage
from wattcast.plans import views as jobs
from wattcast.sources.landed import read_landed, table_path
from wattcast.streaming import jobs as streams


def test_unknown_model_is_rejected_before_reading(spark):
    with pytest.raises(ValueError, match="unknown model type"):
        models.train_predict(spark, "/nonexistent/folder", "svm")
    with pytest.raises(ValueError):
        models.quantile_boosted_forecast(spark, "/nonexistent/folder", model_type="random_forest")


def test_reversed_or_empty_date_range_is_rejected(spark, small_dir):
    with pytest.raises(ValueError, match="date range"):
        storage.market_ingest(spark, small_dir, "2024-01-02", "2024-01-01")
    with pytest.raises(ValueError):
        storage.market_ingest(spark, small_dir, "2024-01-01", "2024-01-01")


def test_bad_year_lists_are_rejected(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.scan_years(spark, small_dir, [2024, 2020])
    with pytest.raises(ValueError):
        jobs.year_split(spark, small_dir, {"train": [2020, 2023], "test": [2023, 2024]})


def test_catalog_registers_tables_and_views(spark, small_dir, tmp_path):
    listed = storage.catalog_views(spark, small_dir, location=str(tmp_path / "cat"))
    names = {r["name"]: r["kind"] for r in listed.collect()}
    assert len(names) == 12 and names["v_forecast_features"] == "view" and names["ledger"] == "table"
    view_rows = sorted(map(tuple, spark.table("v_forecast_features").collect()))
    assert view_rows == sorted(map(tuple, jobs.forecast_features(spark, small_dir).collect()))
    again = storage.catalog_views(spark, small_dir, location=str(tmp_path / "cat"))
    assert again.count() == 12
    assert spark.table("entso_e_load").count() == jobs.load_normalize(spark, small_dir).count()


def test_weather_stream_quarantines_and_matches_batch(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    os.makedirs(landing)
    shutil.copy(table_path(small_dir, "weather_payloads"), landing / "weather_payloads.parquet")
    sites = read_landed(spark, small_dir, "weather_sites")
    store_dir, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    hourly = streams.hourly_weather_stream(spark, str(landing), sites, store_dir, ckpt)
    got = sorted(map(tuple, hourly.collect()))
    expected = sorted(map(tuple, jobs.hourly_weather(spark, small_dir).collect()))
    assert len(got) == len(expected)
    assert [r[:2] for r in got] == [r[:2] for r in expected]
    rerun = streams.hourly_weather_stream(spark, str(landing), sites, store_dir, ckpt)
    assert rerun.count() == len(expected)
    quarantined = spark.read.parquet(f"{store_dir}/weather_quarantine").count()
    bad = read_landed(spark, small_dir, "weather_payloads").count() - \
        jobs.weather_shred(spark, small_dir).select("response_id").distinct().count()
    assert quarantined >= bad > 0
