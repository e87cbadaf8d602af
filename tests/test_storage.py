"""Stored tables: appends by name, partition replacement, prediction store and streams."""

from __future__ import annotations

import hashlib
import json
import os
import shutil
import threading

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame, load_rows, ts
from wattcast import schemas
from wattcast.plans import storage
from wattcast.plans import views as jobs
from wattcast.sources import store, weather, weather_store
from wattcast.sources.landed import read_landed, table_path
from wattcast.streaming import jobs as streams
from wattcast.streaming import upsert


def _digest(folder: str) -> dict[str, str]:
    out = {}
    for root, _, files in os.walk(folder):
        for name in files:
            path = os.path.join(root, name)
            with open(path, "rb") as fh:
                out[os.path.relpath(path, folder)] = hashlib.sha256(fh.read()).hexdigest()
    return out


def test_append_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = frame(spark, [(ts("2024-01-01 00:00"), "Z1", 1.0, ts("2024-01-01 01:00"))], schemas.GRID_LOAD)
    store.append_by_name(rows, path, schemas.GRID_LOAD)
    store.append_by_name(rows.select("total_load", "fetched_at", "time_stamp", "country_code"), path,
                         schemas.GRID_LOAD)
    out = store.read_table(spark, path, schemas.GRID_LOAD).collect()
    assert len(out) == 2 and all(r["total_load"] == 1.0 and r["year"] == 2024 for r in out)
    with pytest.raises(ValueError):
        store.append_by_name(rows.drop("fetched_at"), path, schemas.GRID_LOAD)


def test_year_reload_touches_only_its_partition(spark, small_dir, tmp_path):
    path = str(tmp_path / "load")
    storage.store_load(spark, small_dir, path)
    before = {k: v for k, v in _digest(path).items() if not k.startswith("year=2024")}
    storage.reload_year(spark, small_dir, path, 2024)
    once = store.read_table(spark, path, schemas.ENTSO_E_LOAD).where("year = 2024").collect()
    storage.reload_year(spark, small_dir, path, 2024)
    twice = store.read_table(spark, path, schemas.ENTSO_E_LOAD).where("year = 2024").collect()
    after = {k: v for k, v in _digest(path).items() if not k.startswith("year=2024")}
    assert before == after
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    assert len(once) == jobs.load_normalize(spark, small_dir).where(F.year("time_stamp") == 2024).count()


def test_resaving_a_model_replaces_only_its_partition(spark, small_dir, tmp_path):
    path = str(tmp_path / "preds")
    preds = read_landed(spark, small_dir, "model_predictions")
    store.save_predictions(preds, path)
    others = {k: v for k, v in _digest(path).items() if not k.startswith("model=linear")}
    store.save_predictions(preds.where("model = 'linear'").withColumn("prediction", F.lit(0.0)), path)
    assert {k: v for k, v in _digest(path).items() if not k.startswith("model=linear")} == others
    back = store.load_predictions(spark, path, ["linear"])
    assert back.count() == preds.where("model = 'linear'").count()
    assert back.agg(F.max("prediction")).first()[0] == 0.0
    full = store.load_predictions(spark, path).where("model <> 'linear'")
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, preds.where("model <> 'linear'").collect()))


def _land_in_parts(spark, source, folder, parts: int) -> list[str]:
    """Split a landed table into delivery files by landing time."""
    rows = source.orderBy("fetched_at").collect()
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        tmp = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame(chunk, source.schema).coalesce(1).write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        paths.append((os.path.join(tmp, part), os.path.join(folder, "landing", f"grid_load-{i}.parquet")))
    return paths


def test_load_stream_survives_restarts(spark, small_dir, tmp_path):
    source = read_landed(spark, small_dir, "grid_load")
    os.makedirs(tmp_path / "landing")
    deliveries = _land_in_parts(spark, source, str(tmp_path), 3)
    landing = str(tmp_path / "landing")
    store_dir, checkpoint = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for src, dst in deliveries[:2]:
        shutil.copy(src, dst)
    streams.hourly_load_stream(spark, landing, store_dir, checkpoint, max_files=1)
    shutil.copy(*deliveries[2])
    hourly = streams.hourly_load_stream(spark, landing, store_dir, checkpoint, max_files=1)
    streams.hourly_load_stream(spark, landing, store_dir, checkpoint)
    expected = sorted(map(tuple, jobs.hourly_load(spark, small_dir).collect()))
    got = sorted(map(tuple, hourly.collect()))
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2] and (a[2] == b[2] or abs(a[2] - b[2]) < 1e-9)
    readings = streams.read_stored(spark, f"{store_dir}/load", schemas.ENTSO_E_LOAD).drop("month")
    assert sorted(map(tuple, readings.collect())) == sorted(map(tuple, jobs.load_normalize(spark, small_dir).collect()))


def test_grid_balance_stream_matches_batch_and_reruns(spark, small_dir, tmp_path):
    landings = {name: table_path(small_dir, name) for name in ("grid_load", "generation_mix", "border_flows")}
    landings = {k: v.replace(f"{k}.parquet", f"{k}*.parquet") for k, v in landings.items()}
    borders = read_landed(spark, small_dir, "zone_borders")
    store_dir, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    first = sorted(map(tuple, streams.grid_balance_stream(spark, landings, borders, store_dir, ckpt).collect()))
    again = sorted(map(tuple, streams.grid_balance_stream(spark, landings, borders, store_dir, ckpt).collect()))
    expected = sorted(map(tuple, jobs.grid_balance(spark, small_dir).collect()))
    assert first == again
    assert [r[:2] for r in first] == [r[:2] for r in expected]
    assert all(a[3] == b[3] or abs(a[3] - b[3]) < 1e-6 for a, b in zip(first, expected))


def test_grid_balance_merges_its_streams_side_by_side(spark, small_dir, tmp_path, monkeypatch):
    together, merge = threading.Barrier(3, timeout=60), streams.merge_batch

    def merge_together(*args):
        together.wait()
        return merge(*args)

    monkeypatch.setattr(streams, "merge_batch", merge_together)
    landings = {name: table_path(small_dir, name).replace(".parquet", "*.parquet") for name in ("grid_load", "generation_mix", "border_flows")}
    borders = read_landed(spark, small_dir, "zone_borders")
    assert streams.grid_balance_stream(spark, landings, borders, str(tmp_path / "store"), str(tmp_path / "ckpt")).count() > 0


def test_a_stop_before_the_switch_loses_nothing(spark, tmp_path, monkeypatch):
    path, keys, order = str(tmp_path / "load"), ["country_code", "time_stamp"], ["fetched_at", "total_load"]

    def merge(*rows):
        upsert.merge_batch(spark, load_rows(spark, rows), path, schemas.ENTSO_E_LOAD, keys, order)

    def loads():
        return sorted(r["total_load"] for r in upsert.read_stored(spark, path, schemas.ENTSO_E_LOAD).collect())

    def stop(*_):
        raise RuntimeError("stopped")

    first = ("2024-03-01 00:00", "Z1", 1.0, "2024-03-02 00:00")
    second = ("2024-03-01 01:00", "Z1", 2.0, "2024-03-02 00:00")
    merge(first)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(upsert, "_switch", stop)
        merge(second)
    assert loads() == [1.0]
    merge(second)
    assert loads() == [1.0, 2.0]


def test_replaced_versions_go_after_the_readers_grace(spark, tmp_path, monkeypatch):
    path, keys, order = str(tmp_path / "load"), ["country_code", "time_stamp"], ["fetched_at", "total_load"]

    def versions():
        return len(list(tmp_path.glob("load/rows/month=*/version=*")))

    for i in range(5):
        monkeypatch.setattr(upsert, "READERS_GRACE", 900.0 if i < 3 else 0.0)
        rows = [(f"2024-0{m}-01 0{i}:00", "Z1", float(i), "2024-05-02 00:00") for m in (3, 4)]
        upsert.merge_batch(spark, load_rows(spark, rows), path, schemas.ENTSO_E_LOAD, keys, order)
        assert versions() == (2 * (i + 1) if i < 3 else 2)
    assert upsert.read_stored(spark, path, schemas.ENTSO_E_LOAD).count() == 10


def test_a_month_is_not_scattered_over_small_files(spark, tmp_path):
    rows = load_rows(spark, [(f"2024-0{m}-01 {h:02d}:00", "Z1", 1.0, "2024-05-02 00:00") for m in (3, 4) for h in range(24)])
    stored = upsert.replace_months(spark, rows.repartition(8), str(tmp_path / "load"), "time_stamp")
    assert stored.count() == 48 and len(list(tmp_path.glob("load/rows/month=*/version=*/*.parquet"))) == 2


def response(number, site, hours, wind, landed="2024-01-05 00:00"):
    """A landed response with made-up wind speeds."""
    body = {"hourly": {"time": [f"2023-12-31T{h:02d}:00" for h in hours], "wind_speed_10m": [wind] * len(hours)}}
    return number, site, ts(landed), json.dumps(body)


def test_weather_ingest_parses_only_new_responses(spark, tmp_path):
    root = str(tmp_path / "weather")
    sites = frame(spark, [("A", "Z1", 1.0, 1.0, False)], schemas.WEATHER_SITES)
    more_sites = frame(spark, [("A", "Z1", 1.0, 1.0, False), ("B", "Z1", 1.0, 2.0, True)], schemas.WEATHER_SITES)
    landed = [response(1, "A", range(4), 5.0), response(2, "B", range(2), 7.0), (3, "A", ts("2024-01-05 00:00"), "{oops")]

    def ingest(rows, sites):
        return weather_store.ingest(spark, frame(spark, rows, schemas.WEATHER_PAYLOADS), sites, root)

    def winds():
        return sorted((r.loc, r.time_stamp.hour, r.wind_speed_10m, r.wind_speed_10m_off) for r in weather_store.readings(spark, root).collect())

    assert ingest(landed, sites) == 3
    assert {(r.response_id, r.reason) for r in weather_store.set_aside(spark, root).collect()} == {(2, "unknown_site"), (3, "invalid_json")}
    assert winds() == [("A", h, 5.0, None) for h in range(4)]
    # The old responses' bodies are gone, so parsing them again would show.
    blank = [(number, site, fetched, "") for number, site, fetched, _ in landed]
    assert ingest(blank, sites) == 0
    assert ingest([*blank, response(4, "A", [3, 4], 9.0, "2024-01-06 00:00"), response(5, "A", [0], 1.0, "2024-01-04 00:00")], sites) == 2
    assert winds() == [("A", h, v, None) for h, v in enumerate([5.0, 5.0, 5.0, 9.0, 9.0])]
    assert ingest(landed, more_sites) == 1
    assert winds()[5:] == [("B", h, None, 7.0) for h in range(2)]
    assert {r.response_id for r in weather_store.set_aside(spark, root).collect()} == {3}


def test_views_read_the_stored_weather(spark, small_dir, tmp_path):
    root = str(tmp_path / "ingested")
    storage.weather_ingest(spark, small_dir, root)
    stored = jobs.forecast_features(spark, small_dir, weather_root=root)
    assert "payload" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.forecast_features(spark, small_dir).collect()))


def test_weather_stream_parses_each_response_once(spark, tmp_path, monkeypatch):
    sites = frame(spark, [("A", "Z1", 1.0, 1.0, False)], schemas.WEATHER_SITES)
    # Made-up responses: a good one, one without hours, one of an unknown site, and a broken body.
    landed = [response(1, "A", range(3), 5.0), response(2, "A", [], 5.0), response(3, "B", range(2), 7.0), (4, "A", ts("2024-01-05 00:00"), "{oops")]
    frame(spark, landed, schemas.WEATHER_PAYLOADS).write.parquet(str(tmp_path / "landing"))
    parsed, checked_responses = [], weather.checked_responses
    monkeypatch.setattr(weather, "checked_responses", lambda batch: parsed.append(batch.count()) or checked_responses(batch))
    hourly = streams.hourly_weather_stream(spark, str(tmp_path / "landing"), sites, str(tmp_path / "store"), str(tmp_path / "ckpt"), max_files=100)
    assert parsed == [4] and [r.avg_wind_speed_10m for r in hourly.collect()] == [5.0] * 3
    bad = spark.read.parquet(str(tmp_path / "store" / "weather_quarantine")).collect()
    assert sorted((r.response_id, r.reason) for r in bad) == [(3, "unknown_site"), (4, "invalid_json")]
