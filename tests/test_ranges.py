"""Windows that don't end on the hour, sessions outside UTC, emptied years and repeated ledger appends."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests.helpers import load_rows, ts
from wattcast import schemas
from wattcast.functions import timeutil as tu
from wattcast.plans import dataset, storage
from wattcast.sources.ledger import batch_report


def test_window_is_widened_to_whole_hours():
    start, end = ts("2024-03-01 10:15"), ts("2024-03-01 12:30")
    assert tu.whole_hours(start, end) == (ts("2024-03-01 10:00"), ts("2024-03-01 13:00"))
    assert tu.whole_hours(ts("2024-03-01 10:00"), ts("2024-03-01 12:00"))[1] == ts("2024-03-01 12:00")


def test_local_time_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = load_rows(spark, [("2024-07-01 10:00", "AA_1", 1.0, "2024-07-01 11:00")])
        assert rows.select(tu.local_time("time_stamp")).first()[0] == dt.datetime(2024, 7, 1, 12, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reload_empties_a_year_that_the_source_lost(spark, tmp_path):
    rows = [("2023-05-01 10:00", "AA_1", 1.0, "2024-07-01 11:00"), ("2024-05-01 10:00", "AA_1", 2.0, "2024-07-01 11:00")]
    load_rows(spark, rows).write.parquet(f"{tmp_path}/old/grid_load.parquet")
    load_rows(spark, rows[:1]).write.parquet(f"{tmp_path}/new/grid_load.parquet")
    stored = f"{tmp_path}/stored"
    storage.store_load(spark, f"{tmp_path}/old", stored)
    storage.reload_year(spark, f"{tmp_path}/new", stored, 2024)
    assert [r.year for r in spark.read.parquet(stored).collect()] == [2023]


def test_row_that_is_repeated_and_stored_counts_once(spark):
    row = {f.name: None for f in schemas.LEDGER.fields} | {
        "time_stamp": ts("2024-05-01 10:00"), "country_code": "AA_1", "model": "linear", "solar_generation_pred": 1.0,
        "wind_generation_off_pred": 0.0, "wind_generation_on_pred": 1.0}
    values = tuple(row[f.name] for f in schemas.LEDGER.fields)
    rows = spark.createDataFrame([values, values], schemas.LEDGER)
    assert batch_report(rows, rows.limit(1)).first().n_violations == 2


def test_positions_are_added_to_sequences(spark, small_dir):
    key = ["country_code", "split", "hourly"]
    plain = dataset.sequences(spark, small_dir).orderBy(*key).first()
    encoded = dataset.positional_encoding(spark, small_dir).orderBy(*key).first()
    for k, row in enumerate(plain.inputs):
        for j, x in enumerate(row):
            angle = k / 10000 ** ((j - j % 2) / 12)
            expected = None if x is None else x + (np.cos(angle) if j % 2 else np.sin(angle))
            assert (encoded.encoded[k][j] is None) if expected is None else abs(encoded.encoded[k][j] - expected) < 1e-9
