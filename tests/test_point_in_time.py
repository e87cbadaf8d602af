"""Features as known when a forecast was issued."""

from __future__ import annotations

import datetime as dt
import random

from tests.helpers import generation_rows, load_rows, ts
from wattcast.operators import point_in_time as pit
from wattcast.operators import views
from wattcast.sources import market

DAY = dt.timedelta(days=1)
HOUR = dt.timedelta(hours=1)


def features(spark, loads, generation=()):
    loads = load_rows(spark, loads)
    rows = pit.point_in_time_features(views.hourly_load(market.load_normalize(loads)), loads, generation_rows(spark, generation))
    return {(r.country_code, r.hourly.replace(tzinfo=dt.timezone.utc)): r.asDict() for r in rows.collect()}


def text(instant):
    return instant.strftime("%Y-%m-%d %H:%M")


def test_a_later_delivery_changes_only_the_actual_load(spark):
    start = ts("2024-01-01 00:00")
    loads = [(text(start + h * HOUR), "Z1", 100.0 + h, text(start + (h + 2) * HOUR)) for h in range(240)]
    sun = [(text(start + h * HOUR), "Z1", "Solar", float(h), text(start + (h + 2) * HOUR)) for h in range(240)]
    before = features(spark, loads, sun)
    target = start + 200 * HOUR
    late = target - DAY + dt.timedelta(minutes=1)
    revised = [(text(start + h * HOUR), "Z1", 9999.0, text(late)) for h in (32, 152, 174)]
    revised.append((text(target), "Z1", 9999.0, text(target + DAY)))
    after = features(spark, [*loads, *revised], [*sun, (text(start + 152 * HOUR), "Z1", "Solar", 7777.0, text(late))])
    row = before["Z1", target]
    assert (row["load_48h"], row["load_168h"], row["solar_48h"], row["wind_on_48h"]) == (252.0, 132.0, 152.0, None)
    assert row["last_load_mw"] == 274.0 and row["last_load_at"].replace(tzinfo=dt.timezone.utc) == start + 174 * HOUR
    assert after["Z1", target] == row | {"actual_load_mw": 9999.0}
    assert after["Z1", target + HOUR]["load_168h"] == before["Z1", target + HOUR]["load_168h"]
    assert after["Z1", target + HOUR]["last_load_mw"] == 275.0


def test_latest_known_load_with_withdrawn_values(spark, monkeypatch):
    monkeypatch.setattr(pit, "BLOCK_HOURS", 17)
    rng, start = random.Random(4), ts("2024-03-30 00:00")
    loads = set()
    for h in range(0, 150):
        for _ in range(rng.choice([1, 1, 2, 4])):
            value = rng.choice([None, float("nan"), float(h), h + 0.5])
            landed = start + dt.timedelta(minutes=30 * rng.randint(2 * h, 2 * h + 90))
            loads.add((text(start + h * HOUR), rng.choice(["Z1", "Z2"]), value, text(landed)))
    loads = sorted(loads, key=str)
    found = features(spark, [*loads, *loads[:20]])
    for (zone, hour), row in found.items():
        latest = {}
        for at, own, value, landed in loads:
            if own == zone and ts(landed) <= hour - DAY:
                value = None if value is None or value != value else value
                latest[at] = max(latest.get(at, ("",)), (landed, value is not None, value or 0.0))
        known = {at: v[2] for at, v in latest.items() if v[1]}
        at = max(known, default=None)
        assert row["last_load_mw"] == known.get(at), (zone, hour)
        assert (row["last_load_at"] and text(row["last_load_at"])) == at
