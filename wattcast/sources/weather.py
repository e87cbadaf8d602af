"""Landed weather responses to hourly site readings.

A response body is a JSON object whose ``hourly`` member holds parallel arrays:
``time`` (``YYYY-MM-DDTHH:MM`` in UTC) and one array per variable. Parsing is
JVM-side: ``try_parse_json`` checks that the body is strict JSON,
``from_json`` reads the members of ``hourly`` and then each array among them, so
that every array, known or not, can be checked against the length of ``time``, and
``inline(arrays_zip(...))`` turns the arrays into rows in one linear pass. A
response with a time or number that can't be read is set aside as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.functions import timeutil as tu
from wattcast.operators.latest import latest_by_key
from wattcast.schemas import WEATHER_VARIABLES

HOURLY_SCHEMA = "struct<hourly: map<string, string>>"


def checked_responses(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed ``hourly`` map and a rejection reason (NULL if usable)."""
    parsed = payloads.select(
        "response_id", "loc", "fetched_at",
        F.try_parse_json("payload").isNotNull().alias("_valid"),
        F.from_json("payload", HOURLY_SCHEMA).getField("hourly").alias("_members"))
    arrays = F.map_filter("_members", lambda _, text: text.startswith("["))
    parsed = parsed.select("response_id", "loc", "fetched_at", "_valid", F.transform_values(
        arrays, lambda _, text: F.from_json(text, "array<string>")).alias("_hourly"))
    hourly = F.col("_hourly")
    times = hourly.getItem("time")
    lengths_agree = F.forall(F.map_values(hourly), lambda arr: F.size(arr) == F.size(times))
    bad_time = F.exists(times, lambda t: t.isNotNull() & tu.try_parse_utc_minute(t).isNull())
    bad_number = F.lit(False)
    for name in WEATHER_VARIABLES:
        unread = F.exists(hourly.getItem(name), lambda v: v.isNotNull() & v.try_cast("double").isNull())
        bad_number = bad_number | F.coalesce(unread, F.lit(False))
    reason = (F.when(~F.col("_valid"), F.lit("invalid_json"))
               .when(hourly.isNull(), F.lit("no_hourly"))
               .when(times.isNull(), F.lit("no_time"))
               .when(~lengths_agree, F.lit("unequal_lengths"))
               .when(bad_time, F.lit("bad_time"))
               .when(bad_number, F.lit("bad_number")))
    return parsed.withColumn("reason", reason)


def quarantine(payloads: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Unusable responses with a reason: bad bodies, and sites missing from ``sites``."""
    return set_aside(checked_responses(payloads), sites)


def set_aside(checked: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """The same for responses that are parsed already."""
    bad = checked.where(F.col("reason").isNotNull()).select("response_id", "loc", "fetched_at", "reason")
    if sites is None:
        return bad
    good = checked.where(F.col("reason").isNull())
    unknown = good.join(sites.select("loc"), "loc", "left_anti").select(
        "response_id", "loc", "fetched_at", F.lit("unknown_site").alias("reason"))
    return bad.unionByName(unknown)


def _variable(hourly: Column, name: str) -> Column:
    times = hourly.getItem("time")
    filler = F.array_repeat(F.lit(None).cast("string"), F.size(times))
    return F.coalesce(hourly.getItem(name), filler).alias(name)


def weather_shred(payloads: DataFrame, keep: tuple[str, ...] = ("response_id", "loc")) -> DataFrame:
    """One row per hour of each usable response: the six variables, time read as UTC."""
    return shred_checked(checked_responses(payloads), keep)


def _hours() -> Column:
    """The hours of a usable response, as an array; NULL for others."""
    hourly = F.col("_hourly")
    zipped = F.arrays_zip(hourly.getItem("time").alias("time"),
                          *[_variable(hourly, v) for v in WEATHER_VARIABLES])
    # Gating the generator (rather than filtering first) keeps the parse in one
    # projection: a filter would be pushed below it and re-parse every body.
    return F.when(F.col("reason").isNull(), zipped)


def _typed(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    return rows.select(*keep, tu.parse_utc_minute("time").alias("time_stamp"),
                       *[F.col(v).cast("double").alias(v) for v in WEATHER_VARIABLES])


def shred_checked(checked: DataFrame, keep: tuple[str, ...] = ("response_id", "loc")) -> DataFrame:
    """The same for responses that are parsed already."""
    return _typed(checked.select(*keep, F.inline(_hours())), keep)


def shred_all(payloads: DataFrame) -> DataFrame:
    """Every response in one pass: a row for each hour, numbered by ``place``, with NULL values and place if it has none.

    So a response's ``reason`` stands beside its first or only row.
    """
    keep = ["response_id", "loc", "fetched_at", "reason"]
    rows = checked_responses(payloads).select(*keep, F.posexplode_outer(_hours()).alias("place", "_hour"))
    return _typed(rows.select(*keep, "place", "_hour.*"), [*keep, "place"])


def union_sites(shredded: DataFrame, sites: DataFrame) -> DataFrame:
    """Inland and offshore readings stacked by name.

    Inland rows keep their six variables and get ``wind_speed_10m_off`` NULL;
    offshore rows move their wind speed to ``wind_speed_10m_off``. Rows of
    unlisted sites drop out (inner join with the site list, broadcast by the
    planner from its file size).
    """
    tagged = shredded.join(sites.select("loc", "country_code", "offshore"), "loc", "inner")
    offshore = F.coalesce(F.col("offshore"), F.lit(False))
    inland_cols = [F.when(~offshore, F.col(v)).alias(v) for v in WEATHER_VARIABLES]
    off_wind = F.when(offshore, F.col("wind_speed_10m")).alias("wind_speed_10m_off")
    passthrough = [c for c in shredded.columns if c not in WEATHER_VARIABLES]
    return tagged.select(*passthrough, "country_code", *inland_cols, off_wind)


def weather_readings(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """The weather table: one row per (loc, time_stamp), latest response wins.

    Ties on ``fetched_at`` go to the larger ``response_id``.
    """
    shredded = weather_shred(payloads, keep=("response_id", "loc", "fetched_at"))
    stacked = union_sites(shredded, sites)
    values = ["country_code", *WEATHER_VARIABLES, "wind_speed_10m_off"]
    latest = latest_by_key(stacked, ["loc", "time_stamp"], ["fetched_at", "response_id"], values)
    return latest.select("time_stamp", "country_code", "loc", *WEATHER_VARIABLES,
                         "wind_speed_10m_off")
