"""Day-ahead features from what had landed when the forecast was issued.

Each row has two times: the hour it describes and the instant at which its
forecast is issued. A reading counts with the delivery that was the latest at
that instant, so later deliveries and revisions never leak into a feature.

For a fixed lag both times are bound to the reading's own hour. Those features
are plain aggregates whose hour is shifted before an equality join. The latest
known load is a lookup over both times. A reading is known for good from the
delivery after its last missing value on, so the latest of those readings is a
running maximum over issue times; it runs within blocks of a month and starts
from the maximum of all earlier blocks, so a zone is never sorted as a whole.
Values that a later delivery withdraws are known for a while only. They are few,
and each is compared with the issue times of the blocks it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattcast.functions.nulls import nan_to_null
from wattcast.functions.timeutil import MICROS_PER_HOUR, micros
from wattcast.sources.market import GENERATION_MEASURE

ISSUED_BEFORE = 24
LAGS = (48, 168)
BLOCK_HOURS = 24 * 30
TECHNOLOGIES = {"Solar": "solar_48h", "Wind Onshore": "wind_on_48h", "Wind Offshore": "wind_off_48h"}


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970 up to ``ts``."""
    return F.floor((micros(ts) - F.pmod(micros(ts), F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR)


def landed_hour(ts: Column | str) -> Column:
    """The first whole hour at which something that landed at ``ts`` is known."""
    return F.floor((micros(ts) + F.pmod(-micros(ts), F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR)


def hour_start(number: Column | str) -> Column:
    return F.timestamp_micros((F.col(number) if isinstance(number, str) else number) * MICROS_PER_HOUR)


def known_at(lag: int, value: str) -> Column:
    """The latest delivery of a reading that a forecast for ``lag`` hours later can use."""
    in_time = landed_hour("fetched_at") <= hour_number("time_stamp") + lag - ISSUED_BEFORE
    return F.max(F.when(in_time, F.struct("fetched_at", value)))[value]


def load_versions(grid_load: DataFrame) -> DataFrame:
    """Per reading: what each lag can use, all deliveries in order, and since when a value is known for good."""
    rows = grid_load.select("country_code", "time_stamp", "fetched_at", nan_to_null("total_load").alias("total_load"))
    readings = rows.groupBy("country_code", "time_stamp").agg(
        *[known_at(lag, "total_load").alias(f"load_{lag}h") for lag in LAGS],
        F.sort_array(F.collect_set(F.struct("fetched_at", "total_load"))).alias("versions"))
    withdrawn = F.array_max(F.transform("versions", lambda v, i: F.when(v["total_load"].isNull(), i + 1)))
    readings = readings.withColumn("withdrawn", F.coalesce(withdrawn, F.lit(0)))
    return readings.withColumn("for_good", landed_hour(F.get("versions", F.col("withdrawn"))["fetched_at"]))


def for_a_while(readings: DataFrame) -> DataFrame:
    """(country_code, time_stamp, since, until): issue hours at which a value was known that is withdrawn later."""
    spans = F.transform(F.slice("versions", F.lit(1), F.col("withdrawn")), lambda v, i: F.struct(
        v["total_load"].alias("total_load"), landed_hour(v["fetched_at"]).alias("since"),
        landed_hour(F.get("versions", i + 1)["fetched_at"]).alias("until")))
    rows = readings.where("withdrawn > 1").select("country_code", "time_stamp", F.inline(spans))
    return rows.where("total_load IS NOT NULL AND since < until").drop("total_load")


def latest_known(readings: DataFrame, issues: DataFrame) -> DataFrame:
    """(country_code, issued, last_load_at): the latest reading with a known load at each issue hour."""
    steps = readings.where("for_good IS NOT NULL").select("country_code", F.col("for_good").alias("issued"),
                                                           F.col("time_stamp").alias("latest"), F.lit(False).alias("asked"))
    both = steps.unionAll(issues.select("country_code", "issued", F.lit(None).cast("timestamp"), F.lit(True)))
    both = both.groupBy("country_code", "issued").agg(F.max("latest").alias("latest"), F.max("asked").alias("asked"))
    both = both.withColumn("block", F.floor(F.col("issued") / BLOCK_HOURS))
    # One row per zone and month.
    blocks = both.groupBy("country_code", "block").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("country_code").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("country_code", "block", F.max("latest").over(earlier).alias("before"))
    so_far = Window.partitionBy("country_code", "block").orderBy("issued").rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("latest", F.max("latest").over(so_far)).where("asked").join(blocks, ["country_code", "block"])
    known = known.select("country_code", "block", "issued", F.greatest("latest", "before").alias("latest"))

    spans = for_a_while(readings).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("since") / BLOCK_HOURS), F.floor((F.col("until") - 1) / BLOCK_HOURS))))
    spans = spans.join(blocks, ["country_code", "block"]).where("before IS NULL OR before < time_stamp")
    passing = known.join(spans.drop("before"), ["country_code", "block"]).where("issued >= since AND issued < until")
    passing = passing.groupBy("country_code", "issued").agg(F.max("time_stamp").alias("passing"))
    return known.join(passing, ["country_code", "issued"], "left").select(
        "country_code", "issued", F.greatest("latest", "passing").alias("last_load_at"))


def lagged_generation(generation_mix: DataFrame) -> DataFrame:
    """(country_code, hour, solar_48h, wind_on_48h, wind_off_48h) for the hour 48 hours after the readings."""
    rows = generation_mix.where((F.col("measure") == GENERATION_MEASURE) & F.col("technology").isin(list(TECHNOLOGIES)))
    rows = rows.select("country_code", "time_stamp", "technology", "fetched_at", nan_to_null("value").alias("value"))
    latest = rows.groupBy("country_code", "time_stamp", "technology").agg(known_at(48, "value").alias("value"))
    return latest.groupBy("country_code", (hour_number("time_stamp") + 48).alias("hour")).agg(
        *[F.avg(F.when(F.col("technology") == name, F.col("value"))).alias(column) for name, column in TECHNOLOGIES.items()])


def point_in_time_features(hourly_load: DataFrame, grid_load: DataFrame, generation_mix: DataFrame) -> DataFrame:
    """One row per row of the hourly load view, with features known a day before its hour."""
    readings = load_versions(grid_load)
    rows = hourly_load.withColumn("hour", hour_number("hourly")).withColumn("issued", F.col("hour") - ISSUED_BEFORE)
    for lag in LAGS:
        name = f"load_{lag}h"
        lagged = readings.groupBy("country_code", (hour_number("time_stamp") + lag).alias("hour")).agg(F.avg(name).alias(name))
        rows = rows.join(lagged, ["country_code", "hour"], "left")
    rows = rows.join(lagged_generation(generation_mix), ["country_code", "hour"], "left")
    rows = rows.join(latest_known(readings, rows.select("country_code", "issued")), ["country_code", "issued"], "left")

    versions = readings.select("country_code", F.col("time_stamp").alias("last_load_at"), "versions")
    rows = rows.join(versions, ["country_code", "last_load_at"], "left")
    seen = F.filter("versions", lambda v: landed_hour(v["fetched_at"]) <= F.col("issued"))
    return rows.select("country_code", "hourly", hour_start("issued").alias("issued_at"), "load_48h", "load_168h", *TECHNOLOGIES.values(),
                       F.get(seen, F.size(seen) - 1)["total_load"].alias("last_load_mw"), "last_load_at",
                       F.col("avg_load_mw").alias("actual_load_mw"))
