"""Fixed schemas of the landed inputs and of the stored tables.

Nothing is inferred: every read and write goes through one of these types, and
columns are always addressed by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, L, I = (T.StringType(), T.DoubleType(), T.TimestampType(),
                     T.BooleanType(), T.LongType(), T.IntegerType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- landed inputs -------------------------------------------------------
WEATHER_SITES = struct(("loc", S), ("country_code", S), ("latitude", D),
                       ("longitude", D), ("offshore", B))
WEATHER_PAYLOADS = struct(("response_id", L), ("loc", S), ("fetched_at", TS), ("payload", S))
GRID_LOAD = struct(("time_stamp", TS), ("country_code", S), ("total_load", D), ("fetched_at", TS))
GENERATION_MIX = struct(("time_stamp", TS), ("country_code", S), ("technology", S),
                        ("measure", S), ("value", D), ("fetched_at", TS))
CAPACITY_MIX = struct(("time_stamp", TS), ("country_code", S), ("technology", S),
                      ("value", D), ("fetched_at", TS))
BORDER_FLOWS = struct(("time_stamp", TS), ("from_zone", S), ("to_zone", S),
                      ("flow_mw", D), ("fetched_at", TS))
ZONE_BORDERS = struct(("from_zone", S), ("to_zone", S))
FORECAST_LEDGER = struct(("time_stamp", TS), ("country_code", S), ("model", S),
                         ("solar_generation_pred", D), ("wind_generation_off_pred", D),
                         ("wind_generation_on_pred", D), ("quantile_10", D),
                         ("quantile_50", D), ("quantile_90", D), ("situation", S))
MODEL_PREDICTIONS = struct(("model", S), ("country_code", S), ("hourly", TS),
                           ("target", S), ("alpha", D), ("prediction", D))

LANDED = {
    "weather_sites": WEATHER_SITES,
    "weather_payloads": WEATHER_PAYLOADS,
    "grid_load": GRID_LOAD,
    "generation_mix": GENERATION_MIX,
    "capacity_mix": CAPACITY_MIX,
    "border_flows": BORDER_FLOWS,
    "zone_borders": ZONE_BORDERS,
    "forecast_ledger": FORECAST_LEDGER,
    "model_predictions": MODEL_PREDICTIONS,
}

# ---- stored tables ------------------------------------------------------
WEATHER_VARIABLES = ["temperature_2m", "shortwave_radiation", "direct_radiation",
                     "diffuse_radiation", "wind_speed_10m", "cloud_cover"]

METEO = struct(("time_stamp", TS), ("country_code", S), ("loc", S),
               *[(v, D) for v in WEATHER_VARIABLES], ("wind_speed_10m_off", D))
ENTSO_E_LOAD = struct(("country_code", S), ("time_stamp", TS), ("total_load", D),
                      ("fetched_at", TS))
ENTSO_E_GENERATION = struct(("country_code", S), ("time_stamp", TS), ("solar_generation", D),
                            ("wind_generation_off", D), ("wind_generation_on", D))
ENTSO_E_CAPACITY = struct(("country_code", S), ("time_stamp", TS),
                          ("solar_generation_capacity", D),
                          ("wind_generation_off_capacity", D),
                          ("wind_generation_on_capacity", D))
ENTSO_E_FLOWS = struct(("time_stamp", TS), ("from_zone", S), ("to_zone", S), ("flow_mw", D))
LEDGER = FORECAST_LEDGER

STORED = {
    "meteo": METEO,
    "entso_e_load": ENTSO_E_LOAD,
    "entso_e_generation": ENTSO_E_GENERATION,
    "entso_e_capacity": ENTSO_E_CAPACITY,
    "entso_e_flows": ENTSO_E_FLOWS,
    "ledger": LEDGER,
}

# ---- model inputs and outputs ------------------------------------------
# The twelve model inputs, in the order the models consume them.
FEATURES = ["months_sin", "months_cos", "day_of_year_sin", "day_of_year_cos",
            "hour_sin", "hour_cos", "avg_shortwave_radiation", "avg_wind_speed_10m",
            "avg_cloud_cover", "avg_temperature_2m", "avg_diffuse_radiation",
            "avg_wind_speed_10m_off"]
# The four targets (capacity factors), in model output order.
TARGETS = ["solar_generation", "wind_generation_on", "wind_generation_off",
           "renewable_total_capacity_factor"]
# Generation columns in stored-table order (offshore before onshore).
GENERATION = ["solar_generation", "wind_generation_off", "wind_generation_on"]
# Production types and the generation column each feeds.
TECHNOLOGY_COLUMNS = {"Solar": "solar_generation",
                      "Wind Offshore": "wind_generation_off",
                      "Wind Onshore": "wind_generation_on"}
WEATHER_AVERAGES = ["avg_temperature_2m", "avg_shortwave_radiation", "avg_diffuse_radiation",
                    "avg_wind_speed_10m", "avg_cloud_cover", "avg_wind_speed_10m_off"]
