"""The stored tables and the six named views, registered in the session.

``Catalog`` owns one folder. ``create`` writes every table with its fixed
schema (``reset=True`` drops and recreates them), ``load`` fills them from
landed data, and ``register`` exposes the tables and the derived views under
their names, so ``spark.table("v_forecast_features")`` and SQL both work.
Re-running replaces the tables; it never appends a second copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattcast import schemas
from wattcast.operators import views
from wattcast.sources import ledger as led
from wattcast.sources import market, store, weather
from wattcast.sources.landed import Landed

# Stored tables: name -> (schema, partition columns, what fills it).
TABLES = {
    "meteo": (schemas.METEO, ("year",), "weather_ingest"),
    "entso_e_load": (schemas.ENTSO_E_LOAD, ("year",), "load_normalize"),
    "entso_e_generation": (schemas.ENTSO_E_GENERATION, ("year",), "generation_normalize"),
    "entso_e_capacity": (schemas.ENTSO_E_CAPACITY, ("year",), "capacity_normalize"),
    "entso_e_flows": (schemas.ENTSO_E_FLOWS, ("year",), "flows_normalize"),
    "ledger": (schemas.LEDGER, ("year",), "ledger_append"),
}
# Derived views: name -> the job whose rows they hold.
VIEWS = {
    "net_load": "net_load",
    "v_renewable_share": "renewable_share",
    "v_grid_balance": "grid_balance",
    "v_weather_generation": "weather_generation",
    "v_forecast_features": "forecast_features",
    "v_ledger_with_actuals": "ledger_with_actuals",
}


class Catalog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def create(self, reset: bool = False) -> None:
        """Create every table empty with its schema; with ``reset``, drop existing rows."""
        for name, (schema, parts, _) in TABLES.items():
            if reset or not self._exists(name):
                store.empty_table(self.spark, self.path(name), schema, parts)

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def load(self, tables_dir: str) -> None:
        """Fill the tables from landed data (replacing their contents)."""
        t = Landed(self.spark, tables_dir)
        filled = {
            "meteo": weather.weather_readings(t.weather_payloads, t.weather_sites),
            "entso_e_load": market.load_normalize(t.grid_load),
            "entso_e_generation": market.generation_normalize(t.generation_mix),
            "entso_e_capacity": market.capacity_normalize(t.capacity_mix),
            "entso_e_flows": market.flows_normalize(t.border_flows, t.zone_borders),
        }
        for name, df in filled.items():
            schema, parts, _ = TABLES[name]
            rows = store.with_utc_year(store.by_name(df, schema))
            store.overwrite_table(rows, self.path(name), parts)
        store.empty_table(self.spark, self.path("ledger"), schemas.LEDGER)
        led.append_batches(self.spark, t.forecast_ledger, self.path("ledger"),
                           self.path(f"_ledger_reports/{uuid.uuid4().hex}"))

    def table(self, name: str) -> DataFrame:
        schema, _, _ = TABLES[name]
        return store.read_table(self.spark, self.path(name), schema).select(*schema.fieldNames())

    def register(self) -> DataFrame:
        """Register tables and views by name; return (name, kind, source) per entry."""
        for name in TABLES:
            self.table(name).createOrReplaceTempView(name)
        load = self.table("entso_e_load")
        gen = self.table("entso_e_generation")
        net = views.net_load(views.hourly_load(load), gen)
        balance = views.grid_balance(net, views.flow_total(self.table("entso_e_flows")))
        weather_gen = views.weather_generation(views.hourly_weather(self.table("meteo")), gen)
        features = views.forecast_features(weather_gen, balance)
        built = {
            "net_load": net,
            "v_renewable_share": views.renewable_share(net),
            "v_grid_balance": balance,
            "v_weather_generation": weather_gen,
            "v_forecast_features": features,
            "v_ledger_with_actuals": views.ledger_with_actuals(self.table("ledger"), features),
        }
        for name, df in built.items():
            df.createOrReplaceTempView(name)
        entries = [(n, "table", src) for n, (_, _, src) in TABLES.items()]
        entries += [(n, "view", src) for n, src in VIEWS.items()]
        return self.spark.createDataFrame(entries, "name string, kind string, source string")

