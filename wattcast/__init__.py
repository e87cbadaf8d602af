"""wattcast: hourly renewable-generation forecasting as Spark DataFrame jobs.

The package turns landed weather responses and electricity-market readings
(load, generation mix, installed capacity, cross-border flows) into hourly
views, model features and targets, trains point and quantile forecasters on
Spark, and scores forecasts against actuals.

Layout:

* ``sources``   -- reading landed tables, normalising them, stores and the ledger
* ``functions`` -- column expressions (time, calendar, null rules, arrays)
* ``operators`` -- DataFrame-to-DataFrame building blocks (views, features,
  scaling, sequences, metrics, quantiles, constraints, cadence audits)
* ``models``    -- distributed linear, tree, boosted and neural forecasters
* ``streaming`` -- incremental upserts and hourly aggregates from landed streams
* ``plans``     -- end-to-end jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
