"""farelens: taxi trip and fare analytics on Apache Spark.

The library cleans raw trip records, enriches them with zones and daily
weather, reports how fares and demand vary by place, time and weather,
trains and compares fare models with MLlib, and prices whole tables of
free-text fare requests. Every operator is a function from DataFrames to
DataFrames built on Spark SQL and MLlib, so the same code runs on a laptop
and on a cluster.

Layout:

* ``farelens.sources``   -- reading tables by name with declared types, sinks
* ``farelens.functions`` -- column expressions (parsing, binning, hashing)
* ``farelens.operators`` -- DataFrame operators (trips, weather, places, models)
* ``farelens.plans``     -- end-to-end batch jobs that store tables and models
* ``farelens.streaming`` -- Structured Streaming versions of the jobs
* ``farelens.queries``   -- named queries over a folder of input tables
"""

__version__ = "0.1.0"
