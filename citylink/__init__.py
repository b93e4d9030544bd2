"""citylink: link city trips, police complaints and hourly weather by zone and hour on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``citylink.sources``   readers of raw landing lines and lookups, and the table sinks
* ``citylink.functions`` Column expressions: code decoders, lenient parsers, time keys
* ``citylink.operators`` spatial joins, as-of joins, quantile classes, profiles, models
* ``citylink.plans``     the cleaning jobs and analysis tables, each a function of
  ``(spark, data_dir)`` that reads the raw tables under ``data_dir``
* ``citylink.streaming`` the trip cleaning and zone-hour counts as Structured Streaming jobs
"""

__version__ = "0.1.0"
