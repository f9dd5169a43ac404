"""fareflow: taxi-trip analytics on Spark.

The package turns raw and typed taxi trip feeds into the reports a city's
trip-data team runs: hourly pickup centroids, each vendor's longest
plausible trip, same-borough and zone-to-zone flows, night-time volumes,
monthly statistics, revenue per borough, data-quality reports and streaming
versions of the running counts.

Layout:

- ``sources``: typed table readers, raw CSV line parsing, file sinks.
- ``functions``: column expressions (time, geography, money, text) and UDFs.
- ``operators``: reusable relational building blocks (size-checked joins,
  grouped aggregates, top-k per group, de-duplication, graph iteration).
- ``plans``: the analytics jobs, each a function of DataFrames.
- ``streaming``: Structured Streaming versions of the running reports.
- ``queries``: every job bound to a folder of Parquet tables.
"""

__version__ = "0.1.0"
