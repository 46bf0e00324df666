"""gridcraft: electricity and gas time-series jobs on Apache Spark.

The package turns raw metering, market and telemetry feeds into typed event-time
tables, production roll-ups, emission declarations, cross-border congestion rent and
master-data / data-quality reports.  Everything is expressed with DataFrames and
Spark SQL so Catalyst can prune, push down and plan the shuffles.

Layout
------
functions  column expressions (time parsing, locale numbers, rule chains)
operators  DataFrame -> DataFrame building blocks (sums, pivots, merges, joins)
sources    readers and writers (lake tables, locale CSV, JSON records, JDBC, OData)
streaming  incremental jobs driven by Structured Streaming
plans      the domain pipelines (production, emissions, auctions, telemetry, ...)
jobs       entry points taking ``(spark, tables_dir)`` that read the published
           tables and run one pipeline end to end
"""

__version__ = "0.1.0"
