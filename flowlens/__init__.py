"""flowlens: event-table and stream analytics on Spark DataFrames.

The package turns raw event inputs (sensor readings, message-topic dumps of
visits, page views, host metrics and student records, verse, a line feed,
seed pairs and lookup requests) into the results a streaming-analytics team
needs: event-time window aggregates with watermarks, keyed deduplication with
expiry, running counts that survive restarts, JSON decoding and encoding,
tokenizing, bounded iteration, throttled lookups, and sources and sinks for
Kafka, JDBC, text folders and keyed tables.

Layout:

* ``functions``  -- Column-level building blocks (temperature, JSON codecs,
  tokenizing, time arithmetic, the bounded recurrence).
* ``operators``  -- DataFrame -> DataFrame operators (windows, lateness,
  deduplication, sessions, counting, statistics, rules, lookups).
* ``sources`` / ``sinks`` -- readers and writers (topics, JDBC, text, keyed tables).
* ``streaming``  -- restartable Structured Streaming jobs.
* ``plans``      -- the named jobs, each a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
