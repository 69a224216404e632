"""eventlens: event analytics for clickstream, advertising and water-sensor data on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions:

* ``eventlens.functions``  - column expressions (event-time windows, local days, line splitting).
* ``eventlens.sources``    - typed readers for the event tables and parsers for raw text feeds.
* ``eventlens.operators``  - reusable operators (windowed counts, running analytics, click quotas,
  late-data routing, alerts, de-duplication, per-group top-k).
* ``eventlens.plans``      - the jobs: one function per report, each taking ``(spark, data_dir)``.
* ``eventlens.streaming``  - the same jobs on Structured Streaming with checkpointed state.
* ``eventlens.sinks``      - writers for result tables and side channels.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
