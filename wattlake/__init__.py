"""Power-market and battery-storage analytics as composable Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions shared by every job (market calendar parsing,
  publication ordering, guarded arithmetic, positional quantiles).
* ``sources`` - readers for raw report tables and ZIP archives, and the sinks
  (partitioned Parquet, CSV, Arrow IPC, JSON Lines).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: consolidation,
  registry, settlement, reports, arbitrage, backtest, data quality and indices.
* ``plans`` - end-to-end jobs that read a folder of tables and compose operators.
* ``streaming`` - incremental ingest with Structured Streaming and keyed merges.
"""

__version__ = "0.1.0"
