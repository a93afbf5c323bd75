"""rigledger: Spark DataFrame jobs for device energy telemetry, mining payouts and asset ledgers.

The library turns raw smart-plug power logs, wallet payout exports, daily coin
prices, a device lookup, a hand-kept asset ledger and exchange fills into
typed tables and reports.  Every operator is a function over DataFrames built
from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the scans and combines aggregates map-side before any shuffle.

Subpackages:

* ``functions``  -- Column -> Column helpers (parsing text, time buckets, cost formulas).
* ``sources``    -- readers and writers (Parquet tables, CSV exports, JSON log trees).
* ``operators``  -- DataFrame -> DataFrame building blocks and reports.
* ``plans``      -- end-to-end jobs that read named tables or files and write results.
* ``streaming``  -- Structured Streaming versions of the ingest and report jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
