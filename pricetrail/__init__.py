"""Price history analytics for point-of-sale ledgers, built on Spark DataFrames.

The package turns a till ledger (one row per sold line) into type-2 price
histories, change logs, gap-filled daily price series, drill-down reports and
load checks.  Every operator is a lazy ``DataFrame -> DataFrame`` function made
of built-in Spark expressions, so Catalyst can push filters and projections
into the scan and the whole catalogue of items is handled in one job.

Layout:

* ``sources``   -- readers for the ledger, the stored history and raw till exports
* ``functions`` -- column expressions (price cleaning, file names, name keys)
* ``operators`` -- DataFrame transformations (filters, change scans, histories, ...)
* ``plans``     -- ready-made jobs that read a folder of tables and run one report
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
