"""sluice: extract CRM records by relative period, land them as dated
tab-separated files, and refine the landing zone into typed, partitioned
Parquet -- all as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- Column expressions: periods, clocks, landing paths.
* ``sources``   -- readers: object tables, exported result pages, the
  landing zone, tab-separated text, a paged cursor data source.
* ``sinks``     -- tab-separated and partitioned Parquet writers.
* ``operators`` -- DataFrame transforms: record parsing, unions, dedupe,
  snapshots, page chains, validation.
* ``plans``     -- end-to-end jobs (extract, refine, reports) that take a
  ``SparkSession`` and a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
