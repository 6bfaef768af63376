"""opsframe: Spark jobs for a database team's operations data.

The package turns the everyday work of a database team -- sales reporting over a star
schema, multi-feed customer ETL, bulk row changes and surrogate keys, versioned history,
range partitions and storage tiers, row filtering, masking and column encryption, snapshot
comparison and change replay, and report, audit, workload and backup reports -- into plain
functions from DataFrames to DataFrames.

Layout:

* ``sources``   -- readers and writers (Parquet tables, CSV, log files, JDBC, catalog tables)
* ``functions`` -- column expressions (money, text, dates, masks, encryption)
* ``operators`` -- reusable DataFrame operators (change feeds, versions, keys, ranges, layout)
* ``plans``     -- the named jobs, one function per job, taking ``(spark, base_dir, ...)``
* ``streaming`` -- Structured Streaming jobs (audit capture, replica, incremental ingest)
"""

__version__ = "0.1.0"
