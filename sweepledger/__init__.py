"""Bookkeeping for large seeded simulation sweeps, on Spark.

The library keeps the books on batch experiments: it validates and types
scenario requests, expands them into seeded batches, snapshots and diffs
listings of output roots, publishes one manifest of new outputs per
scenario, reads the launcher's console lines into run records, and checks
and ingests initial-population CSV files.  Every job is a composition of
DataFrame operations, so Spark plans, partitions and shuffles the work.

Layout:

* ``functions``  - column expressions (numeric text, CSV fields, banners).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - readers for tables, file-system listings and CSV files.
* ``plans``      - one function per bookkeeping query, ``(spark, tables_dir)``.
* ``streaming``  - the incremental versions of the main jobs.
"""

__version__ = "0.1.0"
