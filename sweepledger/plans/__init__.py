"""One function per bookkeeping query, each taking ``(spark, tables_dir)``."""
