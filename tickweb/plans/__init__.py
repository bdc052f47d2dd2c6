"""Batch jobs. Each module holds DataFrame-to-DataFrame operators and, for every report,
a function taking ``(spark, data_dir)`` that reads the landed tables and builds it."""
