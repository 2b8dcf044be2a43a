"""Batch jobs over the stored tables; each ``*_table(spark, tables_dir)`` returns its result."""
