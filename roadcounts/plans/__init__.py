"""End-to-end jobs of ``(spark, tables_dir)`` over the project's tables."""
