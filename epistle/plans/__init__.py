"""End-to-end jobs. Each public ``*_report``/``*_job`` function takes
``(spark, data_dir)`` and returns a DataFrame; the SQL constants next to them
state the same result for DuckDB and serve as independent tests."""
