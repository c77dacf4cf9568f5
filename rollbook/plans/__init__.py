"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by the jobs that apply them to a directory
of tables. A job takes ``(spark, data_dir)``, plus ``output_dir`` if it writes output. If a job can
be expressed in SQL, the adjacent ``sql`` directory has a DuckDB version, and tests compare the two.
"""
