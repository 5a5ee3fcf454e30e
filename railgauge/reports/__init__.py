"""Read-only reports.

Each report has a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it on the tables
in a directory. The reports are tested against the equivalent SQL queries in ``sql/``.
"""
