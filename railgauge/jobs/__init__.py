"""Batch jobs that write to a warehouse.

Each job takes DataFrames and a ``Warehouse``, and all except the archive job are idempotent. Each also has a
``(spark, data_dir)`` wrapper that runs it against a new scratch warehouse and returns the stored output.
"""
