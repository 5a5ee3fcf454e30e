"""Structured Streaming jobs that consume the topics.

Each job takes a streaming DataFrame and a ``Warehouse`` and returns the running query. By default it
processes the available data and stops; with ``every`` it keeps running at that trigger interval. Each job has a
``(spark, data_dir)`` wrapper that runs it to completion in a new scratch warehouse and returns its output.

Most of these jobs must handle arbitrarily late messages. A watermark could never evict their state, so they
store it in time-ordered tables, from which a micro-batch reads only the days it affects. The tables compact
their loads automatically, so the cost per batch stays roughly constant however long the stream has run.
"""
