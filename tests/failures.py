"""Fault injection for failing a job at a chosen write."""

from unittest.mock import patch

from railgauge.sources.tables import Table


def inject_write_failure(table_name):
    """Return a context manager that makes writes to ``table_name`` raise OSError. Other tables are unaffected."""
    original_write = Table._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise OSError("storage is down")
        return original_write(table, *args)

    return patch.object(Table, "_write", write_or_fail)
