"""Fault injection: fail a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from duebook.sources.table import Table


class Stopped(Exception):
    pass


@contextmanager
def fail_before_commit(table_name: str) -> Iterator[None]:
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args, **kwargs) -> Table:
        if table.folder.path.endswith(f"/{table_name}"):
            raise Stopped(table_name)
        return original_commit(table, *args, **kwargs)

    with patch.object(Table, "commit", commit_or_fail):
        yield
