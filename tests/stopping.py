"""Fault injection helper that simulates a job crash at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from storelens.sinks.files import Folder
from storelens.sinks.table import TableSpec


@contextmanager
def stopped_before(table: TableSpec, version: int = 1):
    """Inject a failure after a table version is written but before it is published, and expect the job to raise it."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.uri().endswith(f"{table.path}/_versions")
            and int(name.removesuffix(".json")) == version
        ):
            raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
