"""Fault injection for failing a job at a specific commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cardtide.sources.files import Folder

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(
    table: str, version: int = 1, after_commit: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a table version is committed, and assert that the job raises it."""
    original_create_text = Folder.create_text

    def create_text_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = f"{folder.path}/{name}".endswith(
            f"/{table}/versions/{version:010d}.json"
        )
        if after_commit or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise OSError(FAILURE_MESSAGE)

    with patch.object(Folder, "create_text", create_text_with_failure), pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        yield
