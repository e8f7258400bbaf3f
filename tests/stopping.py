"""Fault injection for simulating a job crash at a specific rename."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

from pagetally.sources.filesystem import FileSystem


@contextmanager
def stopped_before_move(target_part: str, occurrence: int = 1) -> Iterator[None]:
    """Fail the n-th rename to a path containing `target_part` and assert that the block raises."""
    original_move = FileSystem.move
    match_counter = count(1)

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if target_part in target and next(match_counter) == occurrence:
            raise OSError("stopped on purpose")
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", failing_move):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
