"""Stopping a job at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from linernotes.sources import filesystem


@contextmanager
def failing_commit(number: int) -> Iterator[None]:
    """Raise an error right after the block's commit of this number, counted from 1."""
    commits = count(1)

    def failing_after(commit: Callable[..., None]) -> Callable[..., None]:
        def commit_and_fail(*arguments) -> None:
            commit(*arguments)
            if next(commits) == number:
                raise OSError("staged crash")

        return commit_and_fail

    with pytest.MonkeyPatch.context() as patch:
        for commit in (filesystem.rename, filesystem.write_note):
            patch.setattr(filesystem, commit.__name__, failing_after(commit))
        yield


@contextmanager
def crash_after_commit(number: int) -> Iterator[None]:
    """Expect the job in the block to end with the error of a ``failing_commit``."""
    with failing_commit(number), pytest.raises(Exception, match="staged crash"):
        yield
