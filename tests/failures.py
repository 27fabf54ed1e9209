"""Fault injection that crashes a job after it writes its files but before it commits them."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from redeemcast.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_before_commit(commit_number: int) -> AbstractContextManager:
    """Return a context in which the given commit (1-based) fails with `SimulatedCrash`."""
    original_publish = Folder.publish_text
    attempt_counter = itertools.count(1)

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if next(attempt_counter) == commit_number:
            raise SimulatedCrash
        original_publish(folder, name, text)

    return mock.patch.object(Folder, "publish_text", publish_or_crash)
