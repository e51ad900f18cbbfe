"""Exceptions that abort a job."""

from __future__ import annotations


class DataRejected(Exception):
    """Raised when data fails validation. The failure is not transient, so jobs do not retry."""

    def __init__(self, message: str, problems: int = 1):
        super().__init__(message)
        self.problems = problems


class TargetBusy(Exception):
    """Raised when another run is using the same target or has modified it concurrently."""
