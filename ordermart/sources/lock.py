"""Lease-based locking to prevent concurrent runs on the same target."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from ordermart.errors import TargetBusy
from ordermart.sources.files import FileSystem

log = logging.getLogger(__name__)

LEASE_SECONDS = 240
RENEWALS_PER_LEASE = 8

# Lease expiry time for each target locked by this process.
_lease_deadlines: dict[str, float] = {}


@contextmanager
def exclusive_run(
    spark: SparkSession, target: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Lock ``target`` for the duration of the context, or raise :class:`TargetBusy`.

    Each run writes its lock file before checking for others, so at least one of two concurrent
    runs detects the conflict. A heartbeat thread renews the lease, which expires if the run is
    killed. An expired lease is never reacquired, since another run may have started.
    """
    fs = FileSystem(spark, target)
    owner = spark.sparkContext.applicationId
    root = fs.absolute(target)
    deadline = time.monotonic() + lease_seconds
    with fs.temporary_file(f"{target}/_claims", owner) as lock_path:
        lock_mtimes = {
            file.path: file.modified_ms for file in fs.matching(f"{target}/_claims/*")
        }
        expiry_cutoff_ms = lock_mtimes.pop(lock_path) - 1000 * lease_seconds
        conflicting_locks = [
            path for path, mtime in lock_mtimes.items() if mtime > expiry_cutoff_ms
        ]
        if conflicting_locks:
            raise TargetBusy(f"Another run holds {target}: see {conflicting_locks[0]}")

        stop_event = Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(
                lease_seconds / RENEWALS_PER_LEASE
            ) and not _is_lease_expired(root):
                started_at = time.monotonic()
                try:
                    fs.write_text(lock_path, owner)
                except (OSError, Py4JError):
                    log.exception("Could not renew the claim on %s", target)
                else:
                    if not _is_lease_expired(root):
                        _lease_deadlines[root] = started_at + lease_seconds

        _lease_deadlines[root] = deadline
        heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
            _lease_deadlines.pop(root, None)


def require_lease(root: str) -> None:
    """Raise :class:`TargetBusy` if the lease on the absolute path ``root`` has expired."""
    if _is_lease_expired(root):
        raise TargetBusy(f"The claim on {root} has lapsed, so another run may hold it")


def _is_lease_expired(root: str) -> bool:
    return time.monotonic() > _lease_deadlines.get(root, float("inf"))
