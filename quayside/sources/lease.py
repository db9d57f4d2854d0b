"""A file-based lease that prevents concurrent jobs from writing to the same directory."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from quayside.errors import TableBusyError
from quayside.sources.storage import Folder

log = logging.getLogger(__name__)

LEASE_SECONDS = 120


@contextmanager
def lease(
    writers: Folder, seconds: float = LEASE_SECONDS
) -> Iterator[Callable[[], None]]:
    """Acquire an exclusive write lease or raise :class:`TableBusyError`. Call the yielded function before each commit.

    Each writer creates a marker file before checking for others, so if two start concurrently, at least one backs off.
    A heartbeat renews the marker while the job runs; a killed job's marker expires after ``seconds``. If the lease
    ever goes unrenewed for that long, another job may have written, so the yielded function raises.
    """
    marker, released, renewed_at = uuid.uuid4().hex, threading.Event(), time.monotonic()

    def check_lease() -> None:
        if time.monotonic() - renewed_at > seconds:
            raise TableBusyError(
                f"the lease in {writers.uri} could not be renewed in time"
            )

    def renew_lease() -> None:
        nonlocal renewed_at
        while not released.wait(seconds / 4):
            attempted_at = time.monotonic()
            try:
                writers.write(marker, b"")
            except OSError as error:
                log.warning("could not renew the lease in %s: %s", writers.uri, error)
                continue
            if time.monotonic() - renewed_at > seconds:
                return
            renewed_at = attempted_at

    writers.write(marker, b"")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        cutoff_ns = writers.info(marker).mtime_ns - seconds * 1e9
        if any(
            entry.base_name != marker and entry.mtime_ns > cutoff_ns
            for entry in writers.entries()
        ):
            raise TableBusyError(f"another job holds a lease in {writers.uri}")
        yield check_lease
    finally:
        released.set()
        heartbeat_thread.join()
        writers.filesystem.delete_file((writers / marker).path)
