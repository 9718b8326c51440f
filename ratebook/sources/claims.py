"""A single-writer lease, so that a job detects a conflict up front instead of at commit time.

The writer renews a small lease file with a heartbeat. A killed job's lease expires automatically.
"""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

from ratebook.toolkit import files

RENEW_SECONDS, STALE_SECONDS = 15, 60


class StoreBusyError(RuntimeError):
    """Another job is writing to the store."""


def _is_only_active_lease(spark: SparkSession, folder: str) -> bool:
    """Return whether only the newest lease is active. All times come from the file system's clock."""
    mtimes = sorted(files.get_modification_times(spark, folder))
    return len(mtimes) == 1 or mtimes[-1] - mtimes[-2] > STALE_SECONDS


@contextmanager
def _lease_heartbeat(spark: SparkSession, lease_path: str) -> Iterator[None]:
    def renew_lease() -> None:
        while not stop_event.wait(RENEW_SECONDS):
            files.touch(spark, lease_path)

    stop_event = Event()
    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()


@contextmanager
def claim(spark: SparkSession, root: str, wait: bool = False) -> Iterator[None]:
    """Acquire the write lease for `root`. If another job holds it, wait or raise StoreBusyError."""
    folder = f"{root}/_writers"
    while True:
        with files.temporary_file(spark, folder) as lease_path:
            if _is_only_active_lease(spark, folder):
                with _lease_heartbeat(spark, lease_path):
                    yield
                return
        if not wait:
            raise StoreBusyError(
                f"Another job is writing to {root}, or was killed under {STALE_SECONDS} s ago."
            )
        time.sleep(random.uniform(0, RENEW_SECONDS))
