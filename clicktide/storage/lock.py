"""An exclusive, lease-based write lock for datasets that relies only on the file system.

A writer creates a lease and then checks for other writers' leases. If two writers race, at least
one sees the other and backs off. Leases are renewed while held, so a crashed writer's lease
expires. Clock skew between machines must be well below `LEASE_TTL_MS`.
"""

import random
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from clicktide.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS, now_ms
from clicktide.storage.folders import Folder, OwnFolder

LEASE_TTL_MS = 2 * MINUTE_MS
RENEW_INTERVAL_MS = 15 * SECOND_MS
ACQUIRE_TIMEOUT_MS = HOUR_MS

_held_locks: ContextVar[frozenset[str]] = ContextVar(
    "held_datasets", default=frozenset()
)


class ConcurrentWriteError(RuntimeError):
    """Raised on a conflict with another writer. The failed write has made no changes."""


class _Lease:
    def __init__(self, dataset: Folder):
        self._claims = dataset / "_writers"
        self._writer = uuid.uuid4().hex
        self._marks: list[OwnFolder] = []

    def renew(self) -> None:
        self._marks.append(self._claims.fresh(f"{self._writer}_{now_ms()}"))
        self._marks[-1].make()

    def renew_until(self, released: Event) -> None:
        while not released.wait(RENEW_INTERVAL_MS / SECOND_MS):
            self.renew()

    def withdraw(self) -> None:
        while self._marks:
            self._marks.pop().discard()

    def try_to_win(self) -> bool:
        self.renew()
        leases = (entry.name.split("_") for entry in self._claims.entries())
        active_writers = {
            writer
            for writer, renewed_ms, _ in leases
            if int(renewed_ms) > now_ms() - LEASE_TTL_MS
        }
        if active_writers != {self._writer}:
            self.withdraw()
        return bool(self._marks)


@contextmanager
def sole_writer(
    dataset: Folder, patience_ms: int = ACQUIRE_TIMEOUT_MS
) -> Iterator[None]:
    """Hold the dataset's write lock for the block, waiting up to `patience_ms` to acquire it."""
    if dataset.path in _held_locks.get():
        raise ConcurrentWriteError(f"this thread is already changing {dataset.path}")
    lease = _Lease(dataset)
    deadline_ms = now_ms() + patience_ms
    while not lease.try_to_win():
        if now_ms() >= deadline_ms:
            raise ConcurrentWriteError(f"another writer is changing {dataset.path}")
        time.sleep(random.uniform(0.05, 0.5))

    released = Event()
    heartbeat_thread = Thread(target=lease.renew_until, args=[released], daemon=True)
    heartbeat_thread.start()
    token = _held_locks.set(_held_locks.get() | {dataset.path})
    try:
        yield
    finally:
        _held_locks.reset(token)
        released.set()
        heartbeat_thread.join()
        lease.withdraw()
