"""A lease-based lock that allows only one run at a time to write to a target directory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from roamlake.sources.files import HadoopPath

LEASE_SECONDS = 120.0


class TargetBusyError(RuntimeError):
    """Another run is writing to the target."""


@contextmanager
def exclusive_run(
    spark: SparkSession, target: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Lock the target for the duration of the block, or raise ``TargetBusyError``.

    Leases are numbered files renewed by a heartbeat. A killed run's lease expires and is then
    superseded by the next numbered file, which only one of the competing runs can create.
    """
    lease_dir = HadoopPath(spark, f"{target}/_leases")
    latest_lease_id = max(map(int, lease_dir.names()), default=0)
    busy_error = TargetBusyError(
        f"another run holds {target}; a killed run's lease ends after {lease_seconds:g} s"
    )
    if (
        latest_lease_id
        and (lease_dir / str(latest_lease_id)).age_seconds() < lease_seconds
    ):
        raise busy_error
    try:
        lease = lease_dir.new_file(str(latest_lease_id + 1))
    except FileExistsError:
        raise busy_error from None

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.touch()

    heartbeat = threading.Thread(
        target=renew_lease, name="lease-heartbeat", daemon=True
    )
    heartbeat.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat.join()
        lease.remove()
