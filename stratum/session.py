"""Session settings and the shared storage folder jobs write into.

Jobs keep their tables, checkpoints and staging data under the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage that
every executor and the driver can reach. Only a local-mode session with no
such setting gets a private folder of its own, for development and tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Days and weeks are UTC throughout; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, set to a private folder only in local mode."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a shared folder that all executors can reach")
    root = tempfile.mkdtemp(prefix="stratum-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR, root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, so runs never see each other's tables."""
    return f"{storage_root(spark)}/stratum-runs/{job}-{uuid.uuid4().hex[:12]}"


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run jobs that don't need each other at the same time; their results in the order given.

    While one lists files or waits for its last tasks, the others use the free cores. All are waited for,
    and then the first error is raised, if there was one.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inherit(job)) for job in jobs]
    return [job.result() for job in running]
