"""Session helpers: the shared work folder, and joins on a few heavy keys."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local-mode session without the setting (or a context checkpoint folder)
    gets a fresh temporary folder, registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="barwright-")
    if not sc.getCheckpointDir():
        # A setting made after the context started is not picked up by it.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Prepare a session for the jobs.

    ``DataFrame.checkpoint()`` becomes usable (the context gets the work root
    as its folder), and the package is shipped to the Python workers.
    """
    if not spark.sparkContext.getCheckpointDir():
        work_root(spark)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per context.

    The grouped NumPy kernels run in worker processes, which import the
    package by name.  A zip of it is added with ``addPyFile``, the same way
    code is shipped with ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="barwright-code-"), "barwright")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="barwright")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work root for one job run."""
    return f"{work_root(spark)}/barwright-runs/{label}-{uuid.uuid4().hex[:12]}"


def task_slots(spark: SparkSession) -> int:
    """Partitions to spread CPU-heavy grouped work over: at least the shuffle partition setting."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


def join_spread(rows: DataFrame, few: DataFrame, on: list[str], by: str, parts: int = 64) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, where one key may hold much of ``rows``.

    The rows of a key are spread over ``parts`` tasks by the column ``by``, and
    ``few`` is repeated for each part.
    """
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    repeated = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return spread.join(repeated, [*on, "_part"]).drop("_part")


@contextmanager
def used_shuffles_removed(spark: SparkSession):
    """Within this block, what a query has shuffled leaves the disk as soon as the query ends.

    Otherwise it stays until the driver happens to collect its garbage, which may take longer than the whole job.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)
