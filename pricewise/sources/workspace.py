"""Where jobs put the tables they write when the caller names no folder.

Jobs that write (ingest, studies, streams) default to a fresh folder under the
session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
Without that setting they use the session's warehouse folder, which the
cluster's tables share too.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one partition value that are written to one file.
ROWS_PER_FILE = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "pricewise-checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "pricewise-runs", f"{name}-{uuid.uuid4().hex}")


def by_folder(df: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """Rows dealt to tasks so that each value of ``keys`` is written to as few files as its size allows.

    A value with few rows gets one file; one with many gets a file for every
    ``ROWS_PER_FILE`` of them, dealt by the hash of ``spread_by``.  The rows are
    counted first, so ``df`` should be a stored table.
    """
    files = F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).cast("int")
    # At most one row for every ROWS_PER_FILE rows of the table.
    large = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(files.alias("_files")).where("_files > 1")
    # An explicit count keeps adaptive execution from folding the small
    # partitions into one task that would write every folder alone.
    tasks = df.sparkSession.sparkContext.defaultParallelism
    if large.isEmpty():
        return df.repartition(tasks, *keys)
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    part = F.pmod(F.xxhash64(spread_by), F.coalesce("_files", F.lit(1)))
    return df.join(F.broadcast(large), same, "left").repartition(tasks, *keys, part).select(*df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, spread_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and return the stored table.

    Reading the written table back cuts the lineage: later steps start from
    durable files, so a lost executor never recomputes the upstream work.
    ``spread_by`` deals the rows of each partition value as ``by_folder`` does.
    """
    source = by_folder(df, partition_by, spread_by) if partition_by and spread_by else df
    writer = source.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps, each one or more Spark jobs, from separate driver threads.

    Spark schedules the tasks of concurrent jobs side by side, so small
    independent writes share the cluster instead of queueing behind each
    other.  Results come back in the order of ``steps``; the first failure is
    raised.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
