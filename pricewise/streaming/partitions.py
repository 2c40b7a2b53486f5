"""Upserts into partitioned Parquet tables by replacing only the partitions a batch touches.

Without a transactional table format, a MERGE is written as: read the touched
partitions, combine them with the batch, and overwrite exactly those partitions
(``partitionOverwriteMode=dynamic``).  Two rules make it safe to repeat:

* the combined content of a batch is first written to a new folder in
  ``_staging`` under the table; the next merge into the table, whatever its
  batch, first finishes a swap that a crash broke off, so the rows that the
  partitions held are never lost, and no later merge can be undone;
* combining is a keyed ``max_by`` reduction or a recomputation from an upstream
  table, both idempotent: applying a batch twice gives the same table.

Spark ignores folders starting with ``_`` when it reads the table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.workspace import ROWS_PER_FILE

#: Marks a stage left by a crashed run whose rows are all in the table by now.
SWAPPED = "_SWAPPED"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def within(columns: list[str], touched: list[tuple]) -> Column:
    """Whether a row belongs to one of the touched partitions."""
    firsts: dict[tuple, list] = {}
    for first, *rest in touched:
        firsts.setdefault(tuple(rest), []).append(first)
    wanted = F.lit(False)
    for rest, values in firsts.items():
        here = F.col(columns[0]).isin(values)
        for column, value in zip(columns[1:], rest):
            here &= F.col(column) == F.lit(value)
        wanted |= here
    return wanted


def read_partitions(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str], touched: list[tuple]
) -> DataFrame:
    """Rows of the touched partitions of a table (empty if the table does not exist yet).

    ``touched`` holds one tuple of partition values per partition.  They become
    a filter on the partition columns alone, so no other folder is opened.
    """
    if not touched or not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).where(within(columns, touched))


def stage_path(table: str, batch_id: int) -> str:
    """A new place for the merged content of one batch, before it replaces the table's partitions."""
    return posixpath.join(table, "_staging", f"{batch_id}-{uuid.uuid4().hex}")


def write_stage(content: DataFrame, stage: str) -> None:
    """Store a batch's merged content, partition columns as plain columns.

    The stage is read back whole, so it is not split into partition folders:
    each task writes one file instead of one per partition value it holds.
    """
    content.write.mode("overwrite").parquet(stage)


def _unfinished_stages(spark: SparkSession, table: str) -> list[str]:
    """Complete stages that were not marked as swapped in: at most the one of a crashed merge."""
    root = posixpath.join(table, "_staging")
    if not path_exists(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    listed = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    stages = sorted(status.getPath().toString() for status in listed)
    complete = [stage for stage in stages if path_exists(spark, posixpath.join(stage, "_SUCCESS"))]
    return [stage for stage in complete if not path_exists(spark, posixpath.join(stage, SWAPPED))]


def _mark_swapped(spark: SparkSession, stage: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(stage, SWAPPED))
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p).close()


def _is_dealt(staged: DataFrame, columns: list[str]) -> bool:
    """Whether the stage holds its partitions in at most twice as many files as their rows need."""
    needed = F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE)
    held = staged.groupBy(*columns).agg(F.count_distinct("_metadata.file_path").alias("files"), needed.alias("needed"))
    return held.agg(F.sum("files") <= 2 * F.sum("needed")).first()[0] is not False


def _swap_in(spark: SparkSession, stage: str, table: str, columns: list[str]) -> None:
    """Replace the partitions that a stage holds.

    Rows that are not stored by partition are first dealt so, large ones to
    several tasks: otherwise every task would add a small file to every partition.
    """
    staged = spark.read.parquet(stage)
    rows = staged if _is_dealt(staged, columns) else staged.hint("rebalance", *columns)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(table)
    )


def replace_partitions(
    spark: SparkSession,
    table: str,
    columns: list[str],
    batch_id: int,
    build: Callable[[], DataFrame],
) -> None:
    """Overwrite the partitions present in ``build()`` with its rows; one merge at a time per table.

    ``build`` is called after a broken-off swap has been finished, so it sees
    every row that was ever merged.
    """
    for left in _unfinished_stages(spark, table):
        _swap_in(spark, left, table, columns)
        _mark_swapped(spark, left)
    stage = stage_path(table, batch_id)
    write_stage(build(), stage)
    _swap_in(spark, stage, table, columns)
    remove_path(spark, stage)
