"""Where intermediate and published tables go.

Intermediate tables are written under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. Only when the session names none (a local
session, as in tests) does the library choose a local folder itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Row-group size of intermediate tables (bytes).
ROW_GROUP_BYTES = 4 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a fresh local folder; on a
    cluster, where executors would each write to their own disk, that is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it as a Parquet table in the shared
    checkpoint folder, then reading it back.

    Later plans read the columnar files (pruning columns they do not need) instead of re-running
    and re-planning the work, and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    # Small row groups keep the table splittable, so later passes are not limited to one task
    # per written file.
    df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return spark.read.parquet(folder)


def materialize_snapshots(df: DataFrame) -> DataFrame:
    """``materialize`` as a table partitioned by ``prefix`` and ``year``, so that a job on some snapshots reads only
    those.

    Rows of one snapshot are brought together first. Otherwise every task would add a file to every partition, and
    every wide table made from them would fall into as many pieces."""
    folder = scratch_folder(df.sparkSession, "snapshots")
    together = df.hint("rebalance", F.col("prefix"), F.col("year")).write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
    together.partitionBy("prefix", "year").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _located(spark: SparkSession, path: str):
    """The path's file system and the path as that system takes it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def path_exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; none if it does not exist."""
    files, located = _located(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(located)] if files.exists(located) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole, by a rename, or not at all."""
    files, located = _located(spark, path)
    draft = located.getParent().suffix(f"/.{located.getName()}-{uuid.uuid4().hex}")
    stream = files.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not files.rename(draft, located):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    files, located = _located(spark, path)
    stream = files.open(located)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` ran to its end."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def stored_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` into ``folder`` unless an earlier run finished that, and read it back."""
    spark = df.sparkSession
    if not is_complete(spark, folder):
        df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)
