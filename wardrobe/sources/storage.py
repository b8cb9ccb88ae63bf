"""Writing tables: replace, partitioned replace, bucketed layout, work folders.

Jobs that store results write Parquet folders. A job never overwrites a folder it is
reading from; every run of a storing job gets its own fresh folder under the work
root, which is the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardrobe.sources.tables import read_table


def work_root(spark: SparkSession) -> str:
    """The shared folder that storing jobs and checkpoints use.

    It is read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder) and must name storage that every executor sees. Only a local session
    without either setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder that all executors can reach"
            )
        # A local session runs on one machine, so a fresh folder of its own is shared
        # by all its tasks; it is set only because the session names none.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the session's shared work folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the work root for one run of a storing job."""
    return f"{work_root(spark)}/wardrobe/{purpose}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to ``path``, replacing whatever the folder held before."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Partitions of ``path`` that ``df`` has no rows for are left untouched (dynamic
    partition overwrite), so re-running a load for one month or one load id is
    idempotent and does not disturb the others.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_and_read(df: DataFrame, path: str, schema: StructType,
                   partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` at ``path`` (replacing it) and return the stored table, read back."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by materialising ``df`` in the shared checkpoint folder.

    Used where a plan must not be recomputed differently after an executor loss
    (sampled range bounds, for instance).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
