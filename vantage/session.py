"""Session helpers: where jobs keep their intermediate tables and checkpoints.

Intermediate tables, stream checkpoints and written reports of the registered
queries live under the session's ``spark.checkpoint.dir``, which on a cluster
names shared storage that every executor (and a restarted driver) can reach.
When the session has none, the warehouse directory is used instead, since it
too is shared storage on a cluster; nothing is placed in a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data, made the checkpoint dir if none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vantage_work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/vantage/{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Give a compute-bound input at least the cluster's default parallelism.

    Small inputs are often one file and so one task; repartitioning them costs a
    small shuffle and lets every core work.  Large inputs are left as they are.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions while starting a streaming query, then restore the setting.

    A stream's state is partitioned by the value in force when it first starts
    (it is then kept in the checkpoint), so this chooses the state partitioning
    of a new stream without changing the session for other work.
    """
    if n is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later jobs (model fits, sweeps): a lost
    executor then costs a re-read of the checkpoint, not a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
