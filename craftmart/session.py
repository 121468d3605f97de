"""Spark session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
checkpoints and versioned warehouse directories live under the folder that
the cluster names in ``spark.checkpoint.dir``. Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Settings the jobs are designed around: adaptive execution re-plans joins
# from measured shuffle sizes (broadcasting only sides it has measured as
# small) and splits skewed join partitions; ANSI mode turns decimal overflow
# and bad casts into errors instead of NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "craftmart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Where a local session without spark.checkpoint.dir keeps its private folder
# (the core setting itself cannot change once the context runs).
LOCAL_ROOT_KEY = "craftmart.local.work.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh private folder, registered as its checkpoint folder; a
    cluster session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="craftmart-")
        spark.conf.set(LOCAL_ROOT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/craftmart/{purpose}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: list[tuple], schema: StructType):
    """A few rows as a DataFrame. Handed over by Arrow, they need no Python worker,
    which takes half a second off every record that a load writes."""
    columns = [pa.array([r[i] for r in rows], to_arrow_type(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema.names), schema)


# Folders of the intermediate tables that this process has written, oldest first.
work_tables: list[str] = []


def materialize(df, purpose: str, partition_by: str | None = None):
    """Write ``df`` once to a fresh folder under the shared root and read it
    back: the lineage is cut (a lost executor re-reads the files instead of
    recomputing the plan), and the plan runs exactly once, where an eager
    ``checkpoint()`` would compute it once for the action and again for the
    checkpoint write. With ``partition_by``, the folder is partitioned on
    that column, so later filters on it read only matching partitions."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    work_tables.append(path)
    # Work tables are read once or twice, by Spark alone: the smaller codec pays.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
