"""Session helpers: where jobs write their outputs and how they read tables."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.cohortkit.workspace"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def workspace(spark: SparkSession) -> str:
    """Shared folder for landed tables, reports, models and stream state.

    Order of preference: ``spark.cohortkit.workspace``, then the cluster's
    ``spark.checkpoint.dir`` (a folder every executor can reach), then the
    checkpoint folder already set on the context.  Only a local session with
    none of these set gets a fresh temporary folder of its own, which is also
    made its checkpoint folder.  On a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of a node.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get(WORKSPACE_CONF, None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.cohortkit.workspace) to a shared folder"
            )
        base = tempfile.mkdtemp(prefix="cohortkit-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
        spark.conf.set(WORKSPACE_CONF, base)
    return base.rstrip("/")


def output_path(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    """Path of an output under the workspace.

    When the output is derived from a source location, a short digest of that
    location is part of the name so that different sources never share one
    landed table.
    """
    leaf = name
    if source is not None:
        # A URI already names one place; only a plain path depends on the working directory.
        place = source if re.match(r"[A-Za-z][\w+.-]*:", source) else os.path.abspath(source)
        digest = hashlib.sha1(place.encode()).hexdigest()[:10]
        leaf = f"{name}-{digest}"
    return f"{workspace(spark)}/cohortkit/{kind}/{leaf}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a plan that starts from it.

    Uses ``checkpoint()`` into the session's shared checkpoint folder, so the
    result survives the loss of an executor, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(conf or os.path.join(workspace(spark), "checkpoints"))
    return df.checkpoint(eager=True)


def store_by_validity(checked: DataFrame, name: str, source: str) -> DataFrame:
    """Write checked rows once, apart by their ``valid`` flag, and return all of them read back.

    The rejects of a run stay in its ``valid=false`` folder as its quarantine,
    and a filter on ``valid`` reads only the folder it needs.  Each task keeps
    a file open for either flag, so its rows need not be sorted by it first.
    """
    spark = checked.sparkSession
    path = f"{output_path(spark, 'quarantine', name, source)}/{uuid.uuid4().hex}"
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, 2)
    try:
        checked.write.partitionBy("valid").parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)
    return spark.read.schema(checked.schema).parquet(path).select(checked.columns)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    CPU-heavy row-local work (validation, scoring) on an input of a few large
    row groups would otherwise run on a few cores.  A large input already has
    enough splits, and then this returns ``df`` unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
