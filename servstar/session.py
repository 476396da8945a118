"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffles at run time, splits skewed join partitions and coalesces small
# ones. They are Spark defaults in recent versions, set here explicitly so a
# cluster profile cannot silently turn them off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "servstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as configured on the cluster.

    The folder named by ``spark.checkpoint.dir`` must be on storage every
    executor can reach. Only a single-process session (``local[...]``) may go
    without the setting; it then gets a temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="servstar-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to ``folder`` on shared storage and return it read back.

    Cuts the lineage, survives lost executors, and gives the planner the real
    size, so a later join is broadcast only when the table is truly small.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside, every query's shuffle files are removed as soon as it ends.

    For jobs of many steps that write each step's result: their disk use is that
    of the largest step, not of all steps together. A lost executor's files are
    still made again while their query runs.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
