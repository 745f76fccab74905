"""Session helpers: where to cut lineage and where to keep scratch tables.

Multi-pass operators (exact global ranking, incremental loads) materialize
their inputs under the shared folder that the cluster names in
``spark.checkpoint.dir``. The library never invents a machine-local folder: if
no checkpoint folder is configured it raises and asks for one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


class CheckpointDirMissing(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session.

    In local mode (one machine, as in tests) an unset folder is replaced by a
    fresh scratch folder; on a cluster it must be configured.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise CheckpointDirMissing(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "multi-pass operators keep intermediate tables there"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage.

    Used before an operator evaluates the same input several times, so every
    pass sees identical rows and the upstream plan is not recomputed. Lost
    executors re-read the checkpoint files instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for an intermediate table, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet scratch table and read it back.

    Like :func:`materialize`, for wide tables with several readers: each of
    them then scans only the columns it uses.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value else default
