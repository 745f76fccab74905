"""Writers for warehouse tables, JSON summaries and single-file CSV exports.

Tables are Parquet folders written in full with ``overwrite``; reading them
back cuts the lineage of the plan that built them. Only small results (one
summary row, a manifest, a report mart meant for a desktop tool) are
coalesced into one file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.staged_csv import write_csv


def stamp_load_time(df: DataFrame) -> DataFrame:
    """Add ``loaded_at``, the local time of the load without zone."""
    return df.withColumn("loaded_at", F.localtimestamp())


def write_table(df: DataFrame, path: str, stamp: bool = True, mode: str = "overwrite") -> DataFrame:
    """Write a table and read it back.

    ``overwrite`` replaces the table in full and ``append`` adds rows; either
    creates the table when it is absent.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    (stamp_load_time(df) if stamp else df).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table(df: DataFrame, path: str, stamp: bool = True) -> bool:
    """Create an empty table with the schema of ``df`` unless one exists; True if created."""
    fs, target = _hadoop_path(df.sparkSession, path)
    if fs.exists(target):
        return False
    (stamp_load_time(df) if stamp else df).limit(0).write.parquet(path)
    return True


def read_table_without_stamp(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop("loaded_at") if "loaded_at" in df.columns else df


def write_json(df: DataFrame, path: str) -> None:
    """Write a small result (a summary or report) as one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def small_frame(df: DataFrame) -> DataFrame:
    """A report of few rows as it is now, whatever happens to the tables it was read from."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def export_csv_file(df: DataFrame, path: str) -> str:
    """Write ``df`` as one headed CSV file at ``path`` (for reporting tools).

    The rows are written to a fresh staging folder next to the target, the
    single part file is moved to ``path`` and the staging folder, made here,
    is removed.
    """
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    write_csv(df.coalesce(1), staging)
    fs, staging_path = _hadoop_path(spark, staging)
    _, target = _hadoop_path(spark, path)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(parts[0], target):
        raise OSError(f"could not move {parts[0]} to {path}; the rows stay in {staging}")
    fs.delete(staging_path, True)
    return path


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (such as a pointer to the latest run) in one piece."""
    fs, target = _hadoop_path(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, target = _hadoop_path(spark, path)
    if not fs.exists(target):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())
