"""Where jobs write, and the small write helpers they share.

Jobs write only below a folder they are given, or below the shared folder
the cluster names in ``spark.checkpoint.dir``.  They never write to a
machine-local temporary folder and never delete a path they did not create
in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, on storage that every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir, when the session is built, to a folder that the whole cluster shares")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/shoplens/{purpose}-{uuid.uuid4().hex}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table that may not exist yet; an empty frame if it does not."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def write_partitioned(
    df: DataFrame, path: str, columns: list[str] | tuple[str, ...], mode: str = "overwrite", rebalance: bool = True
) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it holds.

    Rows are first rebalanced on the partition columns, so each partition is
    written by as few tasks as its size needs: small partitions become one
    file instead of one per upstream task, and adaptive execution still splits
    a partition that holds a large share of the rows.  Without ``rebalance``, rows
    stay in the tasks where the caller has brought those of a partition together.
    """
    writer = (df.hint("rebalance", *columns) if rebalance else df).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)
