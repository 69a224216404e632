"""Writers for result tables and side channels.

A job that produces a main output and side outputs computes them as one DataFrame with a
``channel`` column and writes it once with ``partitionBy("channel")``: each channel lands in its
own folder (``<table>/channel=<name>``) and the shared work runs a single time.

Writers never remove data: a table that already exists makes the write fail, and a micro-batch
folder that was already committed (it holds ``_SUCCESS``) is left as it is when the batch is
replayed after a restart. Each attempt at a micro-batch writes to a hidden folder of its own, which
takes the batch's name when it is complete, so an interrupted attempt is never read or in the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_channels(df: DataFrame, path: str, channel: str = "channel", mode: str = "errorifexists") -> None:
    """Write each value of ``channel`` to its own folder under ``path`` in one pass."""
    write_table(df, path, mode, partition_by=[channel])


def labelled(df: DataFrame, label: str, channel: str = "channel") -> DataFrame:
    """Tag every row with a channel label (for tables that feed a shared channel sink)."""
    return df.withColumn(channel, F.lit(label))


def committed(df: DataFrame, path: str) -> bool:
    """Whether a Spark write to ``path`` has completed (its ``_SUCCESS`` marker exists)."""
    jvm = df.sparkSession.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def write_batch_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``path`` unless an earlier attempt already committed them."""
    if committed(df, path):
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop(attempt).getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop(path)) or not fs.rename(hadoop(attempt), hadoop(path)):
        raise FileExistsError(f"cannot move the finished micro-batch to {path}")


def preview(df: DataFrame, n: int = 20, label: str | None = None):
    """Print a labelled preview of a result: ``show`` for a table; for a stream, a console sink that
    prints every micro-batch (returns the running query, which the caller stops)."""
    if label:
        df = labelled(df, label)
    if df.isStreaming:
        return (df.writeStream.format("console").option("numRows", n).option("truncate", False)
                .outputMode("append").start())
    df.show(n, truncate=False)
    return None
