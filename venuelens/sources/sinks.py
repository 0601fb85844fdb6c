"""Writers for results, extracts, reports and run metrics.

Writers never delete: an explicit output folder must not exist yet, and the
metrics table is an append-only log in which the latest attempt of a run id
is the one that counts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet to a new folder (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def flatten_for_text(df: DataFrame) -> DataFrame:
    """Turn array, map and struct columns into JSON text so delimited writers accept them."""
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            column = F.to_json(column)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write delimited text with a header; nested values are written as JSON."""
    (
        flatten_for_text(df)
        .write.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .csv(path)
    )


def write_report(lines: DataFrame, path: str, text_column: str = "line", partition_by: list[str] | None = None) -> None:
    """Write one text line per row; optional partition columns split the report into files."""
    cols = [*(partition_by or []), text_column]
    writer = lines.select(*cols).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _attempt_id() -> str:
    """Attempt ids sort in time order: one clock reading gives seconds and nanoseconds."""
    now = time.time_ns()
    seconds, nanos = divmod(now, 1_000_000_000)
    return time.strftime("%Y%m%d%H%M%S", time.gmtime(seconds)) + f"{nanos:09d}-" + uuid.uuid4().hex[:8]


def append_run_metrics(metrics: DataFrame, run_id: str, table_path: str) -> None:
    """Append one run's ``(model, metric, value, step)`` rows to the metrics log.

    Rows land in ``run_id=<id>/attempt=<id>`` partitions; rerunning a run id
    adds a newer attempt that replaces the older one in ``read_run_metrics``.
    """
    (
        metrics.select(
            F.lit(run_id).alias("run_id"),
            F.lit(_attempt_id()).alias("attempt"),
            F.col("model").cast("string"),
            F.col("metric").cast("string"),
            F.col("value").cast("double"),
            F.col("step").cast("int"),
        )
        .write.mode("append")
        .partitionBy("run_id", "attempt")
        .parquet(table_path)
    )


def read_run_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """The metrics table: the latest attempt of every run id."""
    log = spark.read.parquet(table_path)
    latest = Window.partitionBy("run_id")
    return (
        log.withColumn("_latest", F.max("attempt").over(latest))
        .where(F.col("attempt") == F.col("_latest"))
        .select("run_id", "model", "metric", "value", "step")
    )
