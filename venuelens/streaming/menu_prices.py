"""Average main-dish price per restaurant, maintained as menu lines stream in.

The stream keeps a running (sum, count) per key in Spark's state store and
emits only the keys a micro-batch changed (update mode).  Each micro-batch's
changes are written once, as a committed folder named by its batch id, so a
batch replayed after a stop is not written twice.  The result table takes,
for every key, the row of its latest batch; the average is sum / count, so it
does not depend on arrival order or batch sizes.

Every ``compact_every`` batches the merged result so far is stored as a
snapshot, so a reader merges one snapshot and the batches after it rather
than the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.operators.menus import MAIN_CATEGORY, flag_bundles
from venuelens.sources.workspace import HadoopFiles, Workspace

BATCH_PREFIX = "batch_"
SNAPSHOT_PREFIX = "snapshot_"


def menu_line_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet menu lines from ``path`` (a folder, a file or a glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def running_price_sums(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: (rest_key, price_sum, lines) over kept main-dish lines."""
    kept = flag_bundles(lines).where(
        (F.col("category") == F.lit(MAIN_CATEGORY)) & (F.col("is_bundle") == 0) & F.col("item_price").isNotNull()
    )
    return kept.groupBy("rest_key").agg(F.sum("item_price").alias("price_sum"), F.count(F.lit(1)).alias("lines"))


def run_menu_price_stream(
    lines: DataFrame, ws: Workspace, name: str = "stream_menu_prices", compact_every: int = 20
) -> None:
    """Process every available line, then stop; progress and state live in the workspace."""
    updates = ws.path(name, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = Workspace(ws.spark, updates)
        out.build_once(
            f"{BATCH_PREFIX}{batch_id:012d}",
            lambda folder: batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.parquet(folder),
        )
        if compact_every and (batch_id + 1) % compact_every == 0:
            merged = _merged_changes(ws.spark, ws, name)
            out.build_once(f"{SNAPSHOT_PREFIX}{batch_id:012d}", lambda folder: merged.write.parquet(folder))

    query = (
        running_price_sums(lines)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", ws.path(name, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _committed_names(spark: SparkSession, root: str) -> list[str]:
    files = HadoopFiles(spark)
    if not files.exists(root):
        return []
    return sorted({p.rsplit("/", 2)[-2] for p, _l, _m in files.listing(root) if p.endswith("/_COMMITTED")})


def _merged_changes(spark: SparkSession, ws: Workspace, name: str) -> DataFrame | None:
    """Latest (rest_key, price_sum, lines, batch_id) per key: the newest snapshot plus later batches."""
    root = ws.path(name, "updates")
    updates = Workspace(spark, root)
    names = _committed_names(spark, root)
    snapshots = [n for n in names if n.startswith(SNAPSHOT_PREFIX)]
    since = int(snapshots[-1][len(SNAPSHOT_PREFIX):]) if snapshots else -1
    folders = [updates.committed(snapshots[-1])] if snapshots else []
    folders += [updates.committed(n) for n in names if n.startswith(BATCH_PREFIX) and int(n[len(BATCH_PREFIX):]) > since]
    if not folders:
        return None
    changes = spark.read.parquet(*folders).select("rest_key", "price_sum", "lines", "batch_id")
    latest = changes.groupBy("rest_key").agg(F.max_by(F.struct("price_sum", "lines", "batch_id"), F.col("batch_id")).alias("s"))
    return latest.select("rest_key", "s.price_sum", "s.lines", "s.batch_id")


def read_menu_prices(spark: SparkSession, ws: Workspace, name: str = "stream_menu_prices") -> DataFrame:
    """The current result: latest (sum, count) per key, as (rest_key, avg_main_price, lines)."""
    merged = _merged_changes(spark, ws, name)
    if merged is None:
        return spark.createDataFrame([], "rest_key bigint, avg_main_price double, lines bigint")
    return merged.select(
        "rest_key",
        (F.col("price_sum") / F.col("lines")).alias("avg_main_price"),
        F.col("lines").cast("bigint").alias("lines"),
    )
