"""Balanced shards of a corpus, cut from byte-size prefix sums.

Documents are ordered by the digest of their text, so equal texts lie side by
side.  Bucket totals give the global prefix sum of bytes, and the order is cut
where the sum passes equal targets.  What reaches the driver is bounded by the
number of shards alone: the cut points, and the few groups of equal texts that
are large against a shard, which are placed first so that the cuts fill the
shards around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import written

#: Hexadecimal digits of the digest that name a bucket of the prefix sum: 4,096 buckets.
BUCKET_DIGITS = 3
#: A group of equal texts is placed by itself when it holds over one part in so many of a shard.
LARGE_PART = 64


def _place_large(groups: list, total: int, shards: int) -> tuple[dict[str, int], list[float]]:
    """Put each large group into the emptiest shard; return the bytes that each shard still takes."""
    load, placed = [0] * shards, {}
    for row in sorted(groups, key=lambda r: (-r["bytes"], r["key"])):
        at = min(range(shards), key=lambda k: (load[k], k))
        load[at] += row["bytes"]
        placed[row["key"]] = at
    rest, order = total - sum(load), sorted(load)
    level, below = 0.0, 0
    for n, used in enumerate(order, 1):  # fill the emptiest shards up to one level
        below += used
        level = (rest + below) / n
        if n == shards or level <= order[n]:
            break
    return placed, [max(0.0, level - used) for used in load]


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes; equal texts share a shard.

    A row's size is the UTF-8 length of its text (0 for null) plus 1.  Returns
    doc_id, size, text_crc32, shard, slot; slots count from 0 in each shard.
    A group of equal texts larger than an even share fills a shard alone, and
    the other shards stay even.  Null and repeated ids get rows like any other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("key"),
        ),
        "shard-sizes",
    )
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # At most shards * LARGE_PART groups can be this large.
    large = groups.where(F.col("bytes") * (shards * LARGE_PART) > total).collect()
    placed, room = _place_large(large, total, shards)

    bucket = F.substring("key", 1, BUCKET_DIGITS)
    small = groups.where(F.col("bytes") * (shards * LARGE_PART) <= total).withColumn("bucket", bucket)
    before = small.groupBy("bucket").agg(F.sum("bytes").alias("in_bucket"))
    before = before.select(
        "bucket",
        (F.sum("in_bucket").over(Window.orderBy("bucket")) - F.col("in_bucket")).alias("before"),
    )
    within = Window.partitionBy("bucket").orderBy("key")
    middle = F.col("before") + F.sum("bytes").over(within) - F.col("bytes") / 2
    ends, sum_so_far = [], 0.0
    for part in room:
        sum_so_far += part
        ends.append(sum_so_far)
    shard_of_sum = sum((F.when(middle >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    cuts = (
        small.join(F.broadcast(before), "bucket")
        .select("key", shard_of_sum.alias("shard"))
        .groupBy("shard")
        .agg(F.min("key").alias("first_key"))
        .collect()
    )
    shard = F.lit(0)
    for row in sorted(cuts, key=lambda r: r["first_key"]):
        shard = F.when(F.col("key") >= row["first_key"], row["shard"]).otherwise(shard)
    own = rows.sparkSession.createDataFrame(list(placed.items()), "key string, own int")
    sharded = rows.join(F.broadcast(own), "key", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own", shard).cast("int").alias("shard")
    )
    return _with_slots(sharded)


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: a row's rank in its cell plus the counts of earlier cells."""
    cell = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 4 * BUCKET_DIGITS)).alias("cell")
    cells = sharded.withColumn("cell", cell)
    counts = cells.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (
        cells.withColumn("rank", rank)
        .join(F.broadcast(counts.select("shard", "cell", earlier.alias("earlier"))), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("earlier") + F.col("rank") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies of a text together."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
