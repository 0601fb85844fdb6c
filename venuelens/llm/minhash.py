"""Near-duplicate search with min-max hashing.

Each permutation of the word n-grams gives a set two signature values, its lowest
and its highest n-gram, so half as many hashes are computed.  Both agree between
two sets with a chance equal to their Jaccard similarity.  Bands of lowest values
and bands of highest values go into buckets; sets that meet in a bucket, directly
or through others, form a family, and the exact similarity of their full sets
decides within it.

With 64 bands of 8 values, a pair at a similarity of exactly 0.8 stays unseen with
a chance of 8 in a million, while sets that share one n-gram in fifty meet with a
chance of 2 in 10**12, which keeps families apart in very large collections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import mix, text_blocks
from .components import connected_components
from .near_dedup import Sets, links_in_families, row_key, shingle_sets
from .staging import written

SHINGLE_WORDS = 5
PERCENT = 80
BAND_VALUES = 8
#: Half of the bands hold lowest values, half hold highest ones.
BANDS = 64


def band_keys(sets: Sets, bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """One key per set and band; sets agree on a key if they agree on all values of the band.  No set may be empty."""
    # Odd factors permute the 64-bit numbers.
    factors = mix(np.arange(1, bands // 2 * values + 1, dtype=np.uint64)) | np.uint64(1)
    first = sets.first[:-1]
    keys = np.zeros((len(first), bands), dtype=np.uint64)
    for i, factor in enumerate(factors):
        moved, band = sets.shingles * factor, 2 * (i // values)
        for side, extreme in enumerate((np.minimum, np.maximum)):
            keys[:, band + side] = mix(keys[:, band + side] + extreme.reduceat(moved, first))
    return mix(keys + np.arange(bands, dtype=np.uint64))


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                sets = shingle_sets(block, size)
                ids, sizes = sets.ids.view(np.int64), sets.sizes
                # A set is signed once per task: copies would only repeat the same keys.
                fresh = [row for row, one in enumerate(ids.tolist()) if sizes[row] and not (one in seen or seen.add(one))]
                counts = np.zeros(len(ids) + 1, dtype=np.int32)
                keys = np.zeros((0, BANDS), dtype=np.uint64)
                if fresh:
                    counts[np.array(fresh) + 1] = BANDS
                    kept = np.zeros(len(ids), dtype=bool)
                    kept[fresh] = True
                    own = Sets(sets.shingles[np.repeat(kept, sizes)], np.append(0, np.cumsum(sizes[kept])))
                    keys = band_keys(own)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
                rows = batch[block.first : block.last]
                yield pa.record_batch(
                    [rows.column(0), rows.column(1), pa.array(sizes), pa.array(ids), lists],
                    names=["doc_id", "row_key", "n_shingles", "set_id", "keys"],
                )

    return sign


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` (80 or more).

    Returns one row per document row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to) and kept, true where both ids are equal.
    A text of fewer words than an n-gram has its whole sequence as one.  Texts
    without words are linked with nothing and kept.  Rows without an id take part;
    their component is named by a known id if it has one, else they are kept.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    schema = "doc_id long, row_key long, n_shingles long, set_id long, keys array<long>"
    signed = written(rows.mapInArrow(_sign(shingle_words), schema), "min-max-signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))

    # Neighbours in a bucket are enough to hold a family together.
    entries = signed.select("set_id", F.explode("keys").alias("key"))
    previous = F.expr("lag(set_id) over (partition by key order by set_id)")
    candidates = entries.select(F.col("set_id").alias("a"), previous.alias("b")).where("a <> b")
    links = links_in_families(rows, sets, connected_components(candidates), shingle_words, percent)

    linked = connected_components(links).withColumnRenamed("node", "set_id")
    roots = linked.select(F.col("root").alias("set_id"), "root").distinct()
    members = written(linked.unionByName(roots).join(sets.select("set_id", "first_id"), "set_id"), "linked-sets")
    names = members.groupBy("root").agg(F.min("first_id").alias("name"))
    named = members.join(names, "root").select("set_id", "name")
    # Sets outside the linked ones are named by their own smallest id.
    alone = sets.select("set_id", "first_id").join(named, "set_id", "left")
    component = alone.select("set_id", F.coalesce("name", "first_id").alias("component_id"))
    named_rows = signed.join(component, "set_id", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return named_rows.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: pairs of words, similarity of 80 percent or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
