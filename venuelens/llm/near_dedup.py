"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The global order of all n-grams (by hash) is cut into vertical fragments.  Two
similar sets differ in at most d n-grams, so all but d of their fragments are
equal, and an equal one is among the d + 1 rarest of both.  Only these are
compared, which keeps passages that many documents share out of the search.
Documents that share such a fragment form families, and no link ever leaves a
family.  Within a family, overlaps are counted fragment by fragment and summed
per pair, and the exact similarity decides.

Equal sets are handled once.  Large families are cut into blocks that are
compared two by two in separate tasks, and a task returns a spanning forest of
its links rather than all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .blocks import NOT_SPACE, Block, find_words, mix, shingle_hashes, text_blocks
from .components import connected_components
from .staging import one_row_per_group, written

SHINGLE_WORDS = 5
PERCENT = 80
#: Most documents and n-grams in a block of a family.
BLOCK_SETS = 1500
BLOCK_SHINGLES = 2_000_000
#: N-grams are counted in 2**18 hash buckets, which bounds the table whatever the corpus.
BUCKET_BITS = 18


@dataclass
class Sets:
    """Distinct n-grams of each document of a block, in ascending order, and where each document's begin."""

    shingles: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def ids(self) -> np.ndarray:
        """A hash of each whole set; two different sets share one with a chance of 2**-64."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.shingles + np.uint64(1)))])
        return mix(total[self.first[1:]] - total[self.first[:-1]] + self.sizes.astype(np.uint64))


def join_sets(parts: list[Sets]) -> Sets:
    """The sets of several blocks, one after the other."""
    sizes = np.concatenate([np.zeros(1, np.int64), *(part.sizes for part in parts)])
    return Sets(np.concatenate([part.shingles for part in parts]), np.cumsum(sizes))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_sets(block: Block, size: int) -> Sets:
    """Word n-grams of every document; a document of fewer words has its whole sequence as one."""
    words = find_words(block, NOT_SPACE)
    counts = words.counts
    document = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(document)) + size <= words.first[document + 1]
    hashes, owner = shingle_hashes(words.hashes, size)[inner[: max(0, len(inner) - size + 1)]], document[inner]
    for short in range(1, size):
        rows = np.flatnonzero(counts == short)
        if len(rows):
            hashes = np.concatenate([hashes, shingle_hashes(words.hashes, short)[words.first[rows]]])
            owner = np.concatenate([owner, rows])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Sets(hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1)))


class Fragments:
    """Size classes and the number of fragments for each.

    Linked sets lie in the same class or in neighbouring ones, so every set is
    signed for its own class and for the next one.  The classes reach one beyond
    that of the ``largest`` set, so that a set gets the same signatures whatever
    sets it is signed with.  ``weights`` holds a number for each bucket of
    n-grams, high for rare ones.
    """

    def __init__(self, percent: int, largest: int, weights: np.ndarray):
        self.weights = weights
        self.starts, self.cuts, self.differences = [1], [], []
        while len(self.cuts) < 2 or self.starts[-2] <= largest:
            low = self.starts[-1]
            high = max(low, low * 100 // percent)
            most = 2 * high * (100 - percent) // (100 + percent)
            cuts = 2 * most + 1
            for _ in range(4 if most else 0):  # room for fragments that are empty by chance
                empty = cuts * np.exp(-low / cuts)
                cuts = max(cuts, most + 1 + int(np.ceil(empty + 4 * np.sqrt(empty))))
            self.cuts.append(cuts)
            self.differences.append(most)
            self.starts.append(high + 1)

    def signatures(self, sets: Sets, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each set's rarest fragments for the class ``step`` above its own, with their owners.

        The order depends on a fragment's n-grams alone, so it is the same for all sets.
        A set with so many empty fragments that these alone could be the equal
        ones gets one more signature, which all such sets of the class share.
        """
        sizes = sets.sizes
        group = np.searchsorted(self.starts, sizes, side="right") - 1 + step
        cuts = np.array(self.cuts, dtype=np.uint64)[group]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        if not len(owner):
            return np.zeros(0, np.uint64), owner
        fragment = ((sets.shingles >> np.uint64(32)) * cuts[owner]) >> np.uint64(32)
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (fragment[1:] != fragment[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        sums = np.add.reduceat(mix(sets.shingles), first)
        salt = mix(group.astype(np.uint64) + np.uint64(1 << 40))
        signed, owner = mix(sums + mix(fragment[first]) + salt[owner[first]]), owner[first]
        filled = np.bincount(owner, minlength=len(sizes))
        differences = np.array(self.differences)[group]
        sparse = np.flatnonzero((sizes > 0) & (filled <= differences))
        rarity = np.add.reduceat(self.weights[_buckets(sets.shingles)], first)
        order = np.lexsort((signed, -rarity, owner))
        place = np.arange(len(order)) - np.repeat(np.cumsum(filled) - filled, filled)
        order = order[place <= differences[owner]]
        return np.concatenate([signed[order], mix(salt[sparse])]), np.concatenate([owner[order], sparse])


def _count_shingles(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                total += np.bincount(_buckets(shingle_sets(block, size).shingles), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    return count


def rarity_weights(texts: DataFrame, size: int) -> np.ndarray:
    """A weight for each bucket of n-grams that falls with the number of documents holding them."""
    counts = texts.mapInArrow(_count_shingles(size), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    found = np.ones(1 << BUCKET_BITS, dtype=np.int64)
    found[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return (found.sum() << 10) // len(found) // found + 1


def _name_sets(size: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                sets, rows = shingle_sets(block, size), batch[block.first : block.last]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column(0),
                        "row_key": rows.column(1),
                        "n_shingles": sets.sizes,
                        "set_id": sets.ids.view(np.int64),
                    }
                )

    return name


def _sign(size: int, percent: int, weights: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets = shingle_sets(block, size)
                ids = sets.ids.view(np.int64)
                plan = Fragments(percent, int(sets.sizes.max(initial=1)), weights)
                parts = [plan.signatures(sets, step) for step in (0, 1)]
                signed, owner = (np.concatenate(x) for x in zip(*parts))
                # A set is signed once per task: copies would only repeat the same rows.
                fresh = np.zeros(len(ids), dtype=bool)
                for row, one in enumerate(ids.tolist()):
                    if one not in seen:
                        seen.add(one)
                        fresh[row] = True
                keep = fresh[owner]
                yield pa.record_batch({"set_id": ids[owner[keep]], "signature": signed[keep].view(np.int64)})

    return sign


def link_sets(sets: Sets, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between some sets."""
    count = len(sets.sizes)
    owner = np.repeat(np.arange(count), sets.sizes)
    _, column, times = np.unique(sets.shingles, return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    width = max(64, (4 << 20) // count)
    overlap = np.zeros((count, count), dtype=np.float32)
    for left in range(0, int(shared.sum()), width):  # partial overlaps of one fragment after the other
        own = (column >= left) & (column < left + width)
        table = np.zeros((count, min(width, int(shared.sum()) - left)), dtype=np.float32)
        table[owner[own], column[own] - left] = 1
        overlap += table @ table.T
    sizes = sets.sizes.astype(np.float64)
    free, forest = np.ones(count, dtype=bool), []
    for root in range(count):
        if not free[root]:
            continue
        free[root], reach = False, [root]
        while reach:
            at = reach.pop()
            linked = (100 + percent) * overlap[at].astype(np.float64) >= percent * (sizes[at] + sizes)
            found = np.flatnonzero(linked & free)
            free[found] = False
            reach += found.tolist()
            forest += [(root, int(k)) for k in found]
    return forest


def _link_blocks(size: int, percent: int):
    def solve(texts: dict[int, pa.Scalar]) -> Iterator[tuple[int, int]]:
        names, column = list(texts), pa.array(texts.values(), pa.large_string())
        sets = join_sets([shingle_sets(block, size) for block in text_blocks(column)])
        yield from ((names[a], names[b]) for a, b in link_sets(sets, percent))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, texts, found = None, {}, []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(4)))
            for row, (*group, set_id) in enumerate(keys):
                if group != now:
                    found += solve(texts) if len(texts) > 1 else ()
                    now, texts = group, {}
                texts[set_id] = batch.column(4)[row].as_py()
        found += solve(texts) if len(texts) > 1 else ()
        a, b = zip(*found) if found else ((), ())
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _set_of_text(size: int):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                own = batch[block.first : block.last]
                ids = pa.array(shingle_sets(block, size).ids.view(np.int64))
                yield pa.record_batch([own.column(0), ids, own.column(1)], names=["family", "set_id", "text"])

    return identify


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row per document row: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to.  Texts without words are linked with
    nothing.  Rows with null ids take part; their component is named by a known
    id if it has one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    named_sets = written(rows.mapInArrow(_name_sets(shingle_words), "doc_id long, row_key long, n_shingles long, set_id long"), "named-sets")
    sets = named_sets.where("n_shingles > 0").groupBy("set_id")
    sets = sets.agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))

    # Signatures take as much room as the texts and are read once, so they are not stored.
    weights = rarity_weights(rows.select("text"), shingle_words)
    entries = rows.select("text").mapInArrow(_sign(shingle_words, percent, weights), "set_id long, signature long")
    previous = F.expr("lag(set_id) over (partition by signature order by set_id)")
    candidates = entries.select(F.col("set_id").alias("a"), previous.alias("b")).where("a <> b")
    links = links_in_families(rows, sets, connected_components(candidates), shingle_words, percent)

    joined = sets.join(connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    joined = written(joined.select("set_id", "first_id", F.coalesce("root", "set_id").alias("root")), "set-components")
    names = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "root").select("set_id", "component_id")
    return named_sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def row_key() -> Column:
    """A hash of a row's id and text, by which one of the rows with a set is found again whatever the ids."""
    return F.xxhash64("doc_id", "text")


def links_in_families(rows: DataFrame, sets: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the sets of each family and return a forest of their links (a, b).

    ``rows`` has row_key and text; ``sets`` has set_id, n_shingles and the
    row_key of a row with that set; ``families`` has a root for each set_id (node).
    """
    roots = families.select(F.col("root").alias("node"), "root").distinct()
    members = families.unionByName(roots).select(F.col("node").alias("set_id"), F.col("root").alias("family"))
    members = written(members.join(sets, "set_id"), "families")
    weights = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    # Families grow with the corpus, so they are never broadcast.
    wanted = members.select("family", "row_key").hint("merge")
    texts = rows.join(wanted, "row_key").select("family", "text")
    texts = texts.mapInArrow(_set_of_text(size), "family long, set_id long, text string")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    pairs = (
        texts.join(weights, "family")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "text")
    )
    grouped = pairs.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return grouped.mapInArrow(_link_blocks(size, percent), "a long, b long")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns, with one row of each group of near duplicates.

    The row with the smallest id stays, one without an id only if no row of its group has one.
    """
    def group(rows: DataFrame) -> DataFrame:
        return near_duplicates(rows, shingle_words, percent).withColumnRenamed("component_id", "group")

    return one_row_per_group(docs, group)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group: 3-word n-grams, similarity of 90 percent or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=90)
