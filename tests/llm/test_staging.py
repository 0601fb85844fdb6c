"""Stored tables can be read a little at a time, however long their values are."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from venuelens.llm.staging import written


def test_long_values_are_stored_in_small_row_groups(spark):
    # Many different hashes in a row, which hardly compress.
    long = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(16_000)), lambda i: F.sha2(F.concat_ws(" ", "id", i), 256)), "")
    rows = spark.range(0, 80, 1, 1).select("id", long.alias("value"))
    stored = written(rows, "long-values")
    groups = []
    for file in stored.inputFiles():
        found = pq.ParquetFile(file.removeprefix("file://")).metadata
        groups += [found.row_group(i).total_byte_size for i in range(found.num_row_groups)]
    assert max(groups) < 40 << 20
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 80
