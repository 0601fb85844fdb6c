"""Large delimited files: many tasks read what a plain reader reads."""

from __future__ import annotations

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.sources.large_files import cut_files, read_large_files

DECLARED = T.StructType().add("id", T.StringType()).add("note", T.StringType()).add("x", T.DoubleType())
# Made-up field texts with everything that quoting allows, and quotes that are ordinary characters.
NOTES = ["plain", "5\" pan", '"a\nb"', '"say ""hi"""', '"\n\n,\n"', '"""\n"""', '""', '"x,\r\ny"', "é", '"long\n' + "line\n" * 60 + '"']


def plain(path: Path) -> list[tuple]:
    with open(path, newline="") as file:
        rows = csv.DictReader(file)
        return sorted((r["id"], r["note"] or None) for r in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_those_of_a_plain_reader(spark, tmp_path, end):
    rnd = random.Random(3)
    files = []
    for k, header in enumerate(["id,note,x", 'x,"two\nlines",note,id']):
        rows = []
        for i in range(400):
            note = rnd.choice(NOTES)
            rows.append(f"{k}-{i:03},{note},1.5" if k == 0 else f"2,,{note},{k}-{i:03}")
        files.append(tmp_path / f"drop-{k}.csv")
        files[-1].write_bytes(end.join([header, *rows]).encode() + end.encode() * k)
    for size in (1, 150, 1 << 20):
        got = read_large_files(spark, [str(f) for f in files], DECLARED, size)
        assert sorted((r.id, r.note) for r in got.collect()) == sorted(plain(files[0]) + plain(files[1]))
        assert {r.x for r in got.select("x").distinct().collect()} == {1.5, 2.0}


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "large.csv"
    body = "".join(f'{i},"a\n{i}",1\n' for i in range(20_000))
    path.write_text("id,note,x\n" + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        assert spark.read.text(str(path), lineSep="\n").select(F.spark_partition_id()).distinct().count() > 3
        got = read_large_files(spark, str(path), DECLARED)
        assert got.where(F.col("note") == F.concat(F.lit("a\n"), "id")).count() == got.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_without_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("id,note,x\n")
    assert cut_files(spark, str(tmp_path)).count() == 0
