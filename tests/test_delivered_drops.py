"""Delivered text files: reading by header name, and scoring with stored models."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T
from venuelens.plans import models
from venuelens.sources.delivered import parse_delivered

DECLARED = T.StructType().add("name", T.StringType()).add("n", T.IntegerType()).add("x", T.DoubleType())


def parse(spark, *contents):
    files = spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_name string, content string")
    return [tuple(r)[1:] for r in parse_delivered(files, DECLARED).orderBy("file_name", "name").collect()]


def test_fields_are_read_by_name_and_type(spark):
    # Made-up files with awkward fields.
    first = ',x,name,n\n0,4.5/5,"a, ""b""\nc","1,204"\n1,1e2, d ,12.0\n'
    second = "n,name,x\nNULL,NA,nan\n"
    assert parse(spark, first, second) == [
        (" d ", 12, 100.0, []),
        ('a, "b"\nc', None, None, ["n", "x"]),
        (None, None, None, []),
    ]


def test_fields_that_a_short_record_lacks_are_null(spark):
    assert parse(spark, "name,n,x\na\nb,1\n") == [("a", None, None, []), ("b", 1, None, [])]


@pytest.mark.parametrize("content", ["name,n\na,1\n", "name,n,x\na,1,2,3\n"])
def test_files_that_do_not_fit_are_errors(spark, content):
    with pytest.raises(Exception, match="lacks the columns|do not match its header"):
        parse(spark, content)
