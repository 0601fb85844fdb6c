"""Filters on documents keep whole rows, whatever their ids and column names."""

from __future__ import annotations

import pytest

from venuelens.llm import decontamination, exact_dedup, near_dedup

NAMES = ("_id", "_sha", "_row", "row", "Row_", "number", "group", "a.b")


def clean(spark, docs):
    return decontamination.drop_contaminated(docs, spark.createDataFrame([("q", "g h")], "item_id string, text string"))


FILTERS = {
    # Made-up rows: the numbers of those that stay.
    "equal": (lambda spark, docs: exact_dedup.drop_equal_texts(docs), {0, 2, 4, 6, 7, 8}),
    "similar": (lambda spark, docs: near_dedup.drop_near_duplicates(docs), {0, 2, 4, 6, 7, 8, 9}),
    "clean": (clean, {0, 1, 2, 3, 7, 8, 9}),
}


@pytest.mark.parametrize("name", FILTERS)
def test_rows_stay_whole(spark, name):
    texts = [(None, "a b c"), (None, "a b c"), (4, "d e f"), (4, "d e f"), (7, "g h"), (9, "g h"), (None, "G h i"), (4, "j"), (None, ""), (5, None)]
    rows = [(*r, *(f"{n}{i}" for n in NAMES)) for i, r in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *NAMES]).repartition(3)
    apply, numbers = FILTERS[name]
    left = apply(spark, docs)
    assert left.columns == docs.columns
    got = [tuple(r) for r in left.collect()]
    assert set(got) <= set(rows) and len(got) == len(set(got))
    assert sorted(str(r[:2]) for r in got) == sorted(str(texts[i]) for i in (numbers - {8} | {9} if name == "equal" else numbers))
