"""Jobs follow their options, recover from a half-written commit and read dates strictly."""

from __future__ import annotations

from venuelens.functions.dates import parse_local_timestamp
from venuelens.operators.qualify import QualifyOptions
from venuelens.operators.stats import exact_quantiles
from venuelens.plans import preparation
from venuelens.sources.workspace import COMMIT_MARKER, Workspace


def test_options_are_not_answered_from_a_default_run(spark, small_dir):
    assert preparation.qualify_partners(spark, small_dir).count() > 0
    assert preparation.qualify_partners(spark, small_dir, QualifyOptions(min_orders=10**9)).count() == 0


def test_an_empty_marker_counts_as_none(spark, scratch):
    ws = Workspace(spark, f"{scratch}/half-commit")
    ws.files.write_text(ws.path("table", COMMIT_MARKER), "")
    spark.range(1).write.parquet(ws.path("table", "half-written"))
    assert ws.stage("table", lambda: spark.range(5)).count() == 5
    assert ws.stage("table", lambda: spark.range(9)).count() == 5


def test_a_date_ends_with_its_text(spark):
    rows = spark.createDataFrame([("2023-01-01\n",), ("2023-01-01",)], "t string")
    assert [r[0] is None for r in rows.select(parse_local_timestamp(rows.t)).collect()] == [True, False]


def test_quantiles_between_equal_values_are_that_value(spark):
    rows = spark.createDataFrame([(7.3,)] * 90 + [(float(k),) for k in range(73)], "v double")
    levels = [k / 10 for k in range(11)]
    one, other = (exact_quantiles(rows.repartition(n), "v", levels).first().quantiles for n in (1, 8))
    values = sorted([7.3] * 90 + [float(k) for k in range(73)])
    assert one == other
    assert one.count(7.3) == sum(values[int(162 * k / 10)] == values[-int(-162 * k // 10)] == 7.3 for k in range(11))
