"""Looked-up feature rows: values by plain counting, and a plan that stays small."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from venuelens.operators.features import FeatureEncoder, FeatureRoles

ROLES = FeatureRoles(flags=(), presence_flags=(("has_u", "u"),), equals_flags=(), numeric=("x",), nominal=("c",), tags=("t", "c_a"))
SCHEMA = "global_place_id string, x double, u string, c string, t string, c_a string"


@pytest.fixture(scope="module")
def places(spark):
    """Made-up places; the category 'a_b' and the tag 'b' of c_a give the same feature name."""
    draw = random.Random(7)
    tags = ["fish bar", "Fish-Bar", "", " café", "grill", "b"]
    rows = []
    for i in range(120):
        text = lambda: draw.choice([None, "", ",".join(draw.choices(tags, k=draw.randint(1, 6)))])
        rows.append((str(i), draw.choice([None, 0.0, -2.5, 4.0]), draw.choice([None, "u"]), draw.choice([None, "A B", "a b", "z"]), text(), text()))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def counted(row, encoder):
    """The raw features of one place, name by name."""
    _, x, u, c, *texts = row
    clean = lambda name: name.lower().replace(" ", "_")
    found = {("c", clean(f"c_{c}")): 1} if c is not None else {}
    for column, text in zip(("t", "c_a"), texts):
        pieces = [] if text is None else [p.lstrip().replace("-", "_").replace(" ", "_") for p in text.split(",")]
        found |= {(column, name): n for name, n in Counter(clean(f"{column}_{p}") for p in pieces).items()}
    found |= {("x", "x"): x or 0.0, ("u", "has_u"): float(u is not None)}
    return [float(found.get((s.source_column, s.feature), 0)) for s in encoder.specs]


def test_rows_equal_plain_counting(places):
    rows, df = places
    encoder = FeatureEncoder.fit(df, ROLES)
    assert len(set(encoder.names)) == len(encoder.names) and "c_a_b" in encoder.names
    want = {row[0]: counted(row, encoder) for row in rows}
    columns = list(zip(*want.values()))
    assert encoder.mins == [min(c) for c in columns] and encoder.maxs == [max(c) for c in columns]
    for row in encoder.transform(encoder.sparse_features(df), keep_raw=True).collect():
        raw = want[row.global_place_id]
        assert row.raw_features == raw
        assert dict(zip(row.sparse_features.places, row.sparse_features["values"])) == {i: v for i, v in enumerate(raw) if v}
        spans = [high - low or 1.0 for low, high in zip(encoder.mins, encoder.maxs)]
        assert row.features == [(v - low) / span for v, low, span in zip(raw, encoder.mins, spans)]


def test_tables_without_rows(places):
    _, df = places
    encoder = FeatureEncoder.fit(df.limit(0), ROLES)
    assert encoder.names == ["has_u", "x"] and encoder.mins == [None, None]
    assert encoder.transform(df.limit(0)).count() == 0
    assert {len(r.features) for r in encoder.transform(df).collect()} == {2}


def test_plan_does_not_grow_with_the_tags(spark):
    def plan_size(tags: int) -> int:
        rows = [(str(i), 1.0, None, None, f"tag{i},tag{i + 1}", None) for i in range(tags)]
        df = spark.createDataFrame(rows, SCHEMA)
        encoder = FeatureEncoder.fit(df, ROLES)
        assert len(encoder.names) > tags
        return len(encoder.transform(df)._jdf.queryExecution().optimizedPlan().toString())

    assert abs(plan_size(2000) - plan_size(20)) < 100
