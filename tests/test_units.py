"""Hand-worked cases on small rows built by the tests, including awkward ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.dates import is_bad_date_text, parse_local_timestamp
from venuelens.functions.numeric import round_half_even, row_mean
from venuelens.functions.text import bundle_flag, cuisine_pair, district_area, district_number, split_tags, tag_counts
from venuelens.operators import audit, scorecard, segments, stats
from venuelens.operators.features import FeatureEncoder, FeatureRoles
from venuelens.operators.prepare import engineer_tenure
from venuelens.operators.qualify import QualifyOptions, qualification_funnel, qualify
from venuelens.sources.tables import DECILES, PARTNER_SCHEMA, decile_column


def test_bundle_words_match_substrings(spark):
    df = spark.createDataFrame([("Dinner for 2",), ("Oatmeal",), ("Forest cake",), (None,), ("MEAL DEAL",), ("Sunset Roll",)], "n string")
    got = [r[0] for r in df.select(bundle_flag(F.col("n"))).collect()]
    assert got == [1, 1, 0, 0, 1, 1]


def test_district_number_and_area(spark):
    df = spark.createDataFrame([("SE15",), ("EC1A",), (None,), ("",), ("ABC",), (" n3 2a",)], "d string")
    got = df.select(district_number(F.col("d")), district_area(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(15, "SE"), (1, "ECA"), (None, None), (None, ""), (None, "ABC"), (32, " n a")]


def test_cuisine_pair_always_two(spark):
    df = spark.createDataFrame([("Thai", None), ("Thai", ""), (None, "Pizza")], "a string, b string")
    got = [r[0] for r in df.select(cuisine_pair(F.col("a"), F.col("b"))).collect()]
    assert got == [["Thai", ""], ["Thai", ""], [None, "Pizza"]]


def test_tags_strip_leading_space_only(spark):
    df = spark.createDataFrame([("meal-takeaway, fast food,bar ,bar,bar",), (None,), ("\tcafe,,x",)], "t string")
    rows = df.select(F.sort_array(tag_counts(split_tags(F.col("t")))).alias("c")).collect()
    assert {(s["tag"], s["tag_count"]) for s in rows[0]["c"]} == {("meal_takeaway", 1), ("fast_food", 1), ("bar_", 1), ("bar", 2)}
    assert rows[1]["c"] == []
    assert {(s["tag"], s["tag_count"]) for s in rows[2]["c"]} == {("cafe", 1), ("", 1), ("x", 1)}


def test_row_mean_counts_zeros(spark):
    df = spark.createDataFrame([(4.0, None, 0.0, None), (None, None, None, None)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(row_mean([F.col(c) for c in "abcd"])).collect()]
    assert got == [2.0, None]


def test_half_even_rounding_on_scaled_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 1.01, 0.55, 2.5]


def test_strict_dates(spark):
    texts = ["2024-02-29 10:11:12", "2023-02-29", "2023-03-01", "unknown", None, " 2023-03-01", "2023-03-01 24:00:00",
             "2023-03-01 10:00:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_local_timestamp(F.col("t")).alias("ts"), is_bad_date_text(F.col("t")).alias("bad")).collect()
    assert rows[0]["ts"] == dt.datetime(2024, 2, 29, 10, 11, 12)
    assert rows[2]["ts"] == dt.datetime(2023, 3, 1)
    assert [r["bad"] for r in rows] == [False, True, False, True, False, True, True, True]


def test_tenure_cutoff_from_latest_time(spark):
    schema = "online_ts timestamp_ntz"
    rows = [(dt.datetime(2024, 2, 29),), (dt.datetime(2023, 3, 1),), (dt.datetime(2023, 2, 28),), (None,)]
    got = [r["in_operation_flag"] for r in engineer_tenure(spark.createDataFrame(rows, schema)).collect()]
    assert got == [None, None, 1, None]


def _card_rows(spark, entries):
    """Qualified-like rows: key, decile counts as dicts, totals, decile and platform rating."""
    fields = [T.StructField("global_place_id", T.StringType()), T.StructField("restaurant_key", T.LongType())]
    for measure in ("orders", "customers"):
        fields += [T.StructField(decile_column(d, measure), T.LongType()) for d in DECILES]
    fields += [T.StructField("decile_total_orders", T.LongType()), T.StructField("decile_total_customers", T.LongType())]
    for extra in ("restaurant_name", "restaurant_district"):
        fields.append(T.StructField(extra, T.StringType()))
    fields += [
        T.StructField("cuisine", T.ArrayType(T.StringType())),
        T.StructField("avg_main_price", T.DoubleType()),
        T.StructField("restaurant_decile", T.DoubleType()),
        T.StructField("total_rating_with_platform", T.DoubleType()),
    ]
    rows = []
    for key, orders, customers, tot_o, tot_c in entries:
        row = [f"p{key}", key]
        row += [orders.get(d) for d in DECILES] + [customers.get(d) for d in DECILES]
        row += [tot_o, tot_c, f"n{key}", "D1", ["a", ""], None, 5.0, None]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, T.StructType(fields))


def test_scorecard_worked_example(spark):
    entries = [
        (1, {1: 10, 5: 30, 10: 60}, {1: 5, 5: 15, 10: 20}, 100, 40),
        (2, {1: 200}, {1: 100}, 200, 100),
        (3, {9: 100}, {9: 50}, 125, 50),
        (4, {}, {}, 100, 0),
    ]
    card = {r["restaurant_key"]: r for r in scorecard.build_scorecard(_card_rows(spark, entries)).collect()}
    assert card[1]["mean_decile_order"] == pytest.approx(7.6)
    assert card[1]["mean_decile_customer"] == pytest.approx(7.0)
    assert (card[1]["top_orders_pcn"], card[1]["top_customers_pcn"], card[1]["top_repeat_orders"]) == (60.0, 50.0, 3.0)
    assert card[1]["score"] == pytest.approx(7.3)
    assert (card[2]["top_orders_pcn"], card[2]["top_repeat_orders"], card[2]["score"]) == (0.0, 0.0, 1.0)
    assert card[3]["mean_decile_order"] == pytest.approx(7.2) and card[3]["mean_decile_customer"] == pytest.approx(9.0)
    assert (card[3]["top_orders_pcn"], card[3]["top_repeat_orders"]) == (100.0, 2.0)
    assert card[3]["score"] == pytest.approx(8.1)
    assert card[4]["top_orders_pcn"] is None and card[4]["top_repeat_orders"] == 0.0 and card[4]["score"] == 0.0
    assert [card[k]["top_orders_pcn_scaled"] for k in (1, 2, 3, 4)] == [pytest.approx(0.6), 0.0, 1.0, None]
    assert [card[k]["score_rank"] for k in (1, 2, 3, 4)] == [7, 4, 10, 1]


def test_rank_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 1, 1, 1, 2, 3)], "score double")
    assert [r["score_rank"] for r in scorecard.rank_scores(df).orderBy("score").collect()] == [1, 1, 1, 1, 2, 4]
    flat = spark.createDataFrame([(5.0,), (5.0,)], "score double")
    assert [r["score_rank"] for r in scorecard.rank_scores(flat).collect()] == [0, 0]


def test_rolling_share_needs_both_deciles(spark):
    # Orders of deciles 1..5 are 10, 20, null, 5, 5 against a total of 40.
    card = _card_rows(spark, [(7, {1: 10, 2: 20, 4: 5, 5: 5}, {1: 1}, 40, 1)])
    dist = {r["decile"]: r for r in scorecard.decile_distribution(card).collect()}
    assert [dist[d]["pcn_orders"] for d in (1, 2, 3, 4, 5)] == [25.0, 50.0, 0.0, 12.5, 12.5]
    assert [dist[d]["pcn_orders_rolling"] for d in (1, 2, 3, 4, 5)] == [None, 75.0, 50.0, 12.5, 25.0]
    assert dist[1]["band"] == "bottom" and dist[9]["band"] == "top" and dist[1]["band_orders"] == 35


def test_repeated_keys_add_up_in_long_views(spark):
    card = _card_rows(spark, [(9, {10: 5}, {10: 1}, 5, 1), (9, {10: 7}, {10: 0}, 7, 0)])
    bands = {r["band"]: r for r in scorecard.band_shares(card).collect()}
    assert bands["top"]["band_orders"] == 12 and bands["top"]["repeat_orders"] == 12.0
    assert bands["bottom"]["repeat_orders"] == 0.0 and bands["top"]["orders_pcn"] == 100.0
    assert scorecard.repeated_keys(card).collect()[0]["records"] == 2


def test_qualification_nulls_fail_and_switches(spark):
    rows = [(1, 0, 0, 100), (1, 0, 1, 99), (None, 0, 0, 500), (1, None, 1, 500), (1, 0, None, 500), (1, 0, 1, 500)]
    df = spark.createDataFrame(rows, "in_operation_flag int, grocery_flag int, chain_flag int, decile_total_orders bigint")
    assert qualify(df).count() == 2
    assert qualify(df, QualifyOptions(include_chains=False)).count() == 1
    assert qualify(df, QualifyOptions(False, False)).count() == 0
    funnel = [r["rows"] for r in qualification_funnel(df).orderBy("step").collect()]
    assert funnel == [6, 5, 4, 3, 2]


def test_minmax_encoder_fit_and_apply(spark):
    roles = FeatureRoles(flags=(), presence_flags=(), equals_flags=(), numeric=("x",), nominal=("c",), tags=("t",))
    train = spark.createDataFrame([("a", None, "A b", "x, y"), ("b", 4.0, "a B", None), ("c", 5.0, None, "y,y")],
                                  "global_place_id string, x double, c string, t string")
    enc = FeatureEncoder.fit(train, roles)
    assert enc.names == ["c_a_b", "t_x", "t_y", "x"]
    other = spark.createDataFrame([("d", 4.0, "z", "y"), ("e", 10.0, "A B", "q")], "global_place_id string, x double, c string, t string")
    got = {r["global_place_id"]: r["features"] for r in enc.transform(other).collect()}
    assert got["d"] == [0.0, 0.0, 0.5, pytest.approx(0.8)]
    assert got["e"] == [1.0, 0.0, 0.0, pytest.approx(2.0)]
    flat = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "global_place_id string, x double")
    enc2 = FeatureEncoder.fit(flat, FeatureRoles(flags=(), presence_flags=(), equals_flags=(), numeric=("x",), nominal=(), tags=()))
    test = spark.createDataFrame([("c", 5.0), ("d", 7.0)], "global_place_id string, x double")
    assert [r["features"][0] for r in enc2.transform(test).orderBy("global_place_id").collect()] == [0.0, 2.0]


def test_encoder_round_trip(spark, scratch):
    roles = FeatureRoles(flags=(), presence_flags=(), equals_flags=(), numeric=("x",), nominal=("c",), tags=())
    train = spark.createDataFrame([("a", 1.0, "u"), ("b", 3.0, "v")], "global_place_id string, x double, c string")
    enc = FeatureEncoder.fit(train, roles)
    enc.save(spark, f"{scratch}/encoder")
    back = FeatureEncoder.load(spark, f"{scratch}/encoder")
    assert back.names == enc.names and back.mins == enc.mins and back.maxs == enc.maxs


def test_lookup_last_wins_and_never_adds_rows(spark):
    cur = spark.createDataFrame([("c1", 1), ("c2", 2), ("c3", None)], "global_place_id string, restaurant_key bigint")
    prev = spark.createDataFrame([("p1", 1, 3.0), ("p3", 1, None), ("p2", 1, 4.0), ("p4", None, 1.0)],
                                 "global_place_id string, restaurant_key bigint, maps_rating double")
    got = {r["global_place_id"]: r["prev"] for r in audit.lookup(cur, prev, "restaurant_key", "maps_rating", "global_place_id", "prev").collect()}
    assert got == {"c1": None, "c2": None, "c3": None}
    prev2 = prev.where(F.col("global_place_id") != "p3")
    got2 = {r["global_place_id"]: r["prev"] for r in audit.lookup(cur, prev2, "restaurant_key", "maps_rating", "global_place_id", "prev").collect()}
    assert got2 == {"c1": 4.0, "c2": None, "c3": None}


def test_snapshot_diff_labels(spark):
    old = spark.createDataFrame([("a", "x", 1, 1.0), ("b", "y", 2, 2.0), ("c", None, 3, 3.0)],
                                "global_place_id string, restaurant_name string, restaurant_key bigint, score double")
    new = spark.createDataFrame([("a", "x", 1, 3.0), ("d", "z", 4, 1.0), ("c", None, 3, 0.0)],
                                "global_place_id string, restaurant_name string, restaurant_key bigint, score double")
    got = {r["global_place_id"]: r["change"] for r in audit.snapshot_diff(old, new).collect()}
    assert got == {"a": "both", "b": "removed", "c": "removed", "d": "new"}


def test_regression_metrics_worked_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (None, 1.0)], "y double, p double")
    r = stats.regression_metrics(df, "y", "p").collect()[0]
    assert (r["n"], r["r2"]) == (3, pytest.approx(0.5))
    assert r["mae"] == pytest.approx(1 / 3) and r["mse"] == pytest.approx(1 / 3)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert stats.regression_metrics(const, "y", "p").collect()[0]["r2"] == 1.0


def test_profile_standardises_across_clusters(spark):
    means = spark.createDataFrame([(3, 0, "f", 0, 1.0), (3, 1, "f", 0, 3.0), (3, 0, "g", 1, 2.0), (3, 1, "g", 1, 2.0)],
                                  "k int, cluster int, feature string, col_index int, value double")
    got = {(r["cluster"], r["feature"]): r["value"] for r in segments.cluster_profile(means).collect()}
    assert got == {(0, "f"): -1.0, (1, "f"): 1.0, (0, "g"): 0.0, (1, "g"): 0.0}


def test_nearest_centre_ties_to_lower_cluster(spark):
    df = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 1.0]), ("c", [0.5, 0.5])], "global_place_id string, features array<double>")
    got = {r["global_place_id"]: (r["cluster"], r["distance"]) for r in segments.assign_to_centres(df, [[0.0, 0.0], [1.0, 1.0]], 2).collect()}
    assert got == {"a": (0, 0.0), "b": (1, 0.0), "c": (0, 0.5)}


def test_top_features_order_and_ties(spark):
    centres = segments.centres_long({3: [[1.0, 2.0, 2.0, 0.5]]}, ["a", "b", "c", "d"], spark)
    top = [(r["rank"], r["feature"]) for r in segments.top_features(centres).orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "b"), (3, "c")]
    report = segments.cluster_report(segments.top_features(centres)).collect()[0]["line"]
    assert report == "Cluster 0: a, b, c"


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)] + [("g", None)], "grp string, x double")
    r = stats.box_stats(df, "x", ["grp"]).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_declared_schema_is_checked(spark):
    from venuelens.sources.tables import SchemaMismatch, check_schema

    df = spark.createDataFrame([("a", "1")], "global_place_id string, restaurant_key string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, PARTNER_SCHEMA)


def test_quantiles_equal_those_of_sorted_lists(spark):
    import random

    rnd = random.Random(5)
    # One hot group holds most rows; values mix ties and continuous draws.
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice("abc"),
             float(rnd.randint(0, 50)) if rnd.random() < 0.5 else rnd.random()) for _ in range(3000)]
    rows += [("single", 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    levels = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: (r["n"], r["quantiles"]) for r in stats.exact_quantiles(df, "x", levels, ["g"]).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        expected = []
        for q in levels:
            at = q * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            expected.append(low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high)
        assert got[g] == (len(values), expected)


def test_quantile_edges_of_tied_scores_do_not_depend_on_partitions(spark):
    # Positions 0, 1.5, 3, 4.5, 6 of 1, 7.3 (five times), 9: only exact ties give an edge of exactly 7.3.
    df = spark.createDataFrame([(x,) for x in [1.0, 7.3, 7.3, 7.3, 7.3, 7.3, 9.0]], "x double")
    for parts in (1, 3, 7):
        row = stats.exact_quantiles(df.repartition(parts), "x", [0.0, 0.25, 0.5, 0.75, 1.0]).first()
        assert (row.n, row.quantiles) == (7, [1.0, 7.3, 7.3, 7.3, 9.0])
    none = stats.exact_quantiles(df.limit(0), "x", [0.5]).first()
    assert (none.n, none.quantiles) == (0, None)


def test_approximate_edges_interpolate_like_exact_ones(spark):
    df = spark.createDataFrame([(float(i * i),) for i in range(48)] + [(None,)], "x double")
    exact = scorecard.quantile_edges(df, "x", 10).first()[0]
    approx = scorecard.quantile_edges(df, "x", 10, approx_accuracy=10_000).first()[0]
    assert approx == pytest.approx(exact, abs=1e-9)
