"""Feature encoding: flags, numbers, category indicators and tag counts, min-max scaled.

Fitting takes two passes over the training rows: one ``distinct`` pass for the
vocabularies of every category and tag column together, and one aggregate for
the ranges of all features.  Only the vocabulary and the ranges reach the
driver.  Applying the encoder is a single projection with no shuffle: each
row's features become one ``array<double>`` column in ascending name order,
so hundreds of features do not widen the row schema.

Names are ``<column>_<value>`` lower-cased with spaces as '_'; values whose
names collide after lower-casing share one feature (indicators merge, tag
counts add up).  Nulls become 0 before scaling, so 0 takes part in the
fitted range.  A stored encoder keeps ranges by feature name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.functions.text import feature_name, split_tags
from venuelens.operators.feature_rows import FeatureRows

FLAG = "flag"
NUMERIC = "numeric"
INDICATOR = "indicator"
TAG = "tag"


@dataclass(frozen=True)
class FeatureRoles:
    """Which input columns feed which kind of feature."""

    flags: tuple[str, ...] = ("maps_active", "courier_a_active", "courier_b_active", "guide_active")
    presence_flags: tuple[tuple[str, str], ...] = (("url_has", "url"),)
    equals_flags: tuple[tuple[str, str, str], ...] = (("maps_open_status_isopen", "maps_open_status", "OPEN"),)
    numeric: tuple[str, ...] = (
        "restaurant_decile",
        "population_density",
        "maps_rating",
        "maps_reviews",
        "courier_a_rating",
        "courier_a_reviews",
        "courier_b_rating",
        "courier_b_reviews",
        "guide_rating",
        "guide_reviews",
        "total_rating",
        "total_reviews",
        "district_num",
    )
    nominal: tuple[str, ...] = ("hygiene_rating", "rural_classification", "restaurant_segment")
    tags: tuple[str, ...] = ("maps_location_types",)
    descriptive: tuple[str, ...] = field(default=("global_place_id", "restaurant_key", "restaurant_name"))


# The short feature list of the compact model.
COMPACT_FEATURES = (
    "maps_rating",
    "courier_a_rating",
    "courier_b_rating",
    "guide_rating",
    "total_reviews",
    "url_has",
    "restaurant_decile",
    "district_num",
    "population_density",
    "rural_classification_rural_town_and_fringe",
    "restaurant_segment_2._wealthy",
    "restaurant_segment_3._younger_urban_spender",
    "restaurant_segment_7._older_suburban_spender",
    "maps_open_status_isopen",
)

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("source_column", T.StringType(), False),
        T.StructField("source_value", T.StringType(), True),
        T.StructField("rule", T.StringType(), False),
        T.StructField("min", T.DoubleType(), True),
        T.StructField("max", T.DoubleType(), True),
    ]
)


@dataclass(frozen=True)
class FeatureSpec:
    feature: str
    kind: str
    source_column: str
    source_value: str | None
    rule: str  # value | present | equals:<text> | indicator | tag


def _nominal_name(column: str) -> Column:
    return feature_name(F.concat(F.lit(f"{column}_"), F.col(column)))


def fixed_specs(roles: FeatureRoles) -> list[FeatureSpec]:
    """Flag and numeric features, which do not depend on the data."""
    specs = [FeatureSpec(c, FLAG, c, None, "value") for c in roles.flags]
    specs += [FeatureSpec(name, FLAG, src, None, "present") for name, src in roles.presence_flags]
    specs += [FeatureSpec(name, FLAG, src, None, f"equals:{value}") for name, src, value in roles.equals_flags]
    specs += [FeatureSpec(c, NUMERIC, c, None, "value") for c in roles.numeric]
    return specs


def _tag_entry(column: str):
    def entry(t: Column) -> Column:
        return F.struct(
            feature_name(F.concat(F.lit(f"{column}_"), t)).alias("feature"),
            F.lit(TAG).alias("kind"),
            F.lit(column).alias("source_column"),
            t.alias("source_value"),
        )

    return entry


def learned_vocabulary(df: DataFrame, roles: FeatureRoles = FeatureRoles()) -> DataFrame:
    """Distinct (feature, kind, source_column, source_value) of category and tag columns, in one pass."""
    entries = []
    for column in roles.nominal:
        entries.append(
            F.array(
                F.when(
                    F.col(column).isNotNull(),
                    F.struct(
                        _nominal_name(column).alias("feature"),
                        F.lit(INDICATOR).alias("kind"),
                        F.lit(column).alias("source_column"),
                        F.col(column).alias("source_value"),
                    ),
                )
            )
        )
    for column in roles.tags:
        entries.append(F.transform(split_tags(F.col(column)), _tag_entry(column)))
    if not entries:
        return df.sparkSession.createDataFrame(
            [], "feature string, kind string, source_column string, source_value string"
        )
    exploded = df.select(F.explode(F.filter(F.concat(*entries), lambda e: e.isNotNull())).alias("e")).select("e.*")
    # Raw values that collide after lower-casing share a feature; the smallest names it.
    return exploded.groupBy("feature", "kind", "source_column").agg(F.min("source_value").alias("source_value"))


def fixed_value(spec: FeatureSpec) -> Column:
    """Unscaled value of a flag or numeric feature, with nulls as 0."""
    source = F.col(spec.source_column)
    if spec.rule == "value":
        value = source.cast("double")
    elif spec.rule == "present":
        value = source.isNotNull().cast("double")
    elif spec.rule.startswith("equals:"):
        value = source.eqNullSafe(F.lit(spec.rule[len("equals:"):])).cast("double")
    else:
        raise ValueError(f"unknown feature rule {spec.rule}")
    return F.coalesce(value, F.lit(0.0))


def _names_of(column: str, rule: str) -> Column:
    """The feature names that a record's category or tag column stands for, with repeats."""
    if rule == INDICATOR:
        return F.array_compact(F.array(_nominal_name(column)))
    return F.transform(split_tags(F.col(column)), lambda t: feature_name(F.concat(F.lit(f"{column}_"), t)))


class FeatureEncoder:
    """Fitted vocabulary and ranges; encodes rows into a scaled ``features`` array."""

    def __init__(self, specs: Sequence[FeatureSpec], mins: Sequence[float | None], maxs: Sequence[float | None]):
        order = sorted(range(len(specs)), key=lambda i: specs[i].feature)
        self.specs = [specs[i] for i in order]
        self.mins = [mins[i] for i in order]
        self.maxs = [maxs[i] for i in order]

    # -- fitting ------------------------------------------------------------
    @classmethod
    def fit(cls, train: DataFrame, roles: FeatureRoles = FeatureRoles()) -> "FeatureEncoder":
        vocab = learned_vocabulary(train, roles).collect()
        specs = fixed_specs(roles)
        taken = {s.feature for s in specs}
        for row in sorted(vocab, key=lambda r: r["feature"]):
            if row["feature"] in taken:
                continue
            taken.add(row["feature"])
            rule = INDICATOR if row["kind"] == INDICATOR else TAG
            specs.append(FeatureSpec(row["feature"], row["kind"], row["source_column"], row["source_value"], rule))
        unscaled = cls(specs, [None] * len(specs), [None] * len(specs))
        # Every record also brings the place -1, whose count is the number of records.
        record = F.array(F.struct(F.lit(-1).alias("places"), F.lit(0.0).alias("values")))
        cells = unscaled.sparse_features(train, "row").select(
            F.explode(F.concat(record, F.arrays_zip("row.places", "row.values"))).alias("cell")
        )
        found = cells.groupBy("cell.places").agg(F.min("cell.values"), F.max("cell.values"), F.count("*")).collect()
        ranges = {place: (low, high, times) for place, low, high, times in found}
        if not ranges:
            return unscaled
        records = ranges[-1][2]
        mins, maxs = [], []
        for place in range(len(unscaled.specs)):
            low, high, times = ranges.get(place, (0.0, 0.0, 0))
            if times < records:  # the others have 0
                low, high = float(np.fmin(low, 0.0)), float(np.maximum(high, 0.0))
            mins.append(low)
            maxs.append(high)
        return cls(unscaled.specs, mins, maxs)

    # -- applying -----------------------------------------------------------
    @property
    def names(self) -> list[str]:
        return [s.feature for s in self.specs]

    def _rows(self) -> tuple[FeatureRows, Column, list[Column]]:
        """The layout of the features with the numbers and name lists that a record brings."""
        fixed, learned = [], {}
        for place, spec in enumerate(self.specs):
            if spec.rule in (INDICATOR, TAG):
                learned.setdefault((spec.source_column, spec.rule), []).append((spec.feature, place))
            else:
                fixed.append(place)
        layout = FeatureRows(len(self.specs), tuple(fixed), tuple(tuple(zip(*entries)) for entries in learned.values()))
        numbers = F.array(*[fixed_value(self.specs[place]) for place in fixed]).cast("array<double>")
        return layout, numbers, [_names_of(*source) for source in learned]

    def sparse_features(self, df: DataFrame, output: str = "sparse_features") -> DataFrame:
        """Add the unscaled features that are not 0, as (places, values) in feature order."""
        layout, numbers, names = self._rows()
        return df.withColumn(output, layout.sparse(numbers, names))

    def raw_features(self, df: DataFrame, output: str = "raw_features") -> DataFrame:
        """Add the unscaled feature array (nulls as 0) in feature order."""
        layout, numbers, names = self._rows()
        size = len(self.specs)
        return df.withColumn(output, layout.dense(numbers, names, [0.0] * size, [1.0] * size))

    def transform(self, df: DataFrame, output: str = "features", keep_raw: bool = False) -> DataFrame:
        """Add the scaled feature array; a training range of 0 only shifts by the minimum."""
        mins = [0.0 if m is None else float(m) for m in self.mins]
        spans = []
        for mn, mx in zip(self.mins, self.maxs):
            span = None if mn is None or mx is None else float(mx) - float(mn)
            spans.append(1.0 if not span else span)
        layout, numbers, names = self._rows()
        scaled = df.withColumn(output, layout.dense(numbers, names, mins, spans))
        return self.raw_features(scaled) if keep_raw else scaled

    # -- views --------------------------------------------------------------
    def to_long(self, encoded: DataFrame, key: str = "global_place_id", column: str = "features") -> DataFrame:
        """One row per (record, feature) with its value, zeros included."""
        names = F.array(*[F.lit(n) for n in self.names])
        return encoded.select(key, F.posexplode(column).alias("_pos", "value")).select(
            key, F.element_at(names, F.col("_pos") + 1).alias("feature"), "value"
        )

    def to_wide(self, encoded: DataFrame, keep: Sequence[str], column: str = "features") -> DataFrame:
        """One column per feature (names as produced, dots included)."""
        return encoded.select(*keep, *[F.col(column)[i].alias(n) for i, n in enumerate(self.names)])

    def positions(self, names: Sequence[str]) -> list[int]:
        index = {n: i for i, n in enumerate(self.names)}
        missing = [n for n in names if n not in index]
        if missing:
            raise KeyError(f"features not learned: {missing}")
        return [index[n] for n in names]

    def name_map(self, spark: SparkSession) -> DataFrame:
        rows = [(s.feature, s.kind, s.source_column, s.source_value) for s in self.specs]
        return spark.createDataFrame(rows, "feature string, kind string, source_column string, source_value string")

    # -- storage ------------------------------------------------------------
    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, s.feature, s.kind, s.source_column, s.source_value, s.rule, self.mins[i], self.maxs[i])
            for i, s in enumerate(self.specs)
        ]
        return spark.createDataFrame(rows, SPEC_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary and ranges as a small Parquet table (shared storage on a cluster)."""
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
        specs = [FeatureSpec(r["feature"], r["kind"], r["source_column"], r["source_value"], r["rule"]) for r in rows]
        return cls(specs, [r["min"] for r in rows], [r["max"] for r in rows])


# Prepared columns that feed no feature on purpose.
UNUSED_COLUMNS = (
    "restaurant_id_local",
    "restaurant_district",
    "district_city",
    "restaurant_postcode",
    "cuisine_primary",
    "cuisine_secondary",
    "online_date",
    "chain_flag",
    "grocery_flag",
    "rest_group",
    "platform_rating",
    "platform_reviews",
    "maps_primary_cuisine",
    "maps_cuisine_types",
    "delivery_package",
    "restaurant_area",
    "cuisine",
    "online_ts",
    "in_operation_flag",
    "model_training_data",
    "platform_active",
    "avg_main_price",
    "total_rating_with_platform",
)
UNUSED_PREFIXES = ("decile_", "hva_")


def column_role(name: str, roles: FeatureRoles = FeatureRoles()) -> str:
    """The role of an input column: descriptive, flag, numeric, nominal, nested, unused or unassigned."""
    if name in roles.descriptive:
        return "descriptive"
    if name in roles.flags or name in {s for _n, s in roles.presence_flags} or name in {s for _n, s, _v in roles.equals_flags}:
        return "flag"
    if name in roles.numeric:
        return "numeric"
    if name in roles.nominal:
        return "nominal"
    if name in roles.tags:
        return "nested"
    if name in UNUSED_COLUMNS or name.startswith(UNUSED_PREFIXES):
        return "unused"
    return "unassigned"


def prospect_vocabulary(df: DataFrame, roles: FeatureRoles = FeatureRoles()) -> DataFrame:
    """Feature names the raw encoding of ``df`` would produce before alignment."""
    spark = df.sparkSession
    fixed = spark.createDataFrame([(s.feature,) for s in fixed_specs(roles)], "feature string")
    return fixed.unionByName(learned_vocabulary(df, roles).select("feature")).distinct()


def schema_audit(train_names: DataFrame, other_names: DataFrame) -> DataFrame:
    """Features in exactly one of the two sets, labelled by which side lacks them."""
    t = train_names.select("feature", F.lit(True).alias("_t")).distinct()
    o = other_names.select("feature", F.lit(True).alias("_o")).distinct()
    joined = t.join(o, "feature", "full")
    status = F.when(F.col("_o").isNull(), F.lit("absent_in_prospects")).when(F.col("_t").isNull(), F.lit("unseen_in_training"))
    return joined.where(F.col("_t").isNull() | F.col("_o").isNull()).select("feature", status.alias("status"))
