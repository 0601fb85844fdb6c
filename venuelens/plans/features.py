"""Jobs that fit and apply the feature encoder and describe the learned features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import features as feat
from venuelens.plans.stages import CURRENT, ScoringRun


def fit_feature_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on qualified partners, store the encoder, write the wide training table; return long values."""
    run = ScoringRun(spark, data_dir)
    encoder = run.encoder()
    train = run.train_features()
    run.ws.stage("train_features_wide", lambda: encoder.to_wide(train, ["global_place_id", "restaurant_key", "restaurant_name"]))
    return encoder.to_long(train)


def encode_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospects in the training schema and scale, from the stored encoder; long values."""
    run = ScoringRun(spark, data_dir)
    fresh = ScoringRun(spark.newSession(), data_dir)
    encoder = fresh.encoder()  # loaded from storage in a fresh session
    prospects = run.prospect_features()
    run.ws.stage("prospect_features_wide", lambda: encoder.to_wide(prospects, ["global_place_id", "restaurant_key", "restaurant_name"]))
    return encoder.to_long(prospects)


def features_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with each record's score and rank, written as the training export."""
    run = ScoringRun(spark, data_dir)
    encoder = run.encoder()
    card = run.scorecard(CURRENT).select("global_place_id", "score", "score_rank")

    def build() -> DataFrame:
        wide = encoder.to_wide(run.train_features(), ["global_place_id", "restaurant_key", "restaurant_name"])
        return wide.join(card, "global_place_id", "left")

    export = run.ws.stage("features_with_target", build)
    return export


def feature_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learned feature with its kind, source column and source value."""
    return ScoringRun(spark, data_dir).encoder().name_map(spark)


def feature_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features the prospects lack, and prospect features training never saw."""
    run = ScoringRun(spark, data_dir)
    trained = run.encoder().name_map(spark).select("feature")
    seen = feat.prospect_vocabulary(run.prepared_prospects())
    return feat.schema_audit(trained, seen)


def scoring_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared prospects plus the qualified partners."""
    return ScoringRun(spark, data_dir).population()


def population_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features of the scoring population, long; the wide table and context are written too."""
    run = ScoringRun(spark, data_dir)
    encoder = run.encoder()
    encoded = run.population_features()
    run.ws.stage("population_features_wide", lambda: encoder.to_wide(encoded, ["global_place_id"]))
    run.ws.stage("population_context", lambda: run.population())
    return encoder.to_long(encoded)


def extract_area_population(spark: SparkSession, data_dir: str, area: str = "SE") -> DataFrame:
    """Population records of one postcode area (exact, case-sensitive), also written as delimited text."""
    from venuelens.sources.sinks import write_delimited

    run = ScoringRun(spark, data_dir)
    rows = run.population().where(F.col("restaurant_area") == F.lit(area))
    run.ws.build_once(f"extract_area_{area}", lambda path: write_delimited(rows, path))
    return rows


CATEGORY_COLUMNS = ("hygiene_rating", "rural_classification", "restaurant_segment", "maps_open_status")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the category columns in the current drop, largest first."""
    from venuelens.operators.stats import value_counts

    return value_counts(ScoringRun(spark, data_dir).partners_raw(CURRENT), CATEGORY_COLUMNS)


def column_role_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared partner column with its feature role and null counts; 'unassigned' flags a column no role covers."""
    from venuelens.operators.audit import column_profile

    run = ScoringRun(spark, data_dir)
    prepared = run.prepared_partners(CURRENT)
    roles = spark.createDataFrame([(c, feat.column_role(c)) for c in prepared.columns], "column string, role string")
    profile = column_profile(prepared, "current").select("column", "rows", "nulls", "null_rate")
    return roles.join(profile, "column", "left")
