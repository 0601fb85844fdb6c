"""Jobs over a prospect drop as delivered: text files, read, merged into the known prospects and scored with stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators.updates import merge_drop
from venuelens.plans.models import ModelRun, TrainingOptions, batch_predict, score_prospects
from venuelens.sources.delivered import parse_delivered
from venuelens.sources.tables import PROSPECT_SCHEMA, read_menu, read_prospects, read_table
from venuelens.sources.workspace import workspace_for

REPORTED = (
    "file_name", "global_place_id", "restaurant_key", "restaurant_name", "restaurant_district", "online_date",
    "chain_flag", "decile_total_orders", "maps_rating", "courier_a_reviews", "total_reviews", "restaurant_decile",
    "population_density", "url", "maps_location_types", "bad_columns",
)


def _typed_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered drop with all declared columns, written once."""
    files = read_table(spark, data_dir, "prospect_drop_files")
    return workspace_for(spark, data_dir, "prospect_drop_files").stage("delivered_prospects", lambda: parse_delivered(files, PROSPECT_SCHEMA))


def read_delimited_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main columns of every delivered prospect, and which of its fields could not be read."""
    return _typed_drop(spark, data_dir).select(*REPORTED)


def score_new_drop(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Predicted scores of every delivered prospect under the models of the last training.

    Only a folder that was never trained on is trained here; files that arrive
    later refit nothing.
    """
    folder = ModelRun(spark, data_dir, options).last_trained()
    drop = _typed_drop(spark, data_dir)
    scored = score_prospects(spark.newSession(), drop, read_menu(spark, data_dir), folder, ("file_name", "global_place_id"))
    ws = workspace_for(spark, data_dir, "prospect_drop_files", "menu_items").scoped("scored", folder)
    return ws.stage("delivered_predictions", lambda: scored)


UPDATED = (
    "restaurant_key", "restaurant_name", "restaurant_district", "cuisine_secondary", "maps_rating", "total_reviews", "population_density",
)


def _updated_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known prospects brought up to date with the delivered drop, all declared columns, written once."""
    ws = workspace_for(spark, data_dir, "prospect_outlets", "prospect_drop_files")
    return ws.stage("updated_prospects", lambda: merge_drop(read_prospects(spark, data_dir), _typed_drop(spark, data_dir), PROSPECT_SCHEMA))


def update_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the delivered drop changes for each place, known or new, and its main columns afterwards."""
    return _updated_prospects(spark, data_dir).select("global_place_id", "change", "changed_columns", *UPDATED)


def refresh_predictions(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Predictions of all prospects after the delivered drop; only new and changed records are scored.

    All others keep the stored prediction.  Nothing is refitted.
    """
    before = batch_predict(spark, data_dir, options).withColumnsRenamed({"pred_compact": "_compact", "pred_full": "pred_full_before"})
    folder = ModelRun(spark, data_dir, options).last_trained()
    updated = _updated_prospects(spark, data_dir)
    rescored = F.col("change").isin("new", "changed")

    def build() -> DataFrame:
        fresh = score_prospects(spark.newSession(), updated.where(rescored), read_menu(spark, data_dir), folder)
        rows = updated.select("global_place_id", rescored.cast("int").alias("rescored"))
        rows = rows.join(fresh, "global_place_id", "left").join(before, "global_place_id", "left")
        return rows.select(
            "global_place_id",
            "rescored",
            F.when(F.col("rescored") == 1, F.col("pred_compact")).otherwise(F.col("_compact")).alias("pred_compact"),
            F.when(F.col("rescored") == 1, F.col("pred_full")).otherwise(F.col("pred_full_before")).alias("pred_full"),
            "pred_full_before",
        )

    ws = workspace_for(spark, data_dir, "prospect_outlets", "prospect_drop_files", "menu_items").scoped("refreshed", folder)
    return ws.stage("refreshed_predictions", build)
