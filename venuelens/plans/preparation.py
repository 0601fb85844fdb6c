"""Jobs that ingest, prepare and qualify drops, and summarise menu lines.

Every job takes the session and the folder holding the input tables, writes
its outputs to the session's workspace, and returns its result table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import split_tags, tag_counts
from venuelens.operators import ingest, menus
from venuelens.operators.qualify import QualifyOptions, qualification_funnel as funnel
from venuelens.plans.stages import CURRENT, ScoringRun
from venuelens.sources.tables import PLATFORM_FIELDS, add_missing_columns

log = logging.getLogger(__name__)


def ingest_partner_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared schema, flag identity and date issues, stage the drop and quarantine bad records."""
    run = ScoringRun(spark, data_dir)
    drop = run.partners_raw(CURRENT)  # fails on an absent or retyped declared column
    run.ws.stage("staged_partners", lambda: drop)
    flagged = run.ws.stage("partner_issues", lambda: ingest.flag_partner_issues(drop))
    run.ws.stage("quarantine_partners", lambda: flagged.where(F.col("issue_count") > 0))
    return flagged.select("global_place_id", "restaurant_key", "issues", "issue_count")


def ingest_prospect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the platform columns prospects lack, flag bad rows, stage and quarantine."""
    run = ScoringRun(spark, data_dir)
    prospects = add_missing_columns(run.prospects_raw(), PLATFORM_FIELDS)
    run.ws.stage("staged_prospects", lambda: prospects)
    flagged = run.ws.stage(
        "prospect_issues", lambda: ingest.flag_prospect_issues(prospects, run.partners_raw(CURRENT))
    )
    run.ws.stage("quarantine_prospects", lambda: flagged.where(F.col("issue_count") > 0))
    return flagged.select("global_place_id", "has_key", "issues", "issue_count")


def prepare_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined menu stage: every line with its bundle flag."""
    return ScoringRun(spark, data_dir).menus_stage()


def prepare_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared current partner drop, one row per place record."""
    return ScoringRun(spark, data_dir).prepared_partners(CURRENT)


def prepare_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared prospect drop, one row per prospect record."""
    return ScoringRun(spark, data_dir).prepared_prospects()


def qualify_partners(
    spark: SparkSession, data_dir: str, options: QualifyOptions = QualifyOptions()
) -> DataFrame:
    """Qualified current partners with all prepared columns."""
    return ScoringRun(spark, data_dir, options).qualified(CURRENT)


def qualification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records surviving each qualification test in turn."""
    run = ScoringRun(spark, data_dir)
    return funnel(run.prepared_partners(CURRENT), run.qualify_options)


def avg_main_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean main-dish price per restaurant key over all menu lines."""
    return menus.avg_main_price(ScoringRun(spark, data_dir).menus())


def distinct_menu_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct menu lines with their number of copies."""
    return menus.distinct_menu_rows(ScoringRun(spark, data_dir).menu_raw())


def location_tags(outlets: DataFrame, text_column: str = "maps_location_types") -> DataFrame:
    """One row per (record, cleaned tag) with its count in that record (no shuffle)."""
    counts = tag_counts(split_tags(F.col(text_column)))
    return outlets.select("global_place_id", F.inline(counts)).select(
        "global_place_id", "tag", F.col("tag_count").cast("int")
    )


def location_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned location tags of every partner and prospect record."""
    run = ScoringRun(spark, data_dir)
    outlets = run.partners_raw(CURRENT).select("global_place_id", "maps_location_types").unionByName(
        run.prospects_raw().select("global_place_id", "maps_location_types")
    )
    return location_tags(outlets)


def extract_rated_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current partners that carry a maps rating (0 counts as rated), all columns."""
    run = ScoringRun(spark, data_dir)
    return run.ws.stage("extract_rated_partners", lambda: run.partners_raw(CURRENT).where(F.col("maps_rating").isNotNull()))
