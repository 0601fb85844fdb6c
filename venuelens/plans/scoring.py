"""Jobs that build the scorecard and its per-key decile views."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import scorecard as sc
from venuelens.operators.prepare import prepare_partners
from venuelens.operators.qualify import QualifyOptions, qualify
from venuelens.operators.settings import Setting, compare_settings
from venuelens.plans.stages import CURRENT, ScoringRun

log = logging.getLogger(__name__)


def build_scorecard(
    spark: SparkSession,
    data_dir: str,
    qualify_options: QualifyOptions = QualifyOptions(),
    scorecard_options: sc.ScorecardOptions = sc.ScorecardOptions(),
) -> DataFrame:
    """The scorecard of the current drop, plus a report of keys on several qualified records."""
    run = ScoringRun(spark, data_dir, qualify_options, scorecard_options)
    card = run.scorecard(CURRENT)
    repeated = run.ws.stage("scorecard_repeated_keys_current", lambda: sc.repeated_keys(run.qualified(CURRENT)))
    found = repeated.select("restaurant_key").distinct().count()
    if found:
        log.warning(
            "%d restaurant keys sit on more than one qualified record; see %s",
            found,
            run.ws.path("scorecard_repeated_keys_current"),
        )
    return card


def scorecard_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant keys that sit on more than one scorecard record, with those records' ids."""
    # Qualification needs no menu prices, so the menus are not read.
    prepared = prepare_partners(ScoringRun(spark, data_dir).partners_raw(CURRENT), None)
    return sc.duplicate_keys(qualify(prepared))


#: Other ways to qualify and score partners, to be compared with the default.
SETTINGS = {
    "default": Setting(),
    "independents": Setting(QualifyOptions(include_chains=False)),
    "chains": Setting(QualifyOptions(include_independents=False)),
    "neither": Setting(QualifyOptions(include_independents=False, include_chains=False)),
    "busy": Setting(QualifyOptions(min_orders=1000)),
    "top_band": Setting(scorecard=sc.ScorecardOptions(score_metrics=("top_orders_pcn", "top_customers_pcn", "top_repeat_orders"))),
}


def compare_scorecard_settings(spark: SparkSession, data_dir: str, settings: Mapping[str, Setting] = SETTINGS) -> DataFrame:
    """Who is on the scorecard under each setting, with which score and rank."""
    return compare_settings(ScoringRun(spark, data_dir).prepared_partners(CURRENT), settings)


def decile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows per qualified key with counts, shares, rolling share and band."""
    return sc.decile_distribution(ScoringRun(spark, data_dir).qualified(CURRENT))


def band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three income-band rows per qualified key with shares and repeat ratio."""
    return sc.band_shares(ScoringRun(spark, data_dir).qualified(CURRENT))


def score_rank_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Score rank from approximate quantile edges (rank error of at most 1/accuracy)."""
    card = ScoringRun(spark, data_dir).scorecard(CURRENT).select("global_place_id", "score")
    return sc.rank_scores(card, "score", 10, accuracy)
