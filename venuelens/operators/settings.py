"""Scorecards under several settings at once.

The prepared partners are read once.  Each record is carried, as a few narrow
columns, into every setting it qualifies for; ranges, quantile edges and the
sums per restaurant key are then taken within each setting.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.numeric import finite_or_zero
from venuelens.operators.qualify import QualifyOptions, qualification_tests
from venuelens.operators.scorecard import ScorecardOptions, decile_sums, mean_deciles, quantile_levels, rank_by_edges, top_band_metrics
from venuelens.operators.stats import exact_quantiles
from venuelens.session import work_root


@dataclass(frozen=True)
class Setting:
    """What qualifies a record, and which metrics make its score."""

    qualify: QualifyOptions = QualifyOptions()
    scorecard: ScorecardOptions = ScorecardOptions()


def _qualifies(options: QualifyOptions) -> Column:
    passed = F.lit(True)
    for _name, test in qualification_tests(options):
        passed = passed & F.coalesce(test, F.lit(False))
    return passed


def compare_settings(prepared: DataFrame, settings: Mapping[str, Setting]) -> DataFrame:
    """setting, global_place_id, restaurant_key, score and score_rank of every record a setting qualifies.

    A score metric that the setting scales is cleaned of nulls first and scaled
    to the setting's own range.
    """
    work_root(prepared.sparkSession)  # makes sure the checkpoint folder is set
    member = F.array_compact(F.array(*[F.when(_qualifies(s.qualify), F.lit(name)) for name, s in settings.items()]))
    rows = prepared.select(
        F.explode(member).alias("setting"), "global_place_id", "restaurant_key", *_columns(decile_sums()), *_columns(mean_deciles())
    )
    rows = rows.checkpoint()  # the only read of the wide input

    sums = list(decile_sums())
    by_key = rows.where("restaurant_key IS NOT NULL").groupBy("setting", "restaurant_key").agg(*[F.sum(c).alias(f"key{c}") for c in sums])
    keyed = rows.join(by_key, ["setting", "restaurant_key"], "left")
    metrics = {name: finite_or_zero(value) for name, value in top_band_metrics(*[F.coalesce(f"key{c}", c) for c in sums]).items()}
    metrics |= {name: finite_or_zero(F.col(name)) for name in mean_deciles()}
    keyed = keyed.select("setting", "global_place_id", "restaurant_key", *_columns(metrics))

    # One row per setting, so these tables are as small as the list of settings.
    ranges = keyed.groupBy("setting").agg(*[f(m).alias(f"{side}_{m}") for m in metrics for side, f in (("low", F.min), ("high", F.max))])
    keyed = keyed.join(F.broadcast(ranges), "setting")
    score = F.lit(None).cast("double")
    for name, setting in settings.items():
        score = F.when(F.col("setting") == name, _score(setting.scorecard)).otherwise(score)
    scored = keyed.select("setting", "global_place_id", "restaurant_key", score.alias("score")).checkpoint()

    edges = F.lit(None).cast("array<double>")
    quantiles = {s.scorecard.quantiles for s in settings.values()}
    for q in quantiles:
        names = [name for name, s in settings.items() if s.scorecard.quantiles == q]
        found = exact_quantiles(scored.where(F.col("setting").isin(names)), "score", quantile_levels(q), ["setting"])
        found = found.select("setting", F.array_distinct("quantiles").alias(f"edges{q}"))
        scored = scored.join(F.broadcast(found), "setting", "left")
        edges = F.coalesce(edges, f"edges{q}")
    return scored.select("setting", "global_place_id", "restaurant_key", "score", rank_by_edges(F.col("score"), edges).alias("score_rank"))


def _columns(named: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in named.items()]


def _score(options: ScorecardOptions) -> Column:
    """Mean of the score metrics, scaled where the options say so."""

    def part(metric: str) -> Column:
        if metric not in options.scaled_metrics:
            return F.col(metric)
        return F.coalesce(F.try_divide(F.col(metric) - F.col(f"low_{metric}"), F.col(f"high_{metric}") - F.col(f"low_{metric}")), F.lit(0.0))

    return sum(map(part, options.score_metrics), F.lit(0.0)) / F.lit(float(len(options.score_metrics)))
