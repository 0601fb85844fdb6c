"""Jobs that audit a new partner drop against the previous one.

Both drops are prepared, qualified and scored on their own (each with its own
latest go-live time), then compared record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import audit, stats
from venuelens.plans.stages import CURRENT, PREVIOUS, ScoringRun

SNAPSHOTS = ((PREVIOUS, "previous"), (CURRENT, "current"))


def _diff(run: ScoringRun) -> DataFrame:
    def build() -> DataFrame:
        diff = audit.snapshot_diff(run.scorecard(PREVIOUS), run.scorecard(CURRENT))
        return diff.withColumn("score_diff", F.col("score_new") - F.col("score_old"))

    return run.ws.stage("snapshot_diff", build)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecards of both drops joined on place id, labelled new, removed or both."""
    return _diff(ScoringRun(spark, data_dir)).select(
        "global_place_id", "restaurant_key_old", "restaurant_key_new", "score_old", "score_new", "score_diff", "change"
    )


def top_movers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n records in both drops whose score rose most."""
    return audit.top_movers(_diff(ScoringRun(spark, data_dir)), n)


def describe_score_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the score change of records in both drops."""
    diff = _diff(ScoringRun(spark, data_dir)).where(F.col("change") == "both")
    return stats.describe(diff, "score_diff")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per change label."""
    return audit.change_counts(_diff(ScoringRun(spark, data_dir)))


def _profiles(run: ScoringRun) -> DataFrame:
    current = audit.column_profile(run.partners_raw(CURRENT), "current")
    previous = audit.column_profile(run.partners_raw(PREVIOUS), "previous")
    return current.unionByName(previous)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and zero rates of every column of both partner drops."""
    run = ScoringRun(spark, data_dir)
    return run.ws.stage("column_profile", lambda: _profiles(run))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maps ratings of both drops in ten bins of 0.5 over [0, 5]."""
    run = ScoringRun(spark, data_dir)
    ratings = run.partners_raw(CURRENT).select(F.lit("current").alias("snapshot"), "maps_rating").unionByName(
        run.partners_raw(PREVIOUS).select(F.lit("previous").alias("snapshot"), "maps_rating")
    )
    return stats.fixed_bins(spark, ratings, "maps_rating", 0.0, 5.0, 10, "snapshot", ["current", "previous"])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard scores of both drops in ten unit bins over [0, 10]."""
    run = ScoringRun(spark, data_dir)
    scores = _scores_by_snapshot(run)
    hist = stats.fixed_bins(spark, scores, "score", 0.0, 10.0, 10, "snapshot", ["previous", "current"])
    return hist.select("snapshot", "bin", "rows")


def _scores_by_snapshot(run: ScoringRun) -> DataFrame:
    frames = [run.scorecard(drop).select(F.lit(label).alias("snapshot"), "score") for drop, label in SNAPSHOTS]
    return frames[0].unionByName(frames[1])


def snapshot_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the score in each drop's scorecard."""
    return stats.box_stats(_scores_by_snapshot(ScoringRun(spark, data_dir)), "score", ["snapshot"])


def rating_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of place records whose maps rating fell to zero between drops."""
    run = ScoringRun(spark, data_dir)
    return audit.rating_drop_rate(run.partners_raw(PREVIOUS), run.partners_raw(CURRENT))


def lookup_prev_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current record with the previous drop's maps rating of its restaurant key."""
    run = ScoringRun(spark, data_dir)
    looked = audit.lookup(
        run.partners_raw(CURRENT), run.partners_raw(PREVIOUS), "restaurant_key", "maps_rating", "global_place_id", "prev_maps_rating"
    )
    return looked.select("global_place_id", "restaurant_key", "prev_maps_rating")


def patch_rating_from_prev(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current drop with its maps rating overwritten by the previous drop's value, written as a new drop."""
    run = ScoringRun(spark, data_dir)
    current = run.partners_raw(CURRENT)
    patched = run.ws.stage(
        "patched_partner_outlets",
        lambda: audit.patch_column(
            current, run.partners_raw(PREVIOUS), "restaurant_key", "maps_rating", "global_place_id"
        ).select(current.columns),
    )
    before = current.select("global_place_id", F.col("maps_rating").alias("maps_rating_before"))
    return patched.join(before, "global_place_id").select(*current.columns, "maps_rating_before")


def scores_fallen_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose positive previous score is exactly zero now, beside the inputs that moved."""
    run = ScoringRun(spark, data_dir)
    diff = _diff(run).where((F.col("score_new") == 0) & F.col("score_old").isNotNull() & (F.col("score_old") != 0))
    sides = []
    for drop, suffix in ((PREVIOUS, "old"), (CURRENT, "new")):
        card = run.scorecard(drop).select(
            "global_place_id",
            F.col("top_orders_pcn_scaled").alias(f"top_orders_pcn_scaled_{suffix}"),
            F.col("top_customers_pcn_scaled").alias(f"top_customers_pcn_scaled_{suffix}"),
        )
        rating = run.prepared_partners(drop).select("global_place_id", F.col("total_rating").alias(f"total_rating_{suffix}"))
        sides.append((card, rating))
    out = diff.select("global_place_id", "score_old", "score_new")
    for card, rating in sides:
        out = out.join(card, "global_place_id", "left").join(rating, "global_place_id", "left")
    return out.select(
        "global_place_id",
        "score_old",
        "score_new",
        "top_orders_pcn_scaled_old",
        "top_orders_pcn_scaled_new",
        "top_customers_pcn_scaled_old",
        "top_customers_pcn_scaled_new",
        "total_rating_old",
        "total_rating_new",
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drop audit: writes profiles, diff and movers, and returns one summary row per metric."""
    run = ScoringRun(spark, data_dir)
    profiles = run.ws.stage("column_profile", lambda: _profiles(run))
    diff = _diff(run)
    run.ws.stage("top_movers", lambda: audit.top_movers(diff, 10))

    def build_summary() -> DataFrame:
        sizes = [
            run.partners_raw(PREVIOUS).agg(F.count(F.lit(1)).alias("rows_previous")),
            run.partners_raw(CURRENT).agg(F.count(F.lit(1)).alias("rows_current")),
            run.scorecard(PREVIOUS).agg(F.count(F.lit(1)).alias("scorecard_previous")),
            run.scorecard(CURRENT).agg(F.count(F.lit(1)).alias("scorecard_current")),
            diff.agg(
                F.count_if(F.col("change") == "new").alias("new"),
                F.count_if(F.col("change") == "removed").alias("removed"),
                F.count_if(F.col("change") == "both").alias("both"),
            ),
            stats.describe(diff.where(F.col("change") == "both"), "score_diff").select(
                F.col("mean").alias("mean_score_diff"), F.col("median").alias("median_score_diff")
            ),
            audit.rating_drop_rate(run.partners_raw(PREVIOUS), run.partners_raw(CURRENT)).select(
                F.col("dropped").alias("ratings_dropped_to_zero")
            ),
            profiles.where(F.col("column") == "maps_rating").groupBy().pivot("snapshot", ["previous", "current"]).agg(
                F.first("null_rate")
            ).select(
                F.col("previous").alias("maps_rating_null_rate_previous"),
                F.col("current").alias("maps_rating_null_rate_current"),
            ),
        ]
        wide = sizes[0]
        for other in sizes[1:]:
            wide = wide.crossJoin(other)
        names = [
            "rows_previous", "rows_current", "scorecard_previous", "scorecard_current", "new", "removed", "both",
            "mean_score_diff", "median_score_diff", "ratings_dropped_to_zero",
            "maps_rating_null_rate_previous", "maps_rating_null_rate_current",
        ]
        rows = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
        return wide.select(F.inline(rows))

    return run.ws.stage("snapshot_audit_summary", build_summary)
