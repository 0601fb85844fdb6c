"""Jobs that segment the scoring population and write the combined predictions.

Clusterings are refitted on every prediction run, on all encoded features of
prospects and qualified partners together, for k = 3 and k = 10.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.operators import segments as seg
from venuelens.operators.audit import latest_by_key
from venuelens.operators.keys import left_join_on_key
from venuelens.plans.models import ModelRun, TrainingOptions, batch_predict, with_predictions
from venuelens.plans.stages import CURRENT, PREVIOUS, ScoringRun

KS = (3, 10)
CONTEXT_FIRST = ("global_place_id", "restaurant_name", "restaurant_key", "restaurant_id_local", "model_training_data")


class SegmentRun:
    """Clustering stages of one input folder, over the whole population or over its partners alone."""

    def __init__(
        self, spark: SparkSession, data_dir: str, options: seg.KMeansOptions = seg.KMeansOptions(), partners_only: bool = False
    ):
        self.run = ScoringRun(spark, data_dir)
        self.spark = spark
        stages = self.run.partner_stages() if partners_only else self.run.population_stages()
        self.ws = stages.scoped("segments", options)
        self.options = options
        self.features = self.run.train_features if partners_only else self.run.population_features

    def _fit(self) -> str:
        """Fit every start of both k, store the kept centres and the start costs; return their folder."""

        def build(folder: str) -> None:
            parallelism = self.spark.sparkContext.defaultParallelism
            fitted = seg.fit_kmeans_starts(self.features(), KS, self.options, "features", parallelism)
            centres, starts = [], []
            for k, own in fitted.items():
                kept = seg.kept_start(own)
                centres += [(k, cluster, centre.tolist()) for cluster, centre in enumerate(own[kept][0])]
                starts += [(k, start, cost, int(start == kept)) for start, (_, cost) in enumerate(own)]
            for name, rows, schema in (
                ("centres", centres, "k int, cluster int, centre array<double>"),
                ("starts", starts, "k int, start int, cost double, kept int"),
            ):
                self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")

        return self.ws.build_once("kmeans", build)

    def centres(self, k: int) -> list[list[float]]:
        """Centres of the kept start of k, which give the segments."""
        stored = self.spark.read.parquet(f"{self._fit()}/centres").where(F.col("k") == k)
        return [row.centre for row in sorted(stored.collect(), key=lambda row: row.cluster)]

    def starts(self, k: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._fit()}/starts").where(F.col("k") == k)

    def fit_all(self) -> None:
        self._fit()

    def fit_beside[T](self, job: Callable[[], T]) -> T:
        """The result of ``job``, with the clusterings fitted while it runs: neither needs the other."""
        self.features()  # both read them, so they are stored first
        with ThreadPoolExecutor(1) as pool:
            fitted = pool.submit(self.fit_all)
            result = job()
            fitted.result()
        return result

    def assignments(self) -> DataFrame:
        """(global_place_id, k, cluster) for both k, in one pass over the population."""

        return self.ws.stage("kmeans_assignments", lambda: self.assign(self.features()))

    def assign(self, encoded: DataFrame) -> DataFrame:
        """(global_place_id, k, cluster) of encoded rows under the stored models."""
        nearest = [seg.nearest_centre(F.col("features"), self.centres(k))["cluster"].alias("cluster") for k in KS]
        segments = [F.struct(F.lit(k).alias("k"), cluster) for k, cluster in zip(KS, nearest)]
        return encoded.select("global_place_id", F.inline(F.array(*segments)))

    def clusters(self) -> DataFrame:
        """One row per record with its cluster for each k: cluster_k3 and cluster_k10."""
        own = [F.max(F.when(F.col("k") == k, F.col("cluster"))).alias(f"cluster_k{k}") for k in KS]
        return self.assignments().groupBy("global_place_id").agg(*own)


def kmeans_segments(spark: SparkSession, data_dir: str, options: seg.KMeansOptions = seg.KMeansOptions()) -> DataFrame:
    """Each population record's segment for k = 3 and k = 10; both clusterings are stored."""
    return SegmentRun(spark, data_dir, options).assignments()


def kmeans_restarts(spark: SparkSession, data_dir: str, options: seg.KMeansOptions = seg.KMeansOptions()) -> DataFrame:
    """Cost of every random start of both clusterings and which start was kept."""
    sr = SegmentRun(spark, data_dir, options)
    sr.fit_all()
    return sr.starts(KS[0]).unionByName(sr.starts(KS[1]))


def scores_by_key(card: DataFrame) -> DataFrame:
    """The scorecard score per restaurant key; the last record in place-id order wins."""
    return latest_by_key(card, "restaurant_key", "score", "global_place_id", "score").withColumnRenamed(
        "_score_key", "restaurant_key"
    )


def predict_population(
    spark: SparkSession,
    data_dir: str,
    training: TrainingOptions = TrainingOptions(),
    clustering: seg.KMeansOptions = seg.KMeansOptions(),
) -> DataFrame:
    """Context, scorecard score, both predictions and both segments of every population record."""
    sr = SegmentRun(spark, data_dir, clustering)
    run = sr.run

    def build() -> DataFrame:
        preds = sr.fit_beside(lambda: batch_predict(spark, data_dir, training))
        # The narrow columns meet first, so that the wide population is joined once.
        results = preds.join(sr.clusters(), "global_place_id", "full")
        population = run.population()
        scores = scores_by_key(run.scorecard(CURRENT))
        rest = [c for c in population.columns if c not in CONTEXT_FIRST]
        combined = population.select(*CONTEXT_FIRST, *rest)
        combined = (
            left_join_on_key(combined, scores.withColumnRenamed("restaurant_key", "_score_key"), "restaurant_key", "_score_key")
            .drop("_score_key")
            .join(results, "global_place_id", "left")
        )
        return combined.select(*CONTEXT_FIRST, *rest, "score", "pred_compact", "pred_full", "cluster_k3", "cluster_k10")

    return sr.ws.scoped("predictions", training).stage("combined_predictions", build)


def predict_partners_only(
    spark: SparkSession,
    data_dir: str,
    training: TrainingOptions = TrainingOptions(),
    clustering: seg.KMeansOptions = seg.KMeansOptions(),
) -> DataFrame:
    """Scores, predictions and segments of a market's qualified partners, for which no prospect table is needed.

    The clusterings are fitted on these partners alone.
    """
    sr = SegmentRun(spark, data_dir, clustering, partners_only=True)

    def build() -> DataFrame:
        folder = sr.fit_beside(ModelRun(spark, data_dir, training).train)
        encoded = sr.run.train_features().select("global_place_id", "restaurant_key", "restaurant_name", "features")
        scores = scores_by_key(sr.run.scorecard(CURRENT)).withColumnRenamed("restaurant_key", "_score_key")
        rows = with_predictions(spark.newSession(), encoded, folder).join(sr.clusters(), "global_place_id")
        return left_join_on_key(rows, scores, "restaurant_key", "_score_key").select(
            "global_place_id", "restaurant_key", "restaurant_name", "score", "pred_compact", "pred_full", "cluster_k3", "cluster_k10"
        )

    return sr.ws.scoped("predictions", training).stage("partner_predictions", build)


def extract_unscored_prospects(
    spark: SparkSession,
    data_dir: str,
    training: TrainingOptions = TrainingOptions(),
    clustering: seg.KMeansOptions = seg.KMeansOptions(),
) -> DataFrame:
    """Combined predictions without a score, minus the decile and audience histogram columns."""
    combined = predict_population(spark, data_dir, training, clustering)
    keep = [c for c in combined.columns if not c.startswith(("decile_", "hva_"))]
    ws = SegmentRun(spark, data_dir, clustering).ws.scoped("predictions", training)
    return ws.stage("extract_unscored", lambda: combined.where(F.col("score").isNull()).select(*keep))


NUMERIC_FEATURES = (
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


class SegmentViews:
    """Profiles of a population assigned to given centres (k -> list of centre vectors)."""

    def __init__(self, run: ScoringRun, centres: dict[int, list[list[float]]]):
        self.run = run
        self.spark = run.spark
        self.centres = centres
        self.names = run.encoder().names

    def assigned(self) -> DataFrame:
        """(global_place_id, k, cluster, distance, features, raw_features) for every k."""
        encoded = self.run.population_features().select("global_place_id", "features", "raw_features")
        frames = [seg.assign_to_centres(encoded, cs, k) for k, cs in sorted(self.centres.items())]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def assignments(self) -> DataFrame:
        return self.assigned().select("global_place_id", "k", "cluster", "distance")

    def profile(self) -> DataFrame:
        return seg.cluster_profile(seg.cluster_means(self.assigned(), self.names))

    def top(self) -> DataFrame:
        return seg.top_features(seg.centres_long(self.centres, self.names, self.spark))

    def contrast(self) -> DataFrame:
        return seg.contrast(self.profile(), self.top())

    def numeric(self) -> DataFrame:
        context = self.run.population().select("global_place_id", *NUMERIC_FEATURES)
        members = self.assignments().join(context, "global_place_id")
        return seg.numeric_breakdown(members, self.top(), NUMERIC_FEATURES)

    def flags(self) -> DataFrame:
        return seg.flag_breakdown(self.assigned(), self.top(), self.names, NUMERIC_FEATURES)

    def sizes(self) -> DataFrame:
        return seg.cluster_sizes(self.assignments())

    def report(self) -> DataFrame:
        return seg.cluster_report(self.top())

    def write_report(self, path: str) -> None:
        """One text file per k with its clusters' lines in cluster order."""
        lines = self.report().repartition("k").sortWithinPartitions("k", "cluster")
        lines.select("k", "line").write.mode("errorifexists").partitionBy("k").text(path)

    def score_box(self) -> DataFrame:
        from venuelens.operators.stats import box_stats

        keys = self.run.population().select("global_place_id", "restaurant_key")
        scores = scores_by_key(self.run.scorecard(CURRENT))
        members = self.assignments().join(keys, "global_place_id")
        scored = left_join_on_key(members, scores.withColumnRenamed("restaurant_key", "_score_key"), "restaurant_key", "_score_key")
        return box_stats(scored, "score", ["k", "cluster"])


def fitted_views(spark: SparkSession, data_dir: str) -> SegmentViews:
    """Segment views on the centres of the stored clusterings."""
    sr = SegmentRun(spark, data_dir)
    sr.fit_all()
    return SegmentViews(sr.run, {k: sr.centres(k) for k in KS})


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised feature means of the fitted segments."""
    return fitted_views(spark, data_dir).profile()


def segment_contrast(spark: SparkSession, data_dir: str, clustering: seg.KMeansOptions = seg.KMeansOptions()) -> DataFrame:
    """Standardised means of the fitted segments for the features that are among the top three of any segment.

    Means are those of the segments' members.  ``is_top`` marks the segments
    that a feature is a top one of.
    """
    sr = SegmentRun(spark, data_dir, clustering)
    names = sr.run.encoder().names
    members = sr.features().select("global_place_id", "features").join(sr.assignments(), "global_place_id")
    means = seg.cluster_means(members, names)
    top = seg.top_features(seg.centres_long({k: sr.centres(k) for k in KS}, names, spark))
    own = top.select("k", "cluster", "feature", F.lit(1).alias("is_top"))
    rows = seg.contrast(seg.cluster_profile(means), top)
    rows = rows.join(means.select("k", "cluster", "feature", F.col("value").alias("member_mean")), ["k", "cluster", "feature"])
    rows = rows.join(own, ["k", "cluster", "feature"], "left").fillna(0, ["is_top"])
    return rows.select("k", "cluster", "feature", "value", "col_index", "member_mean", "is_top")


def segment_migration(spark: SparkSession, data_dir: str, clustering: seg.KMeansOptions = seg.KMeansOptions()) -> DataFrame:
    """Partners that qualify in both drops, with the segment they are in now and the one their previous record falls into.

    Clusterings and encoder are those of the current population.
    """
    sr = SegmentRun(spark, data_dir, clustering)
    before = sr.assign(sr.run.encoder().transform(sr.run.qualified(PREVIOUS))).withColumnRenamed("cluster", "cluster_before")
    partners = sr.run.qualified(CURRENT).select("global_place_id")
    now = sr.assignments().withColumnRenamed("cluster", "cluster_now").join(partners, "global_place_id", "left_semi")
    moved = (F.col("cluster_before") != F.col("cluster_now")).cast("int").alias("moved")
    return before.join(now, ["global_place_id", "k"]).select("global_place_id", "k", "cluster_before", "cluster_now", moved)


def segment_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three centre coordinates of every fitted segment."""
    return fitted_views(spark, data_dir).top()


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of the fitted segments, also written as one text file per k."""
    views = fitted_views(spark, data_dir)
    views.run.ws.build_once("segment_report", views.write_report)
    return views.report()


def segment_score_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score box-plot numbers per fitted segment."""
    return fitted_views(spark, data_dir).score_box()
