"""Jobs that train, evaluate, store and apply the score regressors.

Two models learn the scorecard score from the encoded partner features:
'compact' on a short list of features and 'full' on every learned feature.
Both are stored together with their encoder, so a later session scores new rows
without refitting.  A log names the models of the last training; jobs that only
score take those, whatever files have arrived since.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.numeric import round_half_even
from venuelens.operators import boosting
from venuelens.operators import regression as reg
from venuelens.operators.features import COMPACT_FEATURES, FeatureEncoder
from venuelens.operators.importance import permutation_importance
from venuelens.operators.menus import flag_bundles
from venuelens.operators.prepare import prepare_prospects
from venuelens.operators.search import leaderboard, search
from venuelens.operators.stats import grouped_errors, metrics_long, regression_metrics
from venuelens.plans.stages import CURRENT, PREVIOUS, ScoringRun
from venuelens.sources.sinks import append_run_metrics, read_run_metrics
from venuelens.sources.tables import read_menu, read_prospects
from venuelens.sources.workspace import TrainingLog

MODELS = ("compact", "full")


@dataclass(frozen=True)
class TrainingOptions:
    boosting: boosting.BoostingOptions = boosting.BoostingOptions()
    folds: int = 10
    fold_seed: int = 0


def feature_positions(encoder: FeatureEncoder, model: str) -> tuple[int, ...]:
    """The features a model may use; a compact feature that training never saw would be 0 on every row."""
    return tuple(i for i, name in enumerate(encoder.names) if model == "full" or name in COMPACT_FEATURES)


class ModelRun:
    """Models trained on one partner drop, with that drop's own scorecard and encoder."""

    def __init__(self, spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions(), drop: str = CURRENT):
        self.run = ScoringRun(spark, data_dir)
        self.spark = spark
        self.drop = drop
        self.ws = self.run.partner_stages(drop).scoped("models", options)
        self.options = options
        self.log = TrainingLog(spark, data_dir, options)

    def model_input(self) -> DataFrame:
        """Training rows: identity, score, scaled features and fold."""

        def build() -> DataFrame:
            card = self.run.scorecard(self.drop).select("global_place_id", "score")
            rows = self.run.train_features(self.drop).select("global_place_id", "restaurant_key", "features")
            rows = rows.join(card, "global_place_id", "inner")
            return reg.balanced_folds(rows, "global_place_id", self.options.folds, self.options.fold_seed)

        return self.ws.stage("model_input", build)

    def _fit(self, folder: str, folds: Sequence[int | None]) -> None:
        """Fit both models once for each of ``folds`` (the fold left out) and store their trees."""
        encoder = self.run.encoder(self.drop)
        fits = [boosting.Fit(m, feature_positions(encoder, m), fold) for m in MODELS for fold in folds]
        trees = boosting.fit_trees(self.model_input(), fits, self.options.boosting)
        boosting.trees_table(self.spark, fits, trees, encoder.names).coalesce(1).write.parquet(folder)

    def models(self) -> str:
        """Folder of the encoder and both full-data fits."""

        def build(folder: str) -> None:
            self.run.encoder(self.drop).save(self.spark, f"{folder}/encoder")
            self._fit(f"{folder}/trees", [None])

        return self.ws.build_once("models", build)

    def run_id(self) -> str:
        """Names the stored models of this drop."""
        return self.models().rsplit("/", 1)[-1]

    def stored(self, run_id: str) -> str:
        """Folder of the models that were stored under ``run_id``."""
        return self.ws.path("models", run_id)

    def train(self) -> str:
        """The models of the current inputs, recorded as the last training."""
        folder = self.models()
        self.log.record(folder)
        return folder

    def last_trained(self) -> str:
        """The models of the last training; trains only if there never was one."""
        return self.log.latest() or self.train()

    def fold_trees(self) -> dict[tuple[str, int | None], boosting.Trees]:
        """The fits of both models by the fold that they never saw."""
        folder = self.ws.build_once("fold_trees", lambda path: self._fit(path, range(self.options.folds)))
        return boosting.load_trees(self.spark.read.parquet(folder), self.run.encoder(self.drop).names)

    def out_of_fold(self) -> DataFrame:
        """Held-out predictions of both models: each record is scored by the fits that never saw its fold."""

        def build() -> DataFrame:
            trees = self.fold_trees()
            predictions = [
                F.struct(
                    F.lit(m).alias("model"),
                    boosting.held_out_prediction({k: t for (name, k), t in trees.items() if name == m}).alias("predicted_score"),
                )
                for m in MODELS
            ]
            rows = self.model_input().select("global_place_id", "fold", "score", F.inline(F.array(*predictions)))
            return rows.select("global_place_id", "model", "fold", "score", "predicted_score")

        return self.ws.stage("out_of_fold", build)

    def metrics(self) -> DataFrame:
        own = [self.out_of_fold().where(F.col("model") == m) for m in MODELS]
        compact, full = (metrics_long(regression_metrics(rows, "score", "predicted_score"), m) for rows, m in zip(own, MODELS))
        return compact.unionByName(full)


def train_score_models(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Train and store both regressors, write held-out predictions, append this run's metrics."""
    mr = ModelRun(spark, data_dir, options)
    run_id = "train-" + mr.train().rsplit("/", 1)[-1]
    metrics = mr.ws.stage("model_metrics", mr.metrics)
    append_run_metrics(metrics, run_id, mr.ws.path("run_metrics"))
    return metrics.select("model", "metric", "value")


def oof_predictions(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Every qualified record's held-out prediction from each model."""
    return ModelRun(spark, data_dir, options).out_of_fold()


def feature_importance(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions(), shuffles: int = 5) -> DataFrame:
    """How much the held-out error of each regressor rises when a feature is shuffled among the qualified records.

    Explains the predicted scores, and shows which features the compact list could drop or lacks.
    """
    mr = ModelRun(spark, data_dir, options)
    places = {name: i for i, name in enumerate(mr.run.encoder().names)}
    used = {"compact": COMPACT_FEATURES, "full": tuple(places)}
    listed = [(model, name, places.get(name)) for model in MODELS for name in used[model]]
    features = spark.createDataFrame(listed, "model string, feature string, position long")

    def build() -> DataFrame:
        return permutation_importance(mr.model_input(), mr.fold_trees(), features, "global_place_id", shuffles, options.fold_seed)

    return mr.ws.scoped("importance", shuffles).stage("feature_importance", build)


def with_predictions(session: SparkSession, encoded: DataFrame, folder: str) -> DataFrame:
    """Encoded rows with the predictions of both models that ``session`` loads from ``folder``, rounded to 3 places."""
    names = FeatureEncoder.load(session, f"{folder}/encoder").names
    trees = boosting.load_trees(session.read.parquet(f"{folder}/trees"), names)
    return encoded.withColumns({f"pred_{m}": round_half_even(boosting.predicted(trees[m, None]), 3) for m in MODELS})


def export_models(spark: SparkSession, data_dir: str, folder: str, options: TrainingOptions = TrainingOptions()) -> None:
    """Store the encoder and both regressors fitted on ``data_dir`` in a new folder of the caller's choice.

    The fits there belong to no input folder: they stay as they are when drops
    arrive or the library changes.  Fails if the folder already holds fits.
    """
    stored = ModelRun(spark, data_dir, options).train()
    for part in ("encoder", "trees"):
        spark.read.parquet(f"{stored}/{part}").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{part}")


def score_prospect_drop(spark: SparkSession, data_dir: str, models_folder: str) -> DataFrame:
    """Predicted scores of the prospects in ``data_dir`` under fits that ``export_models`` stored.

    Nothing is fitted, and partners need not be part of the drop: it holds
    ``prospect_outlets`` and ``menu_items``.  A record that does not change
    between drops keeps its predictions.
    """
    return score_prospects(spark, read_prospects(spark, data_dir), read_menu(spark, data_dir), models_folder)


def score_prospects(
    session: SparkSession, prospects: DataFrame, menu: DataFrame, models_folder: str, keys: Sequence[str] = ("global_place_id",)
) -> DataFrame:
    """Raw prospect rows prepared, encoded and scored under stored fits: ``keys`` and both predictions."""
    return score_prepared(session, prepare_prospects(prospects, flag_bundles(menu)), models_folder, keys)


def score_prepared(session: SparkSession, prepared: DataFrame, models_folder: str, keys: Sequence[str] = ("global_place_id",)) -> DataFrame:
    """Prepared rows encoded and scored under stored fits: ``keys`` and both predictions."""
    encoder = FeatureEncoder.load(session, f"{models_folder}/encoder")
    encoded = encoder.transform(prepared).select(*keys, "features")
    return with_predictions(session, encoded, models_folder).drop("features")


def batch_predict(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Both stored regressors applied to the whole population, rounded to 3 places."""
    mr = ModelRun(spark, data_dir, options)
    folder = mr.train()

    def build() -> DataFrame:
        encoded = mr.run.population_features().select("global_place_id", "features")
        return with_predictions(spark.newSession(), encoded, folder).drop("features")

    return mr.run.population_stages().scoped("predictions", options).stage("population_predictions", build)


def rescore_from_saved_models(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Reload the encoder and regressors of the last training in a new session and rescore the population.

    Nothing is refitted, even if the partners have changed since that training,
    so a record that was there then keeps its predictions.
    """
    mr = ModelRun(spark, data_dir, options)
    folder = mr.last_trained()

    def build() -> DataFrame:
        fresh = spark.newSession()
        encoder = FeatureEncoder.load(fresh, f"{folder}/encoder")
        encoded = encoder.transform(mr.run.population()).select("global_place_id", "features")
        return with_predictions(fresh, encoded, folder).drop("features")

    return mr.run.population_stages().scoped("rescored", folder).stage("rescored_predictions", build)


def model_ageing(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """How well regressors trained on the previous drop predict the scores of today's qualified partners.

    The encoder, the scorecard and the fits are those of the previous drop; the
    current one only supplies the records to predict and their scores.  Errors
    are given for the outlets that the training knew, for new ones and for all.
    """
    old = ModelRun(spark, data_dir, options, PREVIOUS)
    now = ScoringRun(spark, data_dir)
    folder = old.models()
    encoded = old.run.encoder(PREVIOUS).transform(now.qualified()).select("global_place_id", "features")
    known = old.model_input().select("global_place_id", F.lit("known").alias("outlets"))
    scored = (
        with_predictions(spark, encoded, folder)
        .join(now.scorecard().select("global_place_id", "score"), "global_place_id")
        .join(known, "global_place_id", "left")
    )
    outlets = F.explode(F.array(F.coalesce("outlets", F.lit("new")), F.lit("all"))).alias("outlets")
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"pred_{m}").alias("predicted")) for m in MODELS])
    rows = scored.select("score", "pred_compact", "pred_full", outlets).select("score", "outlets", F.inline(models))
    errors = grouped_errors(rows, ["model", "outlets"], "score", "predicted")
    wanted = spark.createDataFrame([(m, o) for m in MODELS for o in ("known", "new", "all")], "model string, outlets string")
    return wanted.join(errors, ["model", "outlets"], "left").fillna(0, ["records"])


def record_run_metrics(metrics: DataFrame, run_id: str, table_path: str) -> DataFrame:
    """Append ``(model, metric, value, step)`` rows under ``run_id``; return the metrics table."""
    append_run_metrics(metrics, run_id, table_path)
    return read_run_metrics(metrics.sparkSession, table_path)


def model_search(spark: SparkSession, data_dir: str, options: TrainingOptions = TrainingOptions()) -> DataFrame:
    """Search over regression models on the compact features; stores the winner, fitted on all records.

    ``mean_r2`` is over the first ``folds`` folds; weaker models are given up before they have seen all.
    """
    mr = ModelRun(spark, data_dir, options)
    names = mr.run.encoder().names
    positions = feature_positions(mr.run.encoder(), "compact")
    data = reg.assemble(mr.model_input().where("score IS NOT NULL"), positions).select("fold", "score", "features", "vector")

    def build(folder: str) -> None:
        ranked, winner = search(data, positions, options.folds, min(4, spark.sparkContext.defaultParallelism))
        if isinstance(winner, boosting.Trees):
            boosting.trees_table(spark, [boosting.Fit("winner", positions)], [winner], names).coalesce(1).write.parquet(f"{folder}/winner")
        else:
            winner.write().save(f"{folder}/winner")
        leaderboard(spark, ranked).coalesce(1).write.parquet(f"{folder}/leaderboard")

    folder = mr.ws.build_once("model_search", build)
    return spark.read.parquet(f"{folder}/leaderboard")
