"""Shared stages of the jobs, each written once per input folder.

``ScoringRun`` names the stage tables that jobs build on (prepared drops,
qualified partners, scorecards, encoded features, fitted models).  A stage
is computed on first use, written to a workspace keyed by the tables it is made
from, and read back, so:

* jobs that need the same stage share one computation,
* lineage is cut at every stage, so a lost executor recomputes only from the
  last written table,
* a job that stops restarts from its last committed stage,
* a new or changed table outdates only what depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators import prepare as prep
from venuelens.operators.features import FeatureEncoder
from venuelens.operators.menus import flag_bundles
from venuelens.operators.qualify import QualifyOptions, qualify
from venuelens.operators.scorecard import ScorecardOptions, build_scorecard
from venuelens.sources.tables import read_menu, read_partners, read_prospects
from venuelens.sources.workspace import Workspace, workspace_for

CURRENT = "current"
PREVIOUS = "previous"
PARTNER_TABLES = {CURRENT: "partner_outlets", PREVIOUS: "partner_outlets_prev"}


class ScoringRun:
    """Stage tables derived from one folder of input tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        qualify_options: QualifyOptions = QualifyOptions(),
        scorecard_options: ScorecardOptions = ScorecardOptions(),
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.qualify_options = qualify_options
        self.scorecard_options = scorecard_options
        #: Results of jobs that may read any table of both drops.
        self.ws = self.stages_of("partner_outlets", "partner_outlets_prev", "prospect_outlets", "menu_items")

    def stages_of(self, *tables: str) -> Workspace:
        """Stages made from these tables only; runs with other options keep their own."""
        return workspace_for(self.spark, self.data_dir, *tables).scoped("run", (self.qualify_options, self.scorecard_options))

    def partner_stages(self, drop: str = CURRENT) -> Workspace:
        return self.stages_of(PARTNER_TABLES[drop], "menu_items")

    def population_stages(self) -> Workspace:
        return self.stages_of(PARTNER_TABLES[CURRENT], "prospect_outlets", "menu_items")

    # -- raw inputs ---------------------------------------------------------
    def partners_raw(self, drop: str = CURRENT) -> DataFrame:
        return read_partners(self.spark, self.data_dir, PARTNER_TABLES[drop])

    def prospects_raw(self) -> DataFrame:
        return read_prospects(self.spark, self.data_dir)

    def menu_raw(self) -> DataFrame:
        return read_menu(self.spark, self.data_dir)

    # -- stages -------------------------------------------------------------
    def menus(self) -> DataFrame:
        """Stacked menu lines with the bundle flag (a projection of the raw lines, not stored)."""
        return flag_bundles(self.menu_raw())

    def menus_stage(self) -> DataFrame:
        """The combined menu stage table, written once."""
        return self.stages_of("menu_items").stage("menus", self.menus)

    def prepared_partners(self, drop: str = CURRENT) -> DataFrame:
        return self.partner_stages(drop).stage(
            f"prepared_partners_{drop}", lambda: prep.prepare_partners(self.partners_raw(drop), self.menus())
        )

    def prepared_prospects(self) -> DataFrame:
        return self.stages_of("prospect_outlets", "menu_items").stage(
            "prepared_prospects", lambda: prep.prepare_prospects(self.prospects_raw(), self.menus())
        )

    def qualified(self, drop: str = CURRENT) -> DataFrame:
        return self.partner_stages(drop).stage(
            f"qualified_{drop}", lambda: qualify(self.prepared_partners(drop), self.qualify_options)
        )

    def scorecard(self, drop: str = CURRENT) -> DataFrame:
        return self.partner_stages(drop).stage(
            f"scorecard_{drop}", lambda: build_scorecard(self.qualified(drop), self.scorecard_options)
        )

    # -- features -----------------------------------------------------------
    def encoder(self, drop: str = CURRENT) -> FeatureEncoder:
        """The feature encoder fitted on a drop's qualified partners (stored, then reloaded)."""
        folder = self.partner_stages(drop).build_once(
            "feature_encoder",
            lambda path: FeatureEncoder.fit(self.qualified(drop)).save(self.spark, path),
        )
        return FeatureEncoder.load(self.spark, folder)

    def train_features(self, drop: str = CURRENT) -> DataFrame:
        """A drop's qualified partners under its own encoder: identity, ``features`` (scaled) and ``raw_features``."""
        return self.partner_stages(drop).stage(
            "train_features",
            lambda: self.encoder(drop).transform(self.qualified(drop), keep_raw=True).select(
                "global_place_id", "restaurant_key", "restaurant_name", "features", "raw_features"
            ),
        )

    def prospect_features(self) -> DataFrame:
        """Prepared prospects encoded on the training vocabulary and ranges."""
        return self.population_stages().stage(
            "prospect_features",
            lambda: self.encoder().transform(self.prepared_prospects(), keep_raw=True).select(
                "global_place_id", "restaurant_key", "restaurant_name", "features", "raw_features"
            ),
        )

    def population(self) -> DataFrame:
        """All prepared prospects and the qualified partners, stacked by column name."""
        return self.population_stages().stage(
            "scoring_population",
            lambda: self.prepared_prospects().unionByName(self.qualified(CURRENT), allowMissingColumns=True),
        )

    def population_features(self) -> DataFrame:
        """Encoded features of the whole scoring population: the union of the two stored encodings."""
        return self.prospect_features().unionByName(self.train_features())
