"""Jobs that run the streaming operators over the input tables as line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.stages import ScoringRun
from venuelens.sources.tables import MENU_SCHEMA, PROSPECT_SCHEMA, stream_path
from venuelens.streaming import encode_prospects as enc
from venuelens.streaming import menu_prices as mp


def stream_menu_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the menu lines, maintain per-key main-dish prices, and return the current result."""
    run = ScoringRun(spark, data_dir)
    lines = mp.menu_line_stream(spark, stream_path(data_dir, "menu_items"), MENU_SCHEMA)
    mp.run_menu_price_stream(lines, run.ws)
    return mp.read_menu_prices(spark, run.ws)


def stream_encode_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream prospect records through the stored encoder; return every encoded value written so far."""
    run = ScoringRun(spark, data_dir)
    encoder = run.encoder()
    records = enc.prospect_stream(spark, stream_path(data_dir, "prospect_outlets"), PROSPECT_SCHEMA)
    out = enc.run_prospect_encoding(records, encoder, run.ws)
    return spark.read.parquet(out)
