"""Encoding prospect records with the stored encoder as they stream in.

Each record is prepared on its own (geography, cuisine, go-live time,
ratings; no tenure flag and no menu join, which need other rows) and encoded
with the stored vocabulary and ranges, so its values never depend on the rest
of its batch.  The file sink and the checkpoint give exactly-once output
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venuelens.operators.features import FeatureEncoder
from venuelens.operators.prepare import prepare_outlets
from venuelens.sources.workspace import Workspace


def prospect_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(path)


def encode_records(records: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Row-local preparation and encoding, long: (global_place_id, feature, value)."""
    prepared = prepare_outlets(records, None, is_prospect=True)
    return encoder.to_long(encoder.transform(prepared))


def run_prospect_encoding(records: DataFrame, encoder: FeatureEncoder, ws: Workspace, name: str = "stream_encoded_prospects") -> str:
    """Encode every available record, then stop; returns the output folder."""
    out = ws.path(name, "output")
    query = (
        encode_records(records, encoder)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ws.path(name, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out
