"""Engineering a raw drop into prepared outlet rows.

One prepared row per place record: geography, cuisine pair, tenure flag,
platform activity, average main-dish price and recomputed ratings.  All
columns of the drop pass through.  The only shuffles are the menu price
aggregation and its join, plus one global maximum for the tenure cutoff,
which is a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.dates import parse_local_timestamp
from venuelens.functions.numeric import row_mean
from venuelens.functions.text import blank_to_null, cuisine_pair, district_area, district_number
from venuelens.operators.keys import left_join_on_key
from venuelens.operators.menus import avg_main_price
from venuelens.sources.tables import PLATFORM_FIELDS, RATING_SOURCES, add_missing_columns

RATING_COLUMNS = tuple(f"{s}_rating" for s in RATING_SOURCES)


def engineer_geography(df: DataFrame) -> DataFrame:
    """district_num, restaurant_area, and '' districts as null (area keeps '')."""
    district = F.col("restaurant_district")
    return df.withColumns(
        {
            "district_num": district_number(district),
            "restaurant_area": district_area(district),
            "restaurant_district": blank_to_null(district),
        }
    )


def engineer_cuisine(df: DataFrame) -> DataFrame:
    """cuisine = [primary, secondary or ''] and '' secondary as null."""
    return df.withColumns(
        {
            "cuisine": cuisine_pair(F.col("cuisine_primary"), F.col("cuisine_secondary")),
            "cuisine_secondary": blank_to_null(F.col("cuisine_secondary")),
        }
    )


def engineer_tenure(df: DataFrame, years: int = 1) -> DataFrame:
    """in_operation_flag: 1 when online at least ``years`` calendar years before the table's latest time.

    The cutoff comes from the whole table (before any filter), never from the
    clock; the flag is 1 or null, never 0.
    """
    latest = df.agg(F.max("online_ts").alias("_latest_online_ts"))
    cutoff = F.col("_latest_online_ts") - F.expr(f"INTERVAL {int(years)} YEAR")
    return (
        df.crossJoin(F.broadcast(latest))
        .withColumn("in_operation_flag", F.when(F.col("online_ts") <= cutoff, F.lit(1)))
        .drop("_latest_online_ts")
    )


def attach_menu_price(df: DataFrame, menu: DataFrame | None, key: str = "restaurant_key") -> DataFrame:
    """Left-join the average main-dish price by key; null keys never match."""
    if menu is None:
        return df.withColumn("avg_main_price", F.lit(None).cast("double"))
    prices = avg_main_price(menu).select(F.col("rest_key").alias("_menu_key"), "avg_main_price")
    return left_join_on_key(df, prices, key, "_menu_key").drop("_menu_key")


def engineer_ratings(df: DataFrame) -> DataFrame:
    """total_rating over four sources and total_rating_with_platform over five."""
    four = [F.col(c) for c in RATING_COLUMNS]
    return df.withColumns(
        {
            "total_rating": row_mean(four),
            "total_rating_with_platform": row_mean(four + [F.col("platform_rating")]),
        }
    )


def prepare_outlets(raw: DataFrame, menu: DataFrame | None, is_prospect: bool) -> DataFrame:
    """Prepared outlet rows of a partner or prospect drop.

    Partners get the tenure flag; prospects first gain the platform columns
    they lack, as nulls.
    """
    df = add_missing_columns(raw, PLATFORM_FIELDS) if is_prospect else raw
    df = engineer_geography(df)
    df = engineer_cuisine(df)
    df = df.withColumn("online_ts", parse_local_timestamp(F.col("online_date")))
    if not is_prospect:
        df = engineer_tenure(df)
    df = df.withColumns(
        {
            "model_training_data": F.lit(0 if is_prospect else 1),
            "platform_active": F.col("restaurant_key").isNotNull().cast("int"),
        }
    )
    df = attach_menu_price(df, menu)
    return engineer_ratings(df)


def prepare_partners(raw: DataFrame, menu: DataFrame | None) -> DataFrame:
    return prepare_outlets(raw, menu, is_prospect=False)


def prepare_prospects(raw: DataFrame, menu: DataFrame | None) -> DataFrame:
    return prepare_outlets(raw, menu, is_prospect=True)
