"""Declared schemas and readers for the outlet drops and menu lines.

A drop is one wide row per place record.  Readers select columns by name,
check the declared ones, and pass any extra column through untouched, so a
drop with more columns still loads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECILES = tuple(range(1, 11))
SEGMENTS = tuple(range(1, 9))
RATING_SOURCES = ("maps", "courier_a", "courier_b", "guide")


def decile_column(decile: int, measure: str) -> str:
    """Name of the count column of one income decile (``measure`` is orders or customers)."""
    return f"decile_{decile}_{measure}"


def _fields(names: Iterable[str], dtype: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name in names]


def _outlet_fields(with_platform: bool) -> list[T.StructField]:
    fields = _fields(
        [
            "global_place_id",
        ],
        T.StringType(),
    )
    fields += [T.StructField("restaurant_key", T.LongType(), True)]
    fields += _fields(
        [
            "restaurant_id_local",
            "restaurant_name",
            "restaurant_district",
            "district_city",
            "restaurant_postcode",
            "cuisine_primary",
            "cuisine_secondary",
            "online_date",
        ],
        T.StringType(),
    )
    fields += _fields(["chain_flag", "grocery_flag"], T.IntegerType())
    fields += _fields(["rest_group"], T.StringType())
    for measure in ("orders", "customers"):
        fields += _fields([decile_column(d, measure) for d in DECILES], T.LongType())
    fields += _fields(["decile_total_orders", "decile_total_customers"], T.LongType())
    for measure in ("orders", "customers"):
        fields += _fields([f"hva_{s}_{measure}" for s in SEGMENTS], T.LongType())
    fields += _fields(["hva_total_orders", "hva_total_customers"], T.LongType())
    for source in RATING_SOURCES:
        fields += [
            T.StructField(f"{source}_rating", T.DoubleType(), True),
            T.StructField(f"{source}_reviews", T.LongType(), True),
            T.StructField(f"{source}_active", T.IntegerType(), True),
        ]
    fields += [
        T.StructField("total_rating", T.DoubleType(), True),
        T.StructField("total_reviews", T.LongType(), True),
    ]
    if with_platform:
        fields += [
            T.StructField("platform_rating", T.DoubleType(), True),
            T.StructField("platform_reviews", T.LongType(), True),
        ]
    fields += _fields(["restaurant_decile", "population_density"], T.DoubleType())
    fields += _fields(
        [
            "hygiene_rating",
            "rural_classification",
            "restaurant_segment",
            "maps_open_status",
            "url",
            "maps_location_types",
            "maps_primary_cuisine",
            "maps_cuisine_types",
            "delivery_package",
        ],
        T.StringType(),
    )
    return fields


PARTNER_SCHEMA = T.StructType(_outlet_fields(with_platform=True))
PROSPECT_SCHEMA = T.StructType(_outlet_fields(with_platform=False))
MENU_SCHEMA = T.StructType(
    [
        T.StructField("rest_key", T.LongType(), True),
        T.StructField("item_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("item_price", T.DoubleType(), True),
        T.StructField("menu_file", T.IntegerType(), True),
    ]
)

# Columns a prospect drop lacks and gains as all-null columns.
PLATFORM_FIELDS = (
    T.StructField("platform_rating", T.DoubleType(), True),
    T.StructField("platform_reviews", T.LongType(), True),
)


class SchemaMismatch(ValueError):
    """A declared column is absent or has another type."""


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"{field.name}: absent")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {actual[field.name].simpleString()} instead of {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Glob path of ``<base>/<name>.parquet`` for a file stream source.

    A glob lets the stream read a single file as well as a folder of files;
    new files matching it are picked up as they land.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read ``<base>/<name>.parquet``, checking the declared columns if given."""
    df = spark.read.parquet(table_path(base, name))
    return check_schema(df, declared) if declared is not None else df


def read_partners(spark: SparkSession, base: str, name: str = "partner_outlets") -> DataFrame:
    return read_table(spark, base, name, PARTNER_SCHEMA)


def read_prospects(spark: SparkSession, base: str, name: str = "prospect_outlets") -> DataFrame:
    return read_table(spark, base, name, PROSPECT_SCHEMA)


def read_menu(spark: SparkSession, base: str, name: str = "menu_items") -> DataFrame:
    return read_table(spark, base, name, MENU_SCHEMA)


def add_missing_columns(df: DataFrame, fields: Iterable[T.StructField]) -> DataFrame:
    """Add each absent field as an all-null column of its type; present ones are kept."""
    present = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name not in present]
    return df.select("*", *extra) if extra else df


# Text tokens that mean "no value" in delimited drops.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def read_delimited_drop(
    spark: SparkSession,
    paths: str | list[str],
    declared: T.StructType,
    null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Read CSV files with a header as text, then cast the declared columns by name.

    Binding is by header name, never by position.  Null tokens become null and
    a value that does not parse as its declared type becomes null; columns not
    declared stay text.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(paths)
    )
    tokens = list(null_tokens)
    declared_types = {f.name: f.dataType for f in declared.fields}
    columns = []
    for name in raw.columns:
        value = F.when(F.col(f"`{name}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{name}`"))
        dtype = declared_types.get(name)
        if dtype is not None and not isinstance(dtype, T.StringType):
            value = value.try_cast(dtype)
        columns.append(value.alias(name))
    return check_schema(raw.select(*columns), declared)
