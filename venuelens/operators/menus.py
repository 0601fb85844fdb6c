"""Menu lines: stacking menu files, bundle flags, main-dish prices, repeats.

Menu lines are the largest input (millions of lines per unit of scale) and one
multi-brand hub key can hold a tenth of them.  Every aggregate here is
algebraic (sum, count, avg), so Spark combines it map-side before the
shuffle and the hub key never gathers its raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import bundle_flag

MAIN_CATEGORY = "main"


def stack_menu_files(files: Sequence[DataFrame]) -> DataFrame:
    """Stack menu files by column name, keeping repeats; absent columns become null."""
    stacked = files[0]
    for other in files[1:]:
        stacked = stacked.unionByName(other, allowMissingColumns=True)
    return stacked


def flag_bundles(menu: DataFrame, name_column: str = "item_name") -> DataFrame:
    """All menu columns plus ``is_bundle`` (1 when the dish name reads like a bundle)."""
    return menu.withColumn("is_bundle", bundle_flag(F.col(name_column)))


def avg_main_price(menu: DataFrame, key: str = "rest_key", category: str = MAIN_CATEGORY) -> DataFrame:
    """Mean price of non-bundle lines of exactly ``category`` per key, with the line count.

    Repeated lines count each time; null prices are skipped; placeholder prices
    are ordinary values.  Keys with no kept line are absent.
    """
    flagged = menu if "is_bundle" in menu.columns else flag_bundles(menu)
    kept = flagged.where(
        (F.col("category") == F.lit(category)) & (F.col("is_bundle") == 0) & F.col("item_price").isNotNull()
    )
    return kept.groupBy(key).agg(
        F.avg("item_price").alias("avg_main_price"),
        F.count(F.lit(1)).alias("lines"),
    )


def distinct_menu_rows(menu: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct line (nulls equal to nulls) with the number of copies."""
    cols = list(columns or menu.columns)
    return menu.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
