"""Record-level checks of a drop at ingest: identity and date rules.

Nothing is dropped or changed; each record gets the sorted list of rules it
breaks.  Key checks aggregate keys first (map-side combined) and join the
small per-key result back, so a key on very many records is never gathered
into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.dates import is_bad_date_text
from venuelens.operators.keys import left_join_on_key


def _issues(checks: list[tuple[str, Column]]) -> Column:
    flagged = F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in checks])
    return F.array_sort(F.array_distinct(F.filter(flagged, lambda x: x.isNotNull())))


def flag_partner_issues(drop: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """All columns plus ``issues`` (duplicate_key, null_key, bad_online_date) and ``issue_count``."""
    repeated = (
        drop.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_dup_key"))
        .agg(F.count(F.lit(1)).alias("_key_records"))
        .where(F.col("_key_records") > 1)
    )
    joined = left_join_on_key(drop, repeated, key, "_dup_key")
    checks = [
        ("bad_online_date", is_bad_date_text(F.col("online_date"))),
        ("duplicate_key", F.col("_dup_key").isNotNull()),
        ("null_key", F.col(key).isNull()),
    ]
    out = joined.withColumn("issues", _issues(checks)).drop("_dup_key", "_key_records")
    return out.withColumn("issue_count", F.size("issues"))


def flag_prospect_issues(prospects: DataFrame, partners: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """All columns plus ``has_key``, ``issues`` (bad_online_date, current_partner) and ``issue_count``."""
    partner_keys = partners.where(F.col(key).isNotNull()).select(F.col(key).alias("_partner_key")).distinct()
    joined = left_join_on_key(prospects, partner_keys, key, "_partner_key")
    checks = [
        ("bad_online_date", is_bad_date_text(F.col("online_date"))),
        ("current_partner", F.col("_partner_key").isNotNull()),
    ]
    out = joined.withColumn("issues", _issues(checks)).drop("_partner_key")
    return out.withColumns(
        {"issue_count": F.size("issues"), "has_key": F.col(key).isNotNull().cast("int")}
    )
