"""The scorecard: how far each partner's orders and customers lean to high-income deciles.

Plan shape.  Each record carries its decile histogram as 20 flat columns, so
every per-record metric is arithmetic on one wide row: no unpivot, no
self-join.  The table-wide inputs (metric ranges for scaling and the quantile
edges of the score) come from a single global aggregate whose one-row result
is broadcast back.  The long per-key views (``decile_distribution``,
``band_shares``) group by key once, because repeated keys add up there, and
then explode the already-aggregated wide row without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.numeric import finite_or_zero, percent, ratio, round_half_even, weighted_level_mean
from venuelens.operators.stats import exact_quantiles, interpolated
from venuelens.session import work_root
from venuelens.sources.tables import DECILES, decile_column

# Income bands over deciles: name and member deciles.
BANDS = (("bottom", (1, 2, 3, 4)), ("mid", (5, 6, 7, 8)), ("top", (9, 10)))
TOP_BAND = (9, 10)


@dataclass(frozen=True)
class ScorecardOptions:
    """Metrics averaged into the score, and metrics reported in scaled form.

    A metric listed in both enters the score in its scaled form.
    """

    score_metrics: tuple[str, ...] = ("mean_decile_order", "mean_decile_customer")
    scaled_metrics: tuple[str, ...] = ("top_orders_pcn", "top_customers_pcn", "top_repeat_orders")
    quantiles: int = 10
    approx_accuracy: int | None = None
    context_columns: tuple[str, ...] = field(
        default=("global_place_id", "restaurant_key", "restaurant_name", "cuisine", "restaurant_district")
    )


SCORECARD_COLUMNS = (
    "global_place_id",
    "restaurant_key",
    "restaurant_name",
    "cuisine",
    "restaurant_district",
    "decile_total_customers",
    "avg_main_price",
    "restaurant_decile",
    "top_orders_pcn",
    "top_customers_pcn",
    "top_repeat_orders",
    "total_rating_with_platform",
    "mean_decile_order",
    "mean_decile_customer",
)


def _count(decile: int, measure: str) -> Column:
    return F.coalesce(F.col(decile_column(decile, measure)), F.lit(0))


def _sum_deciles(deciles: Sequence[int], measure: str) -> Column:
    return sum((_count(d, measure) for d in deciles), F.lit(0)).cast("bigint")


def decile_sums() -> dict[str, Column]:
    """A record's orders and customers in the top band and over all deciles."""
    return {
        "_top_orders": _sum_deciles(TOP_BAND, "orders"),
        "_top_customers": _sum_deciles(TOP_BAND, "customers"),
        "_all_orders": _sum_deciles(DECILES, "orders"),
        "_all_customers": _sum_deciles(DECILES, "customers"),
    }


def top_band_metrics(top_orders: Column, top_customers: Column, all_orders: Column, all_customers: Column) -> dict[str, Column]:
    """Shares of the top band, and its orders per customer, from the sums of a restaurant key."""
    return {
        "top_orders_pcn": percent(top_orders, all_orders),
        "top_customers_pcn": percent(top_customers, all_customers),
        "top_repeat_orders": F.coalesce(round_half_even(ratio(top_orders, top_customers), 2), F.lit(0.0)),
    }


def mean_deciles() -> dict[str, Column]:
    """A record's mean income decile, weighted by orders and by customers."""
    return {
        f"mean_decile_{name}": finite_or_zero(
            weighted_level_mean([F.col(decile_column(d, measure)) for d in DECILES], DECILES, F.col(f"decile_total_{measure}"))
        )
        for name, measure in (("order", "orders"), ("customer", "customers"))
    }


def record_metrics(qualified: DataFrame) -> DataFrame:
    """Decile metrics of every record.

    Top-band figures are those of the restaurant key: counts are summed over its
    records in one narrow aggregate.  Mean deciles are the record's own.
    """
    own = decile_sums()
    by_key = qualified.groupBy(F.col("restaurant_key").alias("_key"))
    by_key = by_key.agg(*[F.sum(value).alias(name) for name, value in own.items()]).where("_key IS NOT NULL")
    keyed = qualified.join(by_key, F.col("restaurant_key") == F.col("_key"), "left")
    sums = [F.coalesce(name, value) for name, value in own.items()]
    return keyed.withColumns(top_band_metrics(*sums) | mean_deciles()).drop("_key", *own)


def quantile_levels(q: int) -> list[float]:
    """0, 1/q, ..., 1 as exact decimal fractions."""
    return [round(i / q, 12) for i in range(q + 1)]


def quantile_edges(df: DataFrame, value: str, q: int, approx_accuracy: int | None = None) -> DataFrame:
    """One row with ``_edges``: distinct quantile edges of ``value`` at 0, 1/q, ..., 1.

    Exact edges interpolate linearly between ranks and come from a distributed
    rank selection; ``approx_accuracy`` takes the values at these ranks from
    ``percentile_approx`` (relative rank error 1/accuracy), one aggregate with
    bounded sketches.
    """
    if approx_accuracy:
        known = df.where(F.col(value).isNotNull())
        count = known.count()
        positions = [level * (count - 1) for level in quantile_levels(q)]
        # The middle of a rank's share of the rows asks for exactly that rank.
        shares = [(rank + 0.5) / max(count, 1) for p in positions for rank in (max(floor(p), 0), max(ceil(p), 0))]
        sketch = known.agg(F.percentile_approx(value, [min(x, 1.0) for x in shares], approx_accuracy).alias("_at"))
        edges = [interpolated(F.lit(p), F.col("_at")[2 * i], F.col("_at")[2 * i + 1]) for i, p in enumerate(positions)]
        found = F.when(F.col("_at").isNotNull(), F.array_distinct(F.array(*edges)))
        return sketch.select(found.cast("array<double>").alias("_edges"))
    exact = exact_quantiles(df, value, quantile_levels(q)).select(F.array_distinct("quantiles").alias("_edges"))
    empty = df.sparkSession.range(1).select(F.array().cast("array<double>").alias("_none"))
    return empty.join(exact, F.lit(True), "left").select(F.coalesce("_edges", "_none").alias("_edges"))


def rank_by_edges(value: Column, edges: Column) -> Column:
    """Bin index on right-closed bins: edge(i-1) < x <= edge(i), the minimum in bin 1.

    Fewer than two distinct edges (a constant column) or a null value give 0.
    """
    below = F.size(F.filter(edges, lambda e: e < value))
    ranked = F.greatest(F.lit(1), below)
    return F.when(value.isNull() | (F.size(edges) < 2), F.lit(0)).otherwise(ranked).cast("int")


def _scaled(metric: str) -> Column:
    span = F.col(f"_max_{metric}") - F.col(f"_min_{metric}")
    value = F.col(metric) - F.col(f"_min_{metric}")
    return F.when(F.col(metric).isNull(), F.lit(None)).otherwise(
        F.when(span == 0, F.lit(0.0)).otherwise(F.try_divide(value, span))
    )


def build_scorecard(qualified: DataFrame, options: ScorecardOptions = ScorecardOptions()) -> DataFrame:
    """The scorecard of qualified prepared partners, one row per record.

    Scaled metrics use the range over all rows; the score is the mean of the
    score metrics; ``score_rank`` bins the score on its quantile edges.
    """
    metrics = record_metrics(qualified)
    score_inputs = [
        F.col(f"{m}_scaled") if m in options.scaled_metrics else F.col(m) for m in options.score_metrics
    ]
    unscaled_inputs = [m for m in options.score_metrics if m not in options.scaled_metrics]
    # Unscaled score inputs are cleaned of null/NaN/inf before they are averaged.
    metrics = metrics.withColumns({m: finite_or_zero(F.col(m)) for m in unscaled_inputs})
    # Ranges, edges and the result all read these rows, so their join by key is done once.
    work_root(qualified.sparkSession)  # makes sure the checkpoint folder is set
    metrics = metrics.select(*SCORECARD_COLUMNS).checkpoint()

    range_aggs = []
    for m in options.scaled_metrics:
        range_aggs += [F.min(m).alias(f"_min_{m}"), F.max(m).alias(f"_max_{m}")]
    n_inputs = float(len(score_inputs))
    score = sum(score_inputs, F.lit(0.0)) / F.lit(n_inputs)

    if not set(options.score_metrics) & set(options.scaled_metrics):
        # The score does not need the ranges: one aggregate pass gives ranges and edges together.
        scored = metrics.withColumn("score", score)
        edges = quantile_edges(scored, "score", options.quantiles, options.approx_accuracy)
        table_wide = scored.agg(*range_aggs).crossJoin(edges)
        ranked = scored.crossJoin(F.broadcast(table_wide))
        ranked = ranked.withColumns({f"{m}_scaled": _scaled(m) for m in options.scaled_metrics})
    else:
        ranges = metrics.agg(*range_aggs)
        scored = metrics.crossJoin(F.broadcast(ranges))
        scored = scored.withColumns({f"{m}_scaled": _scaled(m) for m in options.scaled_metrics})
        scored = scored.withColumn("score", score)
        edges = quantile_edges(scored, "score", options.quantiles, options.approx_accuracy)
        ranked = scored.crossJoin(F.broadcast(edges))
    ranked = ranked.withColumn("score_rank", rank_by_edges(F.col("score"), F.col("_edges")))
    out_cols = list(SCORECARD_COLUMNS) + [f"{m}_scaled" for m in options.scaled_metrics] + ["score", "score_rank"]
    return ranked.select(*out_cols)


def rank_scores(scores: DataFrame, value: str = "score", q: int = 10, approx_accuracy: int | None = None) -> DataFrame:
    """Add ``<value>_rank`` binned on quantile edges of ``value`` over the whole table."""
    edges = quantile_edges(scores, value, q, approx_accuracy)
    return (
        scores.crossJoin(F.broadcast(edges))
        .withColumn(f"{value}_rank", rank_by_edges(F.col(value), F.col("_edges")))
        .drop("_edges")
    )


def repeated_keys(qualified: DataFrame, key: str = "restaurant_key", record: str = "global_place_id") -> DataFrame:
    """One row per record whose key sits on more than one record, with the key's record count.

    Counts are combined map-side and joined back, so a key on very many
    records is never gathered into one list.
    """
    counts = (
        qualified.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_rk"))
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") > 1)
    )
    return qualified.join(counts, F.col(key) == F.col("_rk"), "inner").select(key, record, "records")


def duplicate_keys(qualified: DataFrame, key: str = "restaurant_key", record: str = "global_place_id") -> DataFrame:
    """One row per key on more than one record: its record count and the records' ids in ascending order."""
    rows = repeated_keys(qualified, key, record)
    return rows.groupBy(key, "records").agg(F.sort_array(F.collect_list(record)).alias(f"{record}s"))


# -- long views per key ------------------------------------------------------


def key_histogram(qualified: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """Decile counts summed per key (nulls as 0), one wide row per key; null keys are dropped."""
    sums = []
    for measure in ("orders", "customers"):
        for d in DECILES:
            sums.append(F.sum(_count(d, measure)).cast("bigint").alias(decile_column(d, measure)))
    return qualified.where(F.col(key).isNotNull()).groupBy(key).agg(*sums)


def _band_of(decile: int) -> str:
    for name, members in BANDS:
        if decile in members:
            return name
    raise ValueError(decile)


def decile_distribution(qualified: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """Ten rows per key: counts, totals, shares, orders per customer, rolling share, band.

    Shares are of the key's own totals, rounded half-even to 2 places; the
    rolling share adds the previous decile's rounded share.
    """
    wide = key_histogram(qualified, key)
    orders = {d: F.col(decile_column(d, "orders")) for d in DECILES}
    customers = {d: F.col(decile_column(d, "customers")) for d in DECILES}
    total_orders = sum(orders.values(), F.lit(0)).cast("bigint")
    total_customers = sum(customers.values(), F.lit(0)).cast("bigint")
    wide = wide.withColumns({"total_orders": total_orders, "total_customers": total_customers})
    pcn = {d: percent(orders[d], F.col("total_orders")) for d in DECILES}
    band_orders = {name: sum((orders[d] for d in members), F.lit(0)).cast("bigint") for name, members in BANDS}
    rows = []
    for d in DECILES:
        rolling = F.lit(None).cast("double") if d == 1 else pcn[d] + pcn[d - 1]
        rows.append(
            F.struct(
                F.lit(d).alias("decile"),
                orders[d].alias("orders"),
                customers[d].alias("customers"),
                F.col("total_orders").alias("total_orders"),
                F.col("total_customers").alias("total_customers"),
                pcn[d].alias("pcn_orders"),
                percent(customers[d], F.col("total_customers")).alias("pcn_customers"),
                ratio(orders[d], customers[d]).alias("orders_per_customer"),
                rolling.alias("pcn_orders_rolling"),
                F.lit(_band_of(d)).alias("band"),
                band_orders[_band_of(d)].alias("band_orders"),
            )
        )
    return wide.select(key, F.inline(F.array(*rows)))


def band_shares(qualified: DataFrame, key: str = "restaurant_key") -> DataFrame:
    """Three rows per key (bottom, mid, top): band sums, shares of the key's orders and customers, repeat ratio."""
    wide = key_histogram(qualified, key)
    band_o = {n: sum((F.col(decile_column(d, "orders")) for d in m), F.lit(0)).cast("bigint") for n, m in BANDS}
    band_c = {n: sum((F.col(decile_column(d, "customers")) for d in m), F.lit(0)).cast("bigint") for n, m in BANDS}
    all_o = sum(band_o.values(), F.lit(0))
    all_c = sum(band_c.values(), F.lit(0))
    rows = [
        F.struct(
            F.lit(n).alias("band"),
            band_o[n].alias("band_orders"),
            band_c[n].alias("band_customers"),
            percent(band_o[n], all_o).alias("orders_pcn"),
            percent(band_c[n], all_c).alias("customers_pcn"),
            F.coalesce(round_half_even(ratio(band_o[n], band_c[n]), 2), F.lit(0.0)).alias("repeat_orders"),
        )
        for n, _m in BANDS
    ]
    return wide.select(key, F.inline(F.array(*rows)))
