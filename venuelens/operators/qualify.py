"""Qualification of prepared partners into the training and scoring population."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QualifyOptions:
    """Which partners count as established: chain kinds and an order floor."""

    include_independents: bool = True
    include_chains: bool = True
    min_orders: int = 100


def _chain_kinds(options: QualifyOptions) -> list[int]:
    kinds = []
    if options.include_independents:
        kinds.append(0)
    if options.include_chains:
        kinds.append(1)
    return kinds


def qualification_tests(options: QualifyOptions = QualifyOptions()) -> list[tuple[str, Column]]:
    """The named tests in order; a null in a tested column fails."""
    kinds = _chain_kinds(options)
    chain_ok = F.col("chain_flag").isin(kinds) if kinds else F.lit(False)
    return [
        ("in_operation", F.col("in_operation_flag") == 1),
        ("not_grocery", F.col("grocery_flag") == 0),
        ("chain_kind", chain_ok),
        ("min_orders", F.col("decile_total_orders") >= F.lit(int(options.min_orders))),
    ]


def qualify(prepared: DataFrame, options: QualifyOptions = QualifyOptions()) -> DataFrame:
    """Prepared partners that pass every test, all columns kept."""
    passed = F.lit(True)
    for _name, test in qualification_tests(options):
        passed = passed & F.coalesce(test, F.lit(False))
    return prepared.where(passed)


def qualification_funnel(prepared: DataFrame, options: QualifyOptions = QualifyOptions()) -> DataFrame:
    """Records surviving each test together with all earlier ones, in one pass."""
    passed = F.lit(True)
    counts = [F.count(F.lit(1)).alias("s1")]
    names = ["all"]
    for i, (name, test) in enumerate(qualification_tests(options), start=2):
        passed = passed & F.coalesce(test, F.lit(False))
        counts.append(F.count_if(passed).alias(f"s{i}"))
        names.append(name)
    totals = prepared.agg(*counts)
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step"), F.lit(name).alias("name"), F.col(f"s{i}").cast("bigint").alias("rows"))
            for i, name in enumerate(names, start=1)
        ]
    )
    return totals.select(F.inline(steps))
