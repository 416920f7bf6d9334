"""Aggregation helpers shared by the reports.

Every aggregate here is a plain ``groupBy().agg()`` of sums, maxima or
counts, so Spark combines partial results map-side before the shuffle: a
hot group (one executing unit can hold a large share of all rows) is reduced
to one row per input partition before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.schema import MEASURES


def exact_sum(amount) -> Column:
    """Sum of a double amount without rounding residue, whatever the order of the rows.

    Amounts in soles have few decimals; nine keep every one of them unchanged.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast("decimal(27,9)")).cast("double")


def measure_sums(measures=MEASURES, zero_nulls: bool = False) -> list[Column]:
    """SUM of each ledger amount under its report name; all-NULL stays NULL unless ``zero_nulls``."""
    out = []
    for name, source in measures:
        total = exact_sum(source)
        out.append((F.coalesce(total, F.lit(0.0)) if zero_nulls else total).alias(name))
    return out
