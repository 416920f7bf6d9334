"""Key-membership joins with a size-checked broadcast.

The reports' joins are all equi semi or anti joins of a large table against a
small key set (watch-list codes, active project keys, replaced years). The key
set is broadcast only after its row count is checked against a limit; beyond
it the join falls back to a shuffle join, where adaptive execution splits
skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key sets up to this many rows are broadcast (a few MB of short codes).
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its size is within the limit, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def semi_join(big: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` with a match in ``keys`` (each row at most once)."""
    return big.join(checked_broadcast(keys, max_rows), on, "left_semi")


def anti_join(big: DataFrame, keys: DataFrame, on, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``big`` with no match in ``keys``."""
    return big.join(checked_broadcast(keys, max_rows), on, "left_anti")


def anti_replaced_years(stored: DataFrame, new_rows: DataFrame, year: str = "ano_eje") -> DataFrame:
    """Stored rows whose year does not occur among the new rows (NULL years are kept)."""
    years = new_rows.select(F.col(year).alias("_year")).where(F.col("_year").isNotNull()).distinct()
    return stored.join(F.broadcast(years), F.col(year) == F.col("_year"), "left_anti")


def replace_years(stored: DataFrame, new_rows: DataFrame, year: str = "ano_eje") -> DataFrame:
    """Upsert by year: stored years present in the new rows are replaced, others kept."""
    return anti_replaced_years(stored, new_rows, year).unionByName(new_rows)
