"""Set-based keyed merge (upsert) with a stored apply order.

A feed delivers rows for a key many times: re-sent cases, corrected files,
files delivered twice.  Applying them one at a time means "the latest row
wins for each column it carries".  `merge_latest` computes that result in
one aggregation: target and source rows are stacked, and for each key every
column takes the value of the row with the greatest order (`max_by`), while
"first" columns such as the receipt date take their least value, which later
merges can't lose.  The order columns are stored in the result, so replaying an
older file later cannot undo newer values, applying the same rows twice
changes nothing, and the outcome does not depend on partitioning.

Rows may carry a `present` array naming the columns they supply; a column
then takes its value only from rows that supply it, which keeps "absent"
apart from "supplied as null".

`max_by` and `min` are partial aggregates, so each task combines its rows per
key before the shuffle; a key delivered many times costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "_order"
ORDERS = "_orders"


def with_order(df: DataFrame, *order_cols: str | Column) -> DataFrame:
    """Attach the apply order as one struct column `_order`."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    return df.withColumn(ORDER, F.struct(*cols))


def merge_latest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 first_cols: Sequence[str] = (), present_col: str | None = None) -> DataFrame:
    """Merge `source` into `target`; both carry `_order` and the same columns.

    Keys compare null-safely (grouping puts nulls together).  Returns one row
    per key with `_order` = the greatest order seen for the key, and with
    `present_col` also `_orders`, the order of each column's value.
    """
    rows = source if target is None else target.unionByName(source, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in (*keys, ORDER, ORDERS, present_col)]
    if not present_col:
        plain = [c for c in values if c not in first_cols]
        latest = F.max_by(F.struct(*[F.col(c) for c in plain]), F.col(ORDER)).alias("_latest")
        out = rows.groupBy(*keys).agg(latest, *[F.min(c).alias(c) for c in first_cols], F.max(ORDER).alias(ORDER))
        return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) if c in plain else F.col(c) for c in values],
                          ORDER)
    # A merged row has the order of each column, as its columns may come from different rows.
    order = {c: F.when(F.array_contains(present_col, c), F.col(ORDER)) for c in values}
    if ORDERS in rows.columns:
        order = {c: F.coalesce(F.try_element_at(ORDERS, F.lit(c)), o) for c, o in order.items()}
    taken = [F.min(F.when(o.isNotNull(), F.col(c))) if c in first_cols else F.max_by(c, o) for c, o in order.items()]
    orders = F.map_from_arrays(F.array(*map(F.lit, order)), F.array(*map(F.max, order.values())))
    return rows.groupBy(*keys).agg(
        *(t.alias(c) for c, t in zip(values, taken)), F.array_distinct(F.flatten(F.collect_set(present_col))).alias(present_col),
        F.max(ORDER).alias(ORDER), F.map_filter(orders, lambda _, o: o.isNotNull()).alias(ORDERS))


def merge_into(target: DataFrame, source: DataFrame, on: Sequence[str], update_cols: Sequence[str] | None = None,
               exclude: Sequence[str] = (), insert: bool = True) -> DataFrame:
    """Update matched target rows from the source and insert unmatched source rows.

    Matching is exact on `on`.  `update_cols` names the only columns updated
    (default: every source column that is not a key) and `exclude` removes
    columns from that set.  When several source rows match one key, the
    source must already be reduced to one row per key.
    """
    src_cols = [c for c in source.columns if c not in on]
    upd = [c for c in (update_cols if update_cols is not None else src_cols) if c not in exclude and c in src_cols]
    s = source.select(*on, *[F.col(c).alias(f"_s_{c}") for c in src_cols], F.lit(True).alias("_s_hit"))
    j = target.join(s, list(on), "left")
    kept = j.select(*[F.when(F.col("_s_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in upd else F.col(c)
                      for c in target.columns])
    if not insert:
        return kept
    new = source.join(target.select(*on).distinct(), list(on), "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)
