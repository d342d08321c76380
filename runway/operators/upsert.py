"""Keyed-table maintenance as pure functions: (current table, incoming rows) -> next table.

Winners are chosen with ``max_by``/``min_by`` aggregates over an explicit arrival
order, so the result is deterministic and independent of partitioning. The
aggregates combine map-side, so a key that repeats many times is reduced before
the shuffle. Grouping treats NULL key values as equal (NULL-safe keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_by_order(df: DataFrame, keys: list[str], order: list[str], latest: bool = True,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the whole row with the largest (or smallest) ``order``.

    ``extra`` maps new column names to aggregates over all rows of the key.
    Column order of ``df`` is kept, extra columns follow.
    """
    extra = extra or {}
    values = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*values), F.struct(*order)).alias("__winner")]
    aggs += [agg.alias(name) for name, agg in extra.items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    out = grouped.select(*keys, "__winner.*", *extra.keys())
    return out.select(*df.columns, *[c for c in extra if c not in df.columns])


def upsert_latest(current: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Insert new keys and overwrite existing ones whole with the latest row in ``order``.

    A NULL in the winning row replaces an older value. Applying the same batch
    twice gives the same table.
    """
    return keep_by_order(current.unionByName(incoming.select(*current.columns)), keys, order)


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def insert_first(current: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add incoming rows whose key is absent from ``current``; the earliest per new key wins.

    Keys compare NULL-safely. Existing rows never change.
    """
    first_new = keep_by_order(incoming.select(*current.columns), keys, order, latest=False)
    cur_keys = current.select(*keys)
    fresh = first_new.join(cur_keys, null_safe_condition(first_new, cur_keys, keys), "left_anti")
    return current.unionByName(fresh)
