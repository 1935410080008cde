"""Keyed upserts as DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition on ``keys`` in which NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def keyed_upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching target rows whole, insert new keys, keep the rest.

    Keys match null-safely, so a NULL key is one row and never duplicated.
    Nothing is deleted.  With no keys the changes replace the target as a
    whole (a one-row table of grand totals).  The anti-join shuffles both
    sides on the keys; Spark broadcasts the changes itself when its size
    estimate allows, which is the common case of a small micro-batch.
    """
    changes = changes.select(*target.columns)
    if not keys:
        return changes
    kept = target.join(changes, null_safe_match(target, changes, keys), "left_anti")
    return kept.unionByName(changes)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` tuple.

    A hash aggregate with ``max_by`` combines partially before the shuffle, so
    a hot key costs one row per task instead of all its rows.  NULL keys form
    one group.  Columns keep their order; order columns stay in the output.
    """
    values = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    latest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), order).alias("_latest")
    if keys:
        grouped = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(latest)
    else:
        # A global aggregate yields one row even over no input; no versions means no row.
        grouped = df.agg(latest).where(F.col("_latest").isNotNull())
    return grouped.select(*[F.col(f"`{c}`") if c in keys else F.col("_latest").getField(c).alias(c)
                            for c in df.columns])


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Of the rows with the same ``key``, only the one that comes first in ``order_by``.

    Rows without a key are no repeats of each other and all stay.  Partial aggregates
    leave one row per key and task before the shuffle.
    """
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]), F.struct(*order_by))
    return df.groupBy(F.col(key).alias("key"), alone.alias("alone")).agg(first.alias("first")).select("first.*")
