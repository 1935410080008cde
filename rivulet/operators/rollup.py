"""Gold aggregation: grouping keys, optional tumbling window, SQL aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from rivulet.spec import TimeWindow

WINDOW_COLUMNS = ("window_start", "window_end")


def key_columns(df: DataFrame, group_by: Sequence[str]) -> list[Column]:
    """Grouping keys from column names or expressions, each with a stable name.

    A bare expression such as ``hour(pickup_datetime)`` keeps the name Spark
    gives it, so the gold table can be merged on that name later.
    """
    cols = []
    for key in group_by:
        name = df.select(F.expr(key)).columns[0]
        cols.append(F.expr(key).alias(name))
    return cols


def key_names(df: DataFrame, group_by: Sequence[str], time_window: TimeWindow | None) -> list[str]:
    """Names of the gold key columns, window bounds first."""
    names = [df.select(F.expr(k)).columns[0] for k in group_by]
    return (["window_start"] if time_window else []) + names


def rollup(df: DataFrame, group_by: Sequence[str], expressions: Sequence[str],
           time_window: TimeWindow | None = None) -> DataFrame:
    """Group by keys (and a tumbling event-time window) and aggregate.

    Windows are half-open ``[start, end)`` and aligned to the Unix epoch; a
    NULL time drops its row and NULL keys form their own groups.  The window
    struct is flattened into ``window_start`` and ``window_end``, followed by
    the keys and then the measures.  Spark plans a partial aggregate before
    the shuffle, so only one row per group and task crosses the network.
    """
    keys = key_columns(df, group_by)
    measures = [F.expr(e) for e in expressions]
    if time_window is None:
        return df.groupBy(*keys).agg(*measures) if keys else df.agg(*measures)
    bucket = F.window(F.col(time_window.time_column), time_window.duration).alias("window")
    out = df.groupBy(bucket, *keys).agg(*measures)
    rest = [c for c in out.columns if c != "window"]
    return out.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *[F.col(f"`{c}`") for c in rest])
