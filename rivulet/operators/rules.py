"""SQL rules of a product: ordered column rules and filter predicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F


def rule_name(df: DataFrame, rule: str) -> str:
    """The column name Spark gives to a rule's result (its alias if it has one)."""
    return df.select(F.expr(rule)).columns[0]


def apply_rules(df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Apply ``<expr> AS <name>`` rules in order.

    A rule naming an existing column replaces it in place; a new name is
    appended.  Each rule sees the results of the rules before it, which a
    single multi-column projection would not provide.  Catalyst collapses the
    chain of projections into one.
    """
    for rule in rules:
        df = df.withColumn(rule_name(df, rule), F.expr(rule))
    return df


def apply_filters(df: DataFrame, predicates: Iterable[str]) -> DataFrame:
    """Keep the rows for which every predicate is TRUE (NULL rejects)."""
    for predicate in predicates:
        df = df.where(F.expr(predicate))
    return df
