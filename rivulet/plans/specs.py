"""Run any product named in a ``product_specs`` table, from its spec alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from rivulet.plans.trips import pipeline
from rivulet.session import new_run_dir
from rivulet.spec import find_spec, load_specs


def run_product(spark: SparkSession, data_dir: str, name: str, root: str | None = None,
                steps=("bronze", "silver", "gold")) -> DataFrame:
    """Refresh the named product (first spec of that name) and return its gold table."""
    spec = find_spec(load_specs(spark, f"{data_dir}/product_specs.parquet"), name)
    p = pipeline(spark, data_dir, spec, f"product-{name}", root=root)
    p.refresh(steps)
    return p.read_gold()


def spec_product_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every product named in the specs table; gold rows as JSON per product.

    Each product runs its own bronze, silver and gold streams under one
    shared run folder, with no product-specific code.
    """
    specs = load_specs(spark, f"{data_dir}/product_specs.parquet")
    root = new_run_dir(spark, "spec_product_run")
    names = list(dict.fromkeys(s.product_name for s in specs))
    golds = []
    for name in names:
        gold = run_product(spark, data_dir, name, root=f"{root}/{name}")
        golds.append(gold.select(F.lit(name).alias("product_name"),
                                 F.to_json(F.struct(*[F.col(f"`{c}`") for c in gold.columns]),
                                           {"ignoreNullFields": "false"}).alias("gold_row")))
    return reduce(DataFrame.unionByName, golds)


def trip_awkward_rules_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``trip_awkward_rules`` product: lower-case casts, a literal holding ' as ',
    a back-quoted alias with a space, and two rules replacing the same column."""
    return run_product(spark, data_dir, "trip_awkward_rules")


def trip_hourly_distance_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``trip_hourly_distance`` product: mean distance per hour of pickup, grouped by an expression."""
    return run_product(spark, data_dir, "trip_hourly_distance")
