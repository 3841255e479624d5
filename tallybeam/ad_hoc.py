"""Ad hoc Spark SQL queries over source tables and products, e.g. to find the amount billed on a job."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallybeam.catalog import build_product, products
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import SCHEMAS, read_source
from tallybeam.storage.warehouse import Warehouse


def sql(
    spark: SparkSession, source_dir: str, query: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run ``query`` after creating a temporary view for every source table and product it references.

    Products already published to the target are read from there. Others are built on demand
    outside the target, so an ad hoc query never modifies the tables that reports read.
    """
    for name in set(re.findall(r"\w+", query.lower())):
        if name in SCHEMAS:
            read_source(spark, source_dir, name).createOrReplaceTempView(name)
        elif name in products():
            _read_or_build_product(
                spark, source_dir, name, settings
            ).createOrReplaceTempView(name)
    return spark.sql(query)


def _read_or_build_product(
    spark: SparkSession, source_dir: str, name: str, settings: Settings
) -> DataFrame:
    warehouse = Warehouse(spark, settings)
    for layer in ("raw", "prepared"):
        table = warehouse.table(f"{layer}/{name}")
        if table.exists():
            return table.read()
    return build_product(name, spark, source_dir, replace(settings, output_dir=None))
