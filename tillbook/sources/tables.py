"""Typed, lazy access to the operational tables of one data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import LINE_MONTH, REPLAYED_TABLES, TABLE_DDL, UNIQUE, table_schema


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<base_dir>/<name>.<fmt>`` with its declared schema.

    ``fmt`` is ``parquet`` (the exports), ``json`` (seed files, one object per
    line) or ``csv`` (with a header row).  Parquet column chunks are read by
    name, so projections and filters placed later reach the scan (column
    pruning and pushed-down predicates).
    """
    path = os.path.join(base_dir, f"{name}.{fmt}")
    reader = spark.read.schema(table_schema(name))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "FAILFAST").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_jdbc_table(spark: SparkSession, url: str, name: str, db_table: str | None = None,
                    partition_column: str | None = None, bounds: tuple | None = None,
                    partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Read one table from the operational database over JDBC with its declared
    column types (``customSchema``), optionally in ``partitions`` parallel
    range reads over a numeric or date ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", db_table or name)
              .option("customSchema", table_schema(name)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    columns = [c.split(" ", 1)[0] for c in _top_level(table_schema(name))]
    return reader.load().select(*columns)


def _top_level(ddl: str) -> list[str]:
    parts, depth, current = [], 0, ""
    for ch in ddl:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            parts.append(current.strip())
            current = ""
        else:
            current += ch
    return parts + ([current.strip()] if current.strip() else [])


def scan_table(spark: SparkSession, base_dir: str, name: str, fields=None, where=None,
               order_by=None, limit: int | None = None) -> DataFrame:
    """A typed read of one table with optional columns, filter, order and limit.

    ``where`` is a Column or SQL text; it and ``fields`` reach the Parquet scan.
    """
    df = read_table(spark, base_dir, name)
    if where is not None:
        df = df.where(where)
    if fields:
        df = df.select(*fields)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df


class Tables:
    """The tables of one data folder, read on first use.

    Attribute access (``tables.sales_invoices``) returns the typed DataFrame.
    A mapping of replacement DataFrames can be passed for tests or for tables
    that come from elsewhere (a JDBC read, a cleaned copy).

    The invoice tables of an ingested folder have no repeated rows.  Their name
    columns say so, and operators then skip the removal of repeats.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not supplied")
            df = read_table(self.spark, self.base_dir, name)
            if name in REPLAYED_TABLES and self._is_ingested():
                df = df.withMetadata("name", {UNIQUE: True})
            self._frames[name] = df
        return self._frames[name]

    def _is_ingested(self) -> bool:
        """Whether the ingest job wrote the folder: only its copy keeps lines by invoice month."""
        try:
            return LINE_MONTH in read_table(self.spark, self.base_dir, "sales_invoice_items").columns
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
