"""Append-only stored tables with first-write-wins keys.

A store is a Parquet folder partitioned by ``run_id``: every run appends its
new rows under its own partition, so the rows a run wrote are read back by
partition pruning, and a failed task's attempt is replaced by Spark's commit
protocol rather than duplicated.  New rows are those whose key is not stored
yet (a left anti-join against the stored keys).  An anti-join followed by an
append is not atomic: each store assumes a single writer at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tillbook.config import stored as stored_copy

RUN_COLUMN = "run_id"


def new_run_id() -> str:
    # A letter prefix keeps partition values text, whatever digits follow.
    return "r" + uuid.uuid4().hex[:16]


class AppendStore:
    """A keyed, append-only table in a folder every executor can reach."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)

    def read(self) -> DataFrame | None:
        """The stored rows, or None while nothing has been written."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def read_like(self, rows: DataFrame) -> DataFrame:
        """All stored rows with their run, where ``rows`` tells the columns; none where all runs wrote nothing."""
        schema = StructType([*rows.schema, StructField(RUN_COLUMN, StringType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def new_rows(self, rows: DataFrame) -> DataFrame:
        """Rows whose key is not stored yet (and one row per key among them)."""
        stored = self.read()
        fresh = rows.dropDuplicates(list(self.keys))
        if stored is not None:
            fresh = fresh.join(stored.select(*self.keys), list(self.keys), "left_anti")
        return fresh

    def append(self, rows: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append ``rows`` (already free of stored keys) and return them as stored."""
        run_id = run_id or new_run_id()
        tagged = rows.withColumn(RUN_COLUMN, F.lit(run_id))
        tagged.write.mode("append").partitionBy(RUN_COLUMN).parquet(self.path)
        # Read back with the known schema: a run that wrote no rows leaves no
        # data file to infer a schema from.
        stored = self.spark.read.schema(tagged.schema).parquet(self.path)
        return stored.where(F.col(RUN_COLUMN) == F.lit(run_id)).drop(RUN_COLUMN)

    def append_new(self, rows: DataFrame, run_id: str | None = None) -> DataFrame:
        """Append the rows whose key is new; return exactly what this run wrote."""
        return self.append(self.new_rows(rows), run_id)


class PublishedStore:
    """Tables of one folder that change together.

    A run writes its rows of every table aside, then publishes them all by one small write.
    Readers see published runs only, so a run that stops half-way leaves no trace in any
    result and the next one starts from the same state.  A single writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._published = AppendStore(spark, os.path.join(path, "published"), ("turn",))

    def _table(self, name: str) -> AppendStore:
        return AppendStore(self.spark, os.path.join(self.path, name), ())

    def _turns(self) -> DataFrame | None:
        published = self._published.read()
        return None if published is None else published.select("turn", F.col("run").alias(RUN_COLUMN))

    def write(self, name: str, rows: DataFrame, run_id: str) -> None:
        """Write a run's rows of a table; they count once the run is published."""
        self._table(name).append(rows, run_id)

    def publish(self, run_id: str) -> None:
        """Make everything that the run wrote count, as the latest state."""
        turns = self._turns()
        last = turns.agg(F.max("turn")).first()[0] if turns is not None else None
        row = self.spark.createDataFrame([((last or 0) + 1, run_id)], "turn long, run string").coalesce(1)
        self._published.append(row)

    def latest(self, name: str) -> DataFrame | None:
        """The rows of the last published run, for tables that every run writes whole."""
        turns = self._turns()
        last = turns.orderBy(F.desc("turn")).first() if turns is not None else None
        rows = self._table(name).read() if last else None
        return None if rows is None else rows.where(F.col(RUN_COLUMN) == last[RUN_COLUMN]).drop(RUN_COLUMN)

    def every(self, name: str) -> DataFrame | None:
        """The rows of all published runs, for tables to which every run adds."""
        turns, rows = self._turns(), self._table(name).read()
        if turns is None or rows is None:
            return None
        return rows.join(turns.select(RUN_COLUMN), RUN_COLUMN, "left_semi").drop(RUN_COLUMN)


SUMMARY_SERIES = "GDS"


def number_daily_summaries(new_rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Series names ``GDS-<date>-####`` for new daily summary rows.

    Counters run per date in ascending company order and continue after the
    largest counter already stored for that date; stored names never change.
    The window is partitioned by date, so each task orders one day's companies.
    """
    counter = F.row_number().over(Window.partitionBy("date").orderBy("company"))
    rows = new_rows.withColumn("_n", counter)
    if stored is not None:
        last = stored.groupBy("date").agg(
            F.max(F.element_at(F.split("name", "-"), -1).cast("int")).alias("_last"))
        rows = rows.join(last, "date", "left").withColumn(
            "_n", F.col("_n") + F.coalesce("_last", F.lit(0))).drop("_last")
    name = F.format_string("%s-%s-%04d", F.lit(SUMMARY_SERIES),
                           F.date_format("date", "yyyy-MM-dd"), F.col("_n"))
    return rows.withColumn("name", name).drop("_n")


class DailySummaryStore(AppendStore):
    """The daily_summaries table: one row per (company, date), first write wins."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ("company", "date"))

    def append_new(self, rows: DataFrame, run_id: str | None = None) -> DataFrame:
        stored = self.read()
        fresh = self.new_rows(rows)
        return self.append(number_daily_summaries(fresh, stored), run_id)


def numbered(rows: DataFrame, group: str, order: tuple[str, ...]) -> DataFrame:
    """The rows with a ``number`` from 1 on within each value of ``group``, in the given order.

    Rows are sorted over all tasks, and each one's place in its task is stored with it.  What a
    task lacks is how many rows of a group earlier tasks hold, which is counted
    from one row per task and group.  So even a group with most of the rows is spread.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored_copy(placed.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_place", 33).alias("_task")  # the id's upper bits
    counts = placed.groupBy(group, task).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    out = placed.select("*", task).join(counts, [group, "_task"])
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return out.select(*rows.columns, number.alias("number"))


REPORT_SERIES = "PC"


def name_reports(reports: DataFrame, stored: DataFrame | None, order: tuple[str, ...]) -> DataFrame:
    """Series names ``PC-<year>-#####`` for new reports, by the year of the period's start.

    Numbers follow the given order and continue after the year's largest stored one.
    """
    rows = numbered(reports.withColumn("_year", F.year("from_date")), "_year", order)
    if stored is not None:
        last = stored.groupBy(F.year("from_date").alias("_year")).agg(
            F.max(F.element_at(F.split("name", "-"), -1).cast("int")).alias("_last"))
        rows = rows.join(last, "_year", "left").withColumn(
            "number", F.col("number") + F.coalesce("_last", F.lit(0)))
    name = F.format_string("%s-%d-%05d", F.lit(REPORT_SERIES), F.col("_year"), F.col("number"))
    return rows.select(name.alias("name"), *reports.columns)
