"""Continuous daily close from the invoice feed.

An invoice counts only when it is submitted and entered no later than its
posting day (UTC); an invoice entered afterwards is ignored with its lines.
Files may arrive in any order.

Each micro-batch (``foreachBatch``) appends its counted invoices to an invoice
log, under its batch id and partitioned by posting date, and records the newest
entry day.  A replayed batch overwrites its own partition, so nothing is doubled.

Days are closed by ``close_ready``: every day before the newest entry day less
``allowed_delay`` days.  A run over the available files calls it once the whole
backlog is logged; a continuous run calls it after each batch, and needs a delay
as long as files may be late.  Closing computes the summary over the log with the
batch job's operators and appends it to the daily_summaries store, where a
(company, date) already stored is skipped.  Invoices that arrive after their day
was closed or their (company, date) was stored are written to ``missed``, so that
none is lost silently.

A batch is dealt by day before it is written, so it leaves a file per day, and more
only where a day is large.  When days are closed, their invoices move from the
folders of all batches into one of closed days.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import utc_date
from tillbook.operators.sales import daily_summary
from tillbook.plans.stores import DailySummaryStore
from tillbook.schemas import table_schema
from tillbook.sources import read_table

LOG_SCHEMA = ("name STRING, company STRING, customer STRING, posting_date DATE, creation TIMESTAMP, "
              "docstatus INT, grand_total DECIMAL(18,2), payment_method STRING, batch_id BIGINT")
LOG_COLUMNS = ("name", "company", "customer", "posting_date", "creation", "docstatus",
               "grand_total", "payment_method")


def invoice_stream(spark: SparkSession, path: str) -> DataFrame:
    """Invoice files as a stream; ``path`` is a file or a folder, partitioned or not."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        # Spark takes a plain path for a folder of partitions; a pattern may name one file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(table_schema("sales_invoices")).parquet(path)


def write_by_day(rows: DataFrame, day: str, folder: str) -> None:
    """Write rows into a folder per day: one file each, and more only where a day is large."""
    rows.hint("rebalance", day).write.mode("overwrite").partitionBy(day).parquet(folder)


class DailyCloseStream:
    """Wires the invoice feed to the daily_summaries store under ``work_dir``.

    ``allowed_delay`` is the number of days that an invoice file may arrive late.
    """

    def __init__(self, spark: SparkSession, base_dir: str, work_dir: str, allowed_delay: int = 0):
        self.spark = spark
        self.base_dir = base_dir
        self.log_dir = os.path.join(work_dir, "invoice_log")
        self.progress_dir = os.path.join(work_dir, "entry_progress")
        self.closed_dir = os.path.join(work_dir, "closed_days")
        self.missed_dir = os.path.join(work_dir, "missed_invoices")
        self.archive_dir = os.path.join(work_dir, "closed_invoices")
        self._logged: set[str] = set()  # batch folders that this run wrote
        self.allowed_delay = allowed_delay
        self.checkpoint = os.path.join(work_dir, "checkpoint")
        self.store = DailySummaryStore(spark, os.path.join(work_dir, "daily_summaries"))

    def feed(self, path: str | None = None) -> DataFrame:
        """The invoice feed as a stream of files: a folder of invoice files, or by
        default the invoice table of the data folder, be it a file or a folder."""
        return invoice_stream(self.spark, path or os.path.join(self.base_dir, "sales_invoices.parquet"))

    def _read(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(folder)

    def _latest(self, folder: str):
        """The largest day recorded in a folder, or None while nothing is."""
        try:
            return self._read(folder, "day DATE").agg(F.max("day")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _record(self, day, folder: str) -> None:
        self.spark.createDataFrame([(day,)], "day DATE").coalesce(1).write.mode("overwrite").parquet(folder)

    def _log(self) -> DataFrame:
        return self._read(self.log_dir, LOG_SCHEMA)

    def close(self, date_from, date_to) -> DataFrame:
        """Summarise days [date_from, date_to] from the log and append the new ones."""
        log = self._log()
        rows = daily_summary(
            read_table(self.spark, self.base_dir, "companies"),
            read_table(self.spark, self.base_dir, "customers"),
            log, read_table(self.spark, self.base_dir, "sales_invoice_items"),
            date_from, date_to)
        return self.store.append_new(rows)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(
            (F.col("docstatus") == 1) & (utc_date("creation") <= F.col("posting_date"))
        ).select(*LOG_COLUMNS)
        folder = os.path.join(self.log_dir, f"batch_id={batch_id}")
        write_by_day(counted, "posting_date", folder)
        self._logged.add(folder)
        late = self._too_late(counted)
        if late is not None:
            late.write.mode("overwrite").parquet(os.path.join(self.missed_dir, f"batch_id={batch_id}"))
        entered = batch.agg(F.max(utc_date("creation"))).first()[0]
        self._record(entered, os.path.join(self.progress_dir, f"batch_id={batch_id}"))

    def _too_late(self, counted: DataFrame) -> DataFrame | None:
        """The invoices that no later close will count, or None while nothing is closed.

        ``close_all`` stores days after the last one recorded as closed, a post-dated one perhaps, so
        there each company's stored days decide and other companies can still be summarised.
        """
        closed, stored = self._latest(self.closed_dir), self.store.read()
        if closed is None and stored is None:
            return None
        late = F.lit(False) if closed is None else F.col("posting_date") <= F.lit(closed)
        if stored is None:
            return counted.where(late)
        days = stored if closed is None else stored.where(F.col("date") > F.lit(closed))
        days = days.select("company", F.col("date").alias("posting_date"), F.lit(True).alias("is_stored")).distinct()
        return counted.join(days, ["company", "posting_date"], "left").where(late | F.col("is_stored")).select(*counted.columns)

    def close_ready(self) -> None:
        """Close every open day before the newest entry day less the allowed delay."""
        newest, closed = self._latest(self.progress_dir), self._latest(self.closed_dir)
        if newest is None:
            return
        ready = newest - timedelta(days=1 + self.allowed_delay)
        if closed is None or ready > closed:
            self.close(None if closed is None else closed + timedelta(days=1), ready)
            done = self._log().where(F.col("posting_date") <= F.lit(ready))
            if closed is not None:
                done = done.where(F.col("posting_date") > F.lit(closed))
            write_by_day(done, "posting_date", os.path.join(self.archive_dir, f"through={ready}"))
            self._record(ready, os.path.join(self.closed_dir, f"through={ready}"))
            self._clear_log(ready)

    def _clear_log(self, through) -> None:
        """Delete the log of closed days, now archived, from the batch folders of this run.

        Folders of earlier runs stay.  No close reads a closed day again, so what is left does no harm.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        for folder in self._logged:
            files = path(folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
            for day in files.listStatus(path(folder)):
                name, _, value = day.getPath().getName().partition("=")
                if name == "posting_date" and value <= through.isoformat():
                    files.delete(day.getPath(), True)

    def archived(self) -> DataFrame:
        """The invoices of closed days."""
        return self._read(self.archive_dir, LOG_SCHEMA)

    def missed(self) -> DataFrame:
        """Invoices that arrived after their day was closed (a replayed invoice of a closed day is among them)."""
        schema = "name STRING, company STRING, posting_date DATE, grand_total DECIMAL(18,2)"
        try:
            return self._read(self.missed_dir, schema)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _process_and_close(self, batch: DataFrame, batch_id: int) -> None:
        self.process_batch(batch, batch_id)
        self.close_ready()

    def start(self, feed: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
        """Log the feed's invoices.  A run over the available files ends by itself and leaves
        closing to ``close_ready`` or ``close_all``; a continuous run closes after each batch."""
        writer = ((feed if feed is not None else self.feed()).writeStream
                  .foreachBatch(self.process_batch if available_now else self._process_and_close)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()

    def close_all(self) -> DataFrame:
        """After the feed has ended, close every day still open, the newest one too.

        Should the feed go on after all, invoices of the days stored here are in ``missed``."""
        previous = self._latest(self.closed_dir)
        start = None if previous is None else previous + timedelta(days=1)
        return self.close(start, None)

    def summaries(self) -> DataFrame:
        stored = self.store.read()
        return stored.drop("run_id") if stored is not None else None
