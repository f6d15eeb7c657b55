"""Low-stock alerts attached to each submitted sale as it arrives.

Each micro-batch re-reads current stock (bins and catalogue), computes the
low-stock digest once (a single row at most) and attaches it to the batch's
new submitted invoices.  Invoices already alerted in earlier batches are
skipped; a replayed batch overwrites only its own output partition.

Replayed copies of an invoice are identical rows, so they share the day the
invoice was entered.  Alerts are stored by that entry day and an arriving
invoice is compared only with earlier alerts of the same entry days, which
Spark prunes to those folders instead of reading every alert ever written.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions import utc_date
from tillbook.operators.inventory import low_stock_digest
from tillbook.sources import read_table
from tillbook.streaming.daily_close import invoice_stream, write_by_day

ALERT_SCHEMA = (
    "invoice STRING, company STRING, first_items ARRAY<STRUCT<item_code: STRING, "
    "item_name: STRING, actual_qty: DECIMAL(18,3), reorder_point: INT, warehouse: STRING>>, "
    "more_count BIGINT, batch_id BIGINT, entry_date DATE")


class LowStockAlertStream:
    def __init__(self, spark: SparkSession, base_dir: str, work_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.alerts_dir = os.path.join(work_dir, "alerts")
        self.checkpoint = os.path.join(work_dir, "checkpoint")

    def feed(self, path: str | None = None) -> DataFrame:
        """The invoice table of the data folder, or another file or folder of invoices."""
        return invoice_stream(self.spark, path or os.path.join(self.base_dir, "sales_invoices.parquet"))

    def alerts(self) -> DataFrame:
        """All alerts written so far (empty before the first batch)."""
        try:
            return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], ALERT_SCHEMA)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        sold = batch.where(F.col("docstatus") == 1).select(
            F.col("name").alias("invoice"), "company",
            utc_date("creation").alias("entry_date")).distinct()
        # Earlier alerts of this batch's entry days only: a semi-join on the
        # partition column lets Spark prune the other days' folders.
        days = sold.select("entry_date").distinct()
        earlier = (self.alerts().where(F.col("batch_id") < batch_id)
                   .select("invoice", "entry_date").join(days, "entry_date", "left_semi"))
        fresh = sold.join(earlier, ["invoice", "entry_date"], "left_anti")
        digest = low_stock_digest(read_table(self.spark, self.base_dir, "bins"),
                                  read_table(self.spark, self.base_dir, "item_catalog"))
        # The digest has at most one row, so this attaches it without a shuffle.
        out = fresh.crossJoin(F.broadcast(digest)).select(
            "invoice", "company", "first_items", "more_count", "entry_date")
        write_by_day(out, "entry_date", os.path.join(self.alerts_dir, f"batch_id={batch_id}"))

    def start(self, feed: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
        writer = ((feed if feed is not None else self.feed()).writeStream
                  .foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start()
