"""The continuous close and the low-stock alerts over a feed of invoice files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tillbook.functions import utc_date
from tillbook.operators import sales
from tillbook.plans import jobs
from tillbook.schemas import DAILY_SUMMARY_COLUMNS
from tillbook.sources import read_table
from tillbook.streaming.daily_close import DailyCloseStream
from tillbook.streaming.low_stock_alerts import LowStockAlertStream


def write_feed(spark, base_dir, folder, cuts):
    """Split the invoice table into files by entry time, written one at a time."""
    inv = read_table(spark, base_dir, "sales_invoices")
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = inv
        if bounds[i] is not None:
            part = part.where(F.col("creation") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("creation") < F.lit(bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
        yield os.path.join(folder, f"part-{i:03d}")


def counted_summary(spark, base_dir):
    inv = read_table(spark, base_dir, "sales_invoices").where(
        utc_date("creation") <= F.col("posting_date"))
    return sales.daily_summary(read_table(spark, base_dir, "companies"),
                               read_table(spark, base_dir, "customers"), inv,
                               read_table(spark, base_dir, "sales_invoice_items"))


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*DAILY_SUMMARY_COLUMNS).collect())


def test_stream_close_equals_batch_and_survives_a_restart(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="stream-close-")
    feed_root = tempfile.mkdtemp(prefix="feed-")
    cuts = [dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc),
            dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)]
    incoming = os.path.join(feed_root, "incoming")
    os.makedirs(incoming)
    parts = list(write_feed(spark, mid_dir, os.path.join(feed_root, "staged"), cuts))

    def deliver(part):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.replace(os.path.join(part, f), os.path.join(incoming, os.path.basename(part)
                                                               + "-" + f))

    stream = DailyCloseStream(spark, mid_dir, work)
    deliver(parts[0])
    stream.start(stream.feed(incoming)).awaitTermination()
    stream.close_ready()
    closed_early = stream.summaries().count()
    assert closed_early > 0
    # Restart: a new stream object over the same folders resumes from its checkpoint.
    for part in parts[1:]:
        deliver(part)
    stream = DailyCloseStream(spark, mid_dir, work)
    stream.start(stream.feed(incoming)).awaitTermination()
    stream.close_all()
    got = stream.summaries()
    assert got.count() == got.select("company", "date").distinct().count()
    assert rows_of(got) == rows_of(counted_summary(spark, mid_dir))


def test_unordered_files_with_a_restart_lose_no_day(spark, mid_dir):
    work, incoming = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="unordered-")
    invoices = read_table(spark, mid_dir, "sales_invoices")
    for half in (0, 1):
        part = invoices.where(F.pmod(F.xxhash64("name"), F.lit(2)) == half)
        part.repartition(3, "customer").write.mode("append").parquet(incoming)
        stream = DailyCloseStream(spark, mid_dir, work)
        stream.start(stream.feed(incoming)).awaitTermination()
    stream.close_all()
    assert rows_of(stream.summaries()) == rows_of(counted_summary(spark, mid_dir))
    assert stream.missed().count() == 0


def test_invoices_of_closed_days_are_reported(spark, small_dir):
    work, incoming = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="late-")
    invoices = read_table(spark, small_dir, "sales_invoices").dropDuplicates(["name"])
    early = F.col("posting_date") < F.lit(dt.date(2024, 1, 1))
    stream = DailyCloseStream(spark, small_dir, work)
    for part in (invoices.where(~early), invoices.where(early)):
        part.write.mode("append").parquet(incoming)
        stream.start(stream.feed(incoming)).awaitTermination()
        stream.close_ready()
    counted = invoices.where(early & (F.col("docstatus") == 1) & (utc_date("creation") <= F.col("posting_date")))
    assert stream.missed().count() == counted.count() > 0


def test_streams_run_on_an_ingested_folder(spark, small_dir):
    clean = tempfile.mkdtemp(prefix="ingested-")
    jobs.ingest_sources_job(spark, small_dir, out_dir=clean).collect()
    assert rows_of(jobs.stream_daily_close_job(spark, clean)) == rows_of(counted_summary(spark, small_dir))
    assert jobs.stream_low_stock_alerts_job(spark, clean).count() > 0


def test_alerts_are_emitted_once_per_invoice(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    stream = LowStockAlertStream(spark, small_dir, work)
    stream.start().awaitTermination()
    first = stream.alerts().count()
    submitted = read_table(spark, small_dir, "sales_invoices").where(
        F.col("docstatus") == 1).select("name").distinct().count()
    assert first == submitted
    again = LowStockAlertStream(spark, small_dir, work)
    again.start().awaitTermination()
    assert again.alerts().count() == first
    row = again.alerts().first()
    assert 0 < len(row["first_items"]) <= 5 and row["more_count"] <= 45


def test_late_invoices_are_ignored_and_closed_days_stay_closed(spark):
    from tests.builders import company, invoice, line, table
    base = tempfile.mkdtemp(prefix="late-feed-")
    d1, d2, d3 = dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 3)
    utc = dt.timezone.utc

    def at(day, hour=12):
        return dt.datetime.combine(day, dt.time(hour), utc)

    table(spark, "companies", [company("S", "S")]).write.parquet(
        os.path.join(base, "companies.parquet"))
    table(spark, "customers", []).write.parquet(os.path.join(base, "customers.parquet"))
    table(spark, "sales_invoice_items", [
        line("L1", "A", "X", 2), line("L2", "B", "X", 5), line("L3", "C", "Y", 1)]).write.parquet(
        os.path.join(base, "sales_invoice_items.parquet"))
    feed = os.path.join(base, "feed")
    batches = [
        [invoice("A", "S", 100, day=d1, created=at(d1))],
        # B belongs to day 1 but is entered on day 2: it never counts.
        [invoice("B", "S", 50, day=d1, created=at(d2)), invoice("C", "S", 10, day=d2,
                                                                  created=at(d2))],
        [invoice("D", "S", 1, day=d3, created=at(d3))],
    ]
    stream = DailyCloseStream(spark, base, os.path.join(base, "work"))
    for i, rows in enumerate(batches):
        table(spark, "sales_invoices", rows).write.parquet(os.path.join(feed, f"batch-{i}"))
        os.replace(os.path.join(feed, f"batch-{i}"), os.path.join(feed, f"f{i}"))
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    for i in range(len(batches)):
        src = os.path.join(feed, f"f{i}")
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, f), os.path.join(incoming, f"{i:03d}-{f}"))
    stream.start(stream.feed(incoming)).awaitTermination()
    stream.close_ready()
    closed_before_end = {r["date"] for r in stream.summaries().collect()}
    assert closed_before_end == {d1, d2}
    stream.close_all()
    rows = {r["date"]: r for r in stream.summaries().collect()}
    assert set(rows) == {d1, d2, d3}
    assert float(rows[d1]["total_sales"]) == 100.0 and rows[d1]["total_invoices"] == 1
    assert rows[d1]["total_items_sold"] == 2
    assert float(rows[d2]["total_sales"]) == 10.0 and rows[d2]["top_selling_item"] == "Item Y"


def test_invoices_after_the_last_close_are_summarised_or_reported(spark):
    from tests.builders import company, invoice, table
    base = tempfile.mkdtemp(prefix="feed-goes-on-")
    d1, d2, d3 = dt.date(2025, 7, 1), dt.date(2025, 7, 2), dt.date(2025, 7, 3)
    for name, rows in (("companies", [company("S", "S"), company("T", "T")]), ("customers", []),
                       ("sales_invoice_items", [])):
        table(spark, name, rows).write.parquet(os.path.join(base, f"{name}.parquet"))
    feed, work = os.path.join(base, "sales_invoices.parquet"), os.path.join(base, "work")
    for rows in ([invoice("A", "S", 100, day=d1)],
                 [invoice("B", "S", 5, day=d1), invoice("C", "T", 7, day=d1), invoice("D", "S", 9, day=d2)]):
        table(spark, "sales_invoices", rows).write.mode("append").parquet(feed)
        stream = DailyCloseStream(spark, base, work)
        stream.start().awaitTermination()
        stream.close_all()
    assert [r["name"] for r in stream.missed().collect()] == ["B"]
    assert {(r["company"], r["date"], int(r["total_sales"])) for r in stream.summaries().collect()} == {
        ("S", d1, 100), ("T", d1, 7), ("S", d2, 9)}

    # The job leaves the newest day open where a later run goes on with its folder.
    work = os.path.join(base, "job")
    assert {r["date"] for r in jobs.stream_daily_close_job(spark, base, work).collect()} == {d1}
    table(spark, "sales_invoices", [invoice("E", "S", 1, day=d2), invoice("F", "S", 1, day=d3)]).write.mode("append").parquet(feed)
    sums = {(r["company"], r["date"]): int(r["total_sales"]) for r in jobs.stream_daily_close_job(spark, base, work).collect()}
    assert sums == {("S", d1): 105, ("T", d1): 7, ("S", d2): 10}
    assert DailyCloseStream(spark, base, work).missed().count() == 0
    assert jobs.stream_daily_close_job(spark, base).where(F.col("date") == d3).count() == 1


def data_files(folder):
    return [os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_logs_have_a_file_per_day_and_closed_days_are_archived(spark, small_dir):
    work, incoming = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="feed-")
    invoices = read_table(spark, small_dir, "sales_invoices").dropDuplicates(["name"])
    counted = invoices.where((F.col("docstatus") == 1) & (utc_date("creation") <= F.col("posting_date")))
    invoices.repartition(6).write.mode("append").parquet(incoming)
    stream = DailyCloseStream(spark, small_dir, work)
    stream.start(stream.feed(incoming)).awaitTermination()
    days = counted.select("posting_date").distinct().count()
    assert len(data_files(stream.log_dir)) == days  # not one per task and day
    stream.close_ready()
    archived = stream.archived()
    last = archived.agg(F.max("posting_date")).first()[0]
    assert archived.count() == counted.where(F.col("posting_date") <= last).count()
    assert len(data_files(stream.archive_dir)) + len(data_files(stream.log_dir)) == days
    # A restart closes what is still open, from the log alone.
    again = DailyCloseStream(spark, small_dir, work)
    again.start(again.feed(incoming)).awaitTermination()
    again.close_all()
    assert rows_of(again.summaries()) == rows_of(counted_summary(spark, small_dir))
