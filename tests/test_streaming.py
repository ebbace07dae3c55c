"""Streams over files that arrive in several batches, with a stop and restart in between."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare, duck
from tillroll.plans import contracts as C
from tillroll.plans.reference_sql import reference_sql
from tillroll.sources.tables import read_table
from tillroll.streaming.daily_totals import run_daily_totals
from tillroll.streaming.silver_stream import run_silver_stream
from tillroll.streaming.windowed import EPOCH_JULIAN_DAY, run_windowed_daily_sales


def stage_in_parts(raw, folder, parts, only=None):
    """Write ``raw`` as ``parts`` files in row order, one write after another, so they arrive in order.

    ``only`` limits the writes to some part numbers, to let the others arrive later.
    """
    numbered = raw.withColumn("__n", F.monotonically_increasing_id())
    ranked = numbered.withColumn("__part", F.ntile(parts).over(Window.orderBy("__n")))
    for i in only or range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__n", "__part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_silver_stream_restart_equals_batch(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    raw = read_table(spark, root, "store_sales")
    staged = str(tmp_path / "arrivals")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    source = f"{staged}/*"
    # The first run sees two of four parts and stops; the other two arrive before the restart.
    stage_in_parts(raw, staged, 4, only=[1, 2])
    first = run_silver_stream(spark, source, raw.schema, C.STORE_SALES, sink, checkpoint, max_files_per_trigger=1)
    n_first = first.count()
    stage_in_parts(raw, staged, 4, only=[3, 4])
    result = run_silver_stream(spark, source, raw.schema, C.STORE_SALES, sink, checkpoint, max_files_per_trigger=1)
    again = run_silver_stream(spark, source, raw.schema, C.STORE_SALES, sink, checkpoint, max_files_per_trigger=1)
    cols, ref_cols, extra, missing = compare(result, duck(root), reference_sql("silver_store_sales"))
    assert cols == ref_cols and not extra and not missing
    assert 0 < n_first < result.count() == again.count()


def test_daily_totals_upsert_across_batches(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    sources = {}
    for channel, table in (("store", "store_sales"), ("web", "web_sales"), ("catalog", "catalog_sales")):
        raw = read_table(spark, root, table)
        folder = str(tmp_path / table)
        stage_in_parts(raw, folder, 3)
        sources[channel] = (f"{folder}/*", raw.schema, None)
    table, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    result = run_daily_totals(spark, sources, table, checkpoint, max_files_per_trigger=1)
    rerun = run_daily_totals(spark, sources, table, checkpoint, max_files_per_trigger=1)
    cols, ref_cols, extra, missing = compare(result, duck(root), reference_sql("stream_channel_daily_sales"))
    assert cols == ref_cols and not extra and not missing
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, result.collect()))


def test_watermark_finalizes_days_and_drops_late_rows(spark, tmp_path):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "store_sales").limit(1)
    template = raw.first().asDict()
    day0 = EPOCH_JULIAN_DAY + 10_000

    def rows(day, net_paid, n):
        return [dict(template, ss_sold_date_sk=day, ss_store_sk=1, ss_quantity="1", ss_net_paid=net_paid,
                     ss_net_profit="1.00") for _ in range(n)]

    # Spark drops a row only once it is older than the watermark of the batch before, so the
    # late rows for day0 come two batches after the day that moves the watermark past day0.
    arrivals = [rows(day0, "10.00", 2), rows(day0 + 40, "5.00", 1), rows(day0 + 41, "1.00", 1),
                rows(day0, "99.00", 3) + rows(day0 + 42, "1.00", 1)]
    folder = str(tmp_path / "arrivals")
    for i, batch in enumerate(arrivals):
        spark.createDataFrame(batch, raw.schema).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    out = run_windowed_daily_sales(spark, f"{folder}/*", raw.schema, str(tmp_path / "sink"),
                                   str(tmp_path / "checkpoint"), max_files_per_trigger=1).collect()
    first_day = dt.date(1970, 1, 1) + dt.timedelta(days=10_000)
    assert [(r.sale_date, r.lines, r.quantity, r.net_paid) for r in out] == [(first_day, 2, 2, Decimal("20.00"))]


def test_tables_stored_as_folders_stream_like_files(spark, data_dir, tmp_path):
    from tillroll.plans import silver
    from tillroll.streaming import runs

    raw = spark.read.parquet(f"{data_dir}/sf0.001/store_sales.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "store_sales.parquet"))
    streamed = runs.stream_silver_store_sales(spark, str(tmp_path))
    batch = silver.silver_store_sales(spark, str(tmp_path))
    assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch).isEmpty()


def test_window_dates_do_not_depend_on_the_time_zone(spark):
    from tillroll.streaming.windowed import sale_time

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([("2440589",)], "k string").select(F.unix_seconds(sale_time("k")).alias("s"))
        assert frame.first().s == 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
