"""Stream validation: exactly-once results across stops and restarts."""

from __future__ import annotations

from tillstar.operators import contracts as C
from tillstar.plans import star
from tillstar.sources.extracts import RAW_SCHEMAS
from tillstar.streaming.validate import file_stream, read_sink, run_validation, start_validation


def _land(spark, df, folder, parts):
    # Split the table into several files that arrive one per micro-batch.
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_stream_matches_batch_after_restarts(spark, scratch, data_root):
    odd = f"{data_root}/odd"
    orders = spark.read.schema(RAW_SCHEMAS["orders_table"]).parquet(f"{odd}/orders_table.parquet")
    landing = f"{scratch}/landing"
    import os
    import shutil

    os.makedirs(landing)
    parts = _land(spark, orders, f"{scratch}/stage", 4)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    schema = RAW_SCHEMAS["orders_table"]
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(part, f), os.path.join(landing, f"orders_{i}.parquet"))
        stream = file_stream(spark, landing, schema, pattern="orders_*.parquet")
        # A fresh query each time: the job is stopped and restarted between arrivals.
        run_validation(spark, stream, C.ORDERS, sink, ckpt)
    valid = read_sink(spark, sink, "valid", C.ORDERS.schema)
    expected = star.clean_orders(orders)
    assert sorted(map(tuple, valid.collect())) == sorted(map(tuple, expected.collect()))
    rejected = read_sink(spark, sink, "rejected", schema)
    assert rejected.count() + valid.count() == orders.count()
    # A rerun with nothing new leaves the sinks unchanged.
    run_validation(spark, file_stream(spark, landing, schema, pattern="orders_*.parquet"), C.ORDERS, sink, ckpt)
    assert read_sink(spark, sink, "valid", C.ORDERS.schema).count() == valid.count()


def test_late_sale_entries_are_kept(spark, scratch):
    import os

    from pyspark.sql import functions as F

    # Made-up sale-time entries; the second file holds entries older than the first.
    good = "2848d952-38f5-41fa-bbfd-2abf01b341de"
    first = [("0", "10:00:00", "6", "2020", "1", "Morning", good), ("1", "11:00:00", "6", "2020", "2", "Midday", good)]
    late = [("2", "09:00:00", "1", "1999", "5", "Morning", good), ("3", "bad", "13", "1999", "5", "Morning", "x")]
    schema = RAW_SCHEMAS["date_details"]
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i, rows in enumerate([first, late]):
        part = f"{scratch}/p{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.replace(os.path.join(part, src), os.path.join(landing, f"date_details_{i}.parquet"))
        out = run_validation(spark, file_stream(spark, landing, schema, pattern="date_details_*.parquet"),
                             C.DATE_TIMES, f"{scratch}/sink", f"{scratch}/ckpt")
    assert sorted(r.year for r in out.collect()) == [1999, 2020, 2020]
    assert read_sink(spark, f"{scratch}/sink", "rejected", schema).select(F.col("label")).collect()[0].label == "3"
