"""Tables stored as part files, sources that grow, and requests with any bounds (all rows made up here)."""

from __future__ import annotations

import datetime as dt

import pytest

from skyledger.operators.requests import answer_api_requests, page_batch_daily, parse_api_requests
from skyledger.plans import exports, stored

SCHEMA = "date string, max_temp_C string, min_temp_C string, precipitation_MM string, filename string, landed_at timestamp"


def readings(spark, days):
    landed = dt.datetime(2020, 1, 1)
    rows = [(f"199001{day:02d}", "100", "50", "0", "USC00000001.txt", landed) for day in days]
    return spark.createDataFrame(rows, SCHEMA)


def test_stored_tables_follow_a_grown_source(spark, scratch):
    readings(spark, range(1, 5)).write.parquet(f"{scratch}/raw_readings.parquet")
    assert stored.stored_daily(spark, scratch).count() == 4
    readings(spark, range(5, 8)).write.mode("append").parquet(f"{scratch}/raw_readings.parquet")
    assert stored.stored_daily(spark, scratch).count() == 7


def test_any_page_bounds_are_answered(spark, scratch):
    readings(spark, range(1, 8)).write.parquet(f"{scratch}/raw_readings.parquet")
    daily, yearly = stored.stored_daily(spark, scratch), stored.stored_yearly(spark, scratch)
    far = "9" * 20
    wanted = {f"1/-{far}": 0, f"-{far}/{far}": 7, f"{far}/{far}": 0, f"{far}/1": 0, f"{2**63 - 2}/{far}": 0, "3/5": 3, "1/10%0A": None}
    log = [(i, dt.datetime(2020, 1, 1), "GET", f"/api/weather/{bounds}") for i, bounds in enumerate(wanted)]
    parsed = parse_api_requests(spark.createDataFrame(log, "request_id long, requested_at timestamp, method string, path string"))
    answers = {row["request_id"]: row["n_rows"] for row in answer_api_requests(parsed, daily, yearly).collect()}
    assert answers == dict(enumerate(wanted.values()))
    pages = [row["request_id"] for row in page_batch_daily(parsed, daily).collect()]
    assert sorted(pages) == [1] * 7 + [5] * 3


def test_export_writes_nothing_if_one_folder_is_taken(spark, scratch):
    readings(spark, range(1, 3)).write.parquet(f"{scratch}/raw_readings.parquet")
    spark.range(1).write.parquet(f"{scratch}/out/yearly")
    with pytest.raises(FileExistsError):
        exports.export_daily_and_yearly(spark, scratch, f"{scratch}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{scratch}/out/daily")
